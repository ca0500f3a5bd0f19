"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

Each value is split into chunks, least significant bits first, and level k stores the k-th chunk of
every value that has one. Every level except the last has a continuation bitmap. A value's index in
the next level is its rank (the number of preceding set bits), which a rank directory makes cheap
to compute.

The format is little-endian. The header stores the number of levels (one byte), then each level's
width (one byte) and count (32-bit integer). Each level follows with its packed chunks, its bitmap
and its rank directory: a 32-bit count of preceding set bits for every 512 bits of the bitmap.
"""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

RANK_BYTES = 64
_LEVEL_HEADER = struct.Struct("<BI")
_CONTINUATION_BITS = 1 + 4 / RANK_BYTES
# A group of eight chunks is byte-aligned for any bit width.
_LANES = 8


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers using the chunk widths that minimize the encoded size."""
    values = values.astype(np.uint32, copy=False)
    widths = find_optimal_widths(values)
    headers, sections = [bytes([len(widths)])], []
    for level, width in enumerate(widths, 1):
        headers.append(_LEVEL_HEADER.pack(width, len(values)))
        sections.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            sections += [
                bitmap,
                (np.cumsum(popcounts) - popcounts)[::RANK_BYTES].astype("<u4"),
            ]
            values = values[has_next_chunk] >> width
    return b"".join([*headers, *(section.tobytes() for section in sections)])


def find_optimal_widths(values: np.ndarray) -> Sequence[int]:
    """Find the level widths that minimize size, by dynamic programming from the highest bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, ())}
    for low in reversed(range(max_bits)):
        num_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                num_values * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + best[high][0],
                (high - low, *best[high][1]),
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


class AddressableCodes:
    """Random-access reader for DAC-encoded integers, backed by `read_at(size, offset)`."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        num_levels = read_at(1, offset)[0]
        headers = read_at(num_levels * _LEVEL_HEADER.size, offset + 1)
        self._levels = []
        chunks_at = offset + 1 + len(headers)
        for width, count in _LEVEL_HEADER.iter_unpack(headers):
            num_groups = -(-count // _LANES)
            bitmap_at = chunks_at + num_groups * width
            self._levels.append(
                _Level(width, count, chunks_at, bitmap_at, bitmap_at + num_groups)
            )
            chunks_at = bitmap_at + num_groups + 4 * -(-num_groups // RANK_BYTES)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        """Decode the value at index `place`, using at most three small reads per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(place * level.width, 8)
            chunk = (
                self._integer((bit + level.width + 7) // 8, level.chunks_at + byte)
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(place, 8 * RANK_BYTES)
            bitmap = self._integer(bit // 8 + 1, level.bitmap_at + block * RANK_BYTES)
            if not bitmap >> bit & 1:
                break
            rank_in_block = (bitmap & ((1 << bit) - 1)).bit_count()
            place = self._integer(4, level.ranks_at + 4 * block) + rank_in_block
            shift += level.width
        return value

    def read_all(self) -> np.ndarray:
        """Decode all values without using the rank directory."""
        values = None
        for level in reversed(self._levels):
            packed = self._octets(level.chunks_at, level.bitmap_at)
            chunks = _unpack(packed, level.width)[: level.count]
            if values is not None:
                bitmap = self._octets(level.bitmap_at, level.ranks_at)
                continued_idx = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                chunks[continued_idx] |= values << level.width
            values = chunks
        return values

    def _integer(self, size: int, offset: int) -> int:
        return int.from_bytes(self._read_at(size, offset), "little")

    def _octets(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read_at(end - start, start), np.uint8)


def _get_lane_byte_overlaps(width: int) -> list[tuple[int, int, int]]:
    """Return (lane, byte, bit offset of the byte from the lane start) for each overlap."""
    return [
        (lane, byte, 8 * byte - lane * width)
        for lane in range(_LANES)
        for byte in range(lane * width // 8, ((lane + 1) * width + 7) // 8)
    ]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    lanes = np.pad(chunks, (0, -len(chunks) % _LANES)).reshape(-1, _LANES).T.copy()
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _get_lane_byte_overlaps(width):
        packed[byte] |= (
            lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        ).astype(np.uint8)
    return np.ascontiguousarray(packed.T)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    byte_groups = packed.reshape(-1, width)
    lanes = np.zeros((_LANES, len(byte_groups)), np.uint32)
    for lane, byte, shift in _get_lane_byte_overlaps(width):
        byte_values = byte_groups[:, byte].astype(np.uint32)
        lanes[lane] |= byte_values << shift if shift >= 0 else byte_values >> -shift
    lanes &= np.uint32((1 << width) - 1)
    return lanes.T.ravel()
