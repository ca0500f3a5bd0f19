"""Parse a SentencePiece model file and rebuild it with the `tokenizers` library."""

import io
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the published sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Append to a model file to disable its character map, dummy prefix and extra whitespace removal.
IDENTITY_NORMALIZER_SPEC = bytes(
    [_NORMALIZER_SPEC << 3 | 2, 6]
    + [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model file fields needed for encoding. A piece's ID is its index in `pieces`."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that encodes whitespace as a piece prefix."""
        model_fields = _fields(model_bytes)
        trainer_spec, normalizer_spec = (
            _parse_singular_fields(b"".join(model_fields[spec]))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        uses_space_prefix = normalizer_spec.get(
            _ESCAPE_SPACES, True
        ) and not trainer_spec.get(_SPACE_AS_SUFFIX)
        if (
            model_type not in (UNIGRAM, BPE)
            or not uses_space_prefix
            or not model_fields[_PIECES]
        ):
            raise ValueError(
                "not a unigram or BPE model that marks spaces at the start of pieces"
            )
        return cls(
            pieces=[
                _parse_piece(_parse_singular_fields(piece))
                for piece in model_fields[_PIECES]
            ],
            model_type=model_type,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Return True if no piece spans a word and the space that follows it."""
        return not any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )

    def normaliser(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the full text before encoding."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text. Its decoder also strips the dummy prefix."""
        model = self._merge_model() if self.model_type == BPE else self._unigram_model()
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, "never", split=False
        )
        tokenizer.add_tokens(
            [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Metaspace(WORD_BOUNDARY_MARKER, "never"),
                decoders.Strip(" ", left=int(self.dummy_prefix)),
            ]
        )
        return tokenizer

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def _unigram_model(self) -> models.Model:
        """Build a unigram model, penalizing special pieces so their text never encodes to them."""
        penalty_score = min(piece.score for piece in self.pieces) - 1
        vocab = [
            (
                text,
                score if kind in (NORMAL, USER_DEFINED) else penalty_score * len(text),
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self.ids_of(UNKNOWN)[0], self.byte_fallback)

    def _merge_model(self) -> models.Model:
        """Build a BPE model, ranking every possible merge by the merged piece's score.

        SentencePiece breaks ties from left to right; preferring the longer left piece mimics this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        candidate_pairs = [
            (text[:i], text[i:]) for text in scores for i in range(1, len(text))
        ]
        merges = sorted(
            (
                pair
                for pair in candidate_pairs
                if pair[0] in scores and pair[1] in scores
            ),
            key=lambda pair: (-scores["".join(pair)], -len(pair[0])),
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self.ids_of(UNKNOWN)[0]].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, NORMAL))


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = io.BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        match wire_type:
            case 0:
                fields[field_number].append(_read_varint(stream))
            case 1 | 5:
                fields[field_number].append(stream.read(8 if wire_type == 1 else 4))
            case 2:
                fields[field_number].append(stream.read(_read_varint(stream)))
            case _:
                raise ValueError("not a SentencePiece model file")
    return fields


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("the model file ends inside a number")
