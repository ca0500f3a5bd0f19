"""Word-level tokenization with caching, so each distinct word is encoded once.

If tokens never span a word and the following space, encoding a text word by word gives the same ids
as encoding it whole. Most words in a corpus are repeats, so their ids can be served from a cache.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dealprism.llm.tasks import slice_by_bytes

ID_LIST_TYPE = pa.list_(pa.int32())
TEXT_SLICE_BYTES = 4 << 20
_WORD_SLICE_BYTES = 32 << 10


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def set_tokenizer_threads(num_threads: int) -> None:
    """Set this worker's tokenizer thread pool size. Must be called before the pool is first used."""
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts as one batch without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that follows a visible character, without copying them.

    Non-ASCII whitespace and the space marker U+2581 start with the UTF-8 lead byte C2, E1, E2 or
    E3. Texts are never split after a character with one of these lead bytes.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, texts.offset * 4
    )
    utf8_bytes = np.frombuffer(data, np.uint8, text_offsets[-1])
    space_offsets = text_offsets[0] + np.flatnonzero(
        utf8_bytes[text_offsets[0] :] == 0x20
    )
    prev1, prev2, prev3 = (
        utf8_bytes.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    split_offsets = space_offsets[
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    is_boundary = np.zeros(text_offsets[-1] - text_offsets[0] + 1, bool)
    is_boundary[split_offsets - text_offsets[0]] = is_boundary[
        text_offsets - text_offsets[0]
    ] = True
    word_offsets = (text_offsets[0] + np.flatnonzero(is_boundary)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def concat_word_ids(words: pa.ListArray, word_ids: pa.ListArray) -> pa.ListArray:
    """Concatenate the token ids of each text's words."""
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(words.offsets), word_ids.values
    )


class WordCache:
    """A cache of a function's results, keyed by word.

    Above `max_bytes`, the most recently added half is evicted, since frequent words appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return one result per word, computing only the cache misses."""
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return self._results.take(cache_indices).take(encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        batches = slice_by_bytes(words, _WORD_SLICE_BYTES)
        results = [
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *results])
