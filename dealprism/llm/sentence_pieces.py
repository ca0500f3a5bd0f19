"""SentencePiece encoding and decoding with `tokenizers`, validated against `sentencepiece`.

The model file is small, so it is broadcast. Each worker builds its tokenizer from it once.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, size
from sentencepiece import SentencePieceProcessor

from dealprism.llm import wordwise
from dealprism.llm.columns import text_or_empty, with_fields
from dealprism.llm.piece_model import (
    CONTROL,
    WORD_BOUNDARY_MARKER,
    IDENTITY_NORMALIZER_SPEC,
    PieceModel,
)
from dealprism.llm.tasks import make_arrow_udf, slice_by_bytes, lengths_to_offsets

_ENCODED_COLUMN_TYPES = {
    "ids": "array<int>",
    "parity": "boolean",
    "round_trip": "boolean",
}
_DECODE_BATCH_ROWS = 64


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Tokenize `text`, adding or replacing `ids`, `parity`, `round_trip` and `n_tokens`.

    `parity` is true if the sentencepiece library produces the same normalized text and the same ids
    for each word. `round_trip` is true if the ids decode to the exact input, which fails if the
    model's normalizer changed the text or it contains the marker U+2581. Both run on every row.

    Null text is treated as empty and has no ids. Long texts are not truncated, and each row is
    encoded independently.
    """
    codec = _broadcast_codec(docs, model_file, threads)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENCODED_COLUMN_TYPES.items()
    )
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: codec.value.encode(texts), schema
    )
    encoded_df = with_fields(docs, encode_udf(text_or_empty()), *_ENCODED_COLUMN_TYPES)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def decode_pieces(
    encoded_df: DataFrame, model_file: str, threads: int = 2
) -> DataFrame:
    """Add or replace `text`, decoded from `ids`.

    Null, control and out-of-range ids are skipped, and a null array decodes to an empty string.
    """
    codec = _broadcast_codec(encoded_df, model_file, threads)
    model = codec.value.model
    decodable_ids = F.filter(
        coalesce("ids", array()),
        lambda token_id: token_id.between(0, len(model.pieces) - 1)
        & ~token_id.isin(model.ids_of(CONTROL)),
    )
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession, lambda ids: codec.value.decode(ids), "string"
    )
    return encoded_df.withColumn("text", decode_udf(decodable_ids))


class PieceCodec:
    """A SentencePiece encoder and decoder, lazily initialized in the process that uses them."""

    def __init__(self, model_bytes: bytes, threads: int):
        self.model = PieceModel.parse(model_bytes)
        self._by_word = self.model.keeps_words_apart
        self._model_file = model_bytes
        self._threads = threads

    def encode(self, texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, wordwise.TEXT_SLICE_BYTES)
        return pa.concat_arrays(
            [self._encode_slice(text_slice.to_pylist()) for text_slice in slices]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        wordwise.set_tokenizer_threads(self._threads)
        texts = []
        for start in range(0, len(ids), _DECODE_BATCH_ROWS):
            id_lists = [
                row.values.to_numpy().tolist()
                for row in ids[start : start + _DECODE_BATCH_ROWS]
            ]
            texts += self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)
        return pa.array(texts, pa.string())

    def _encode_slice(self, texts: list[str]) -> pa.Array:
        wordwise.set_tokenizer_threads(self._threads)
        normalized_texts = [self._normaliser.normalize_str(text) for text in texts]
        words = self._words_of(pa.array(normalized_texts, pa.string()))
        encoded_words = self._memo(words.values)
        ids = wordwise.concat_word_ids(words, encoded_words.field("ids"))

        cumulative_mismatches = lengths_to_offsets(
            np.asarray(encoded_words.field("differs"))
        )[words.offsets.to_numpy()]
        parity = (np.diff(cumulative_mismatches) == 0) & [
            self._original.normalize(text)
            == normalized.replace(" ", WORD_BOUNDARY_MARKER)
            for text, normalized in zip(texts, normalized_texts)
        ]
        round_trip = [
            decoded.as_py() == text for decoded, text in zip(self.decode(ids), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], list(_ENCODED_COLUMN_TYPES)
        )

    def _words_of(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return wordwise.split_before_spaces(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        actual_ids = wordwise.encode_batch(self._tokenizer, words)
        expected_ids = self._original_for_words.encode(words, num_threads=1)
        differs = pa.array(
            [actual != expected for actual, expected in zip(actual_ids, expected_ids)],
            pa.bool_(),
        )
        ids = pa.array(actual_ids, wordwise.ID_LIST_TYPE)
        return pa.StructArray.from_arrays([ids, differs], ["ids", "differs"])

    @cached_property
    def _normaliser(self):
        return self.model.normaliser()

    @cached_property
    def _tokenizer(self):
        return self.model.tokenizer()

    @cached_property
    def _memo(self):
        return wordwise.WordCache(self._encode_words)

    @cached_property
    def _original(self):
        return SentencePieceProcessor(model_proto=self._model_file)

    @cached_property
    def _original_for_words(self):
        return SentencePieceProcessor(
            model_proto=self._model_file + IDENTITY_NORMALIZER_SPEC
        )


def _broadcast_codec(df: DataFrame, model_file: str, threads: int):
    codec = PieceCodec(wordwise.read_tokenizer_file(model_file), threads)
    return df.sparkSession.sparkContext.broadcast(codec)
