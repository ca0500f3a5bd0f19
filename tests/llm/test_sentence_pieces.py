"""Tests for tokenizer parity with the sentencepiece library and round-trip decoding."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from dealprism.llm import piece_model
from dealprism.llm.queries import PIECE_MODEL
from dealprism.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from dealprism.llm.wordwise import WordCache, read_tokenizer_file
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_doc_id, documents
from tests.tables import make_df


def make_unigram_model_file(vocabulary, byte_fallback):
    """Build a serialized unigram model with random scores and the default normalizer."""

    def encode_bytes_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(1)
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{n:02X}>", 0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    pieces += [(token, -rng.uniform(1, 9), piece_model.NORMAL) for token in vocabulary]
    entries = (
        encode_bytes_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind])
        for text, score, kind in pieces
    )
    trainer_spec = encode_bytes_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return b"".join(encode_bytes_field(1, entry) for entry in entries) + trainer_spec


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:8],
        *(f"a{' ' * n}b" for n in range(70)),
    ]
    encoded_df = encode_pieces(documents(spark, texts, "ids", "parity"), PIECE_MODEL)
    rows = collect_sorted_by_doc_id(decode_pieces(encoded_df.drop("text"), PIECE_MODEL))
    reference = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == reference.encode(text or "") and row.n_tokens == len(row.ids)
        assert row.text == (text or "") and row.parity and row.round_trip


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [[], ["a▁b"]])
def test_unigram_encoding_matches_sentencepiece(byte_fallback, across_words):
    vocabulary = [
        "▁",
        "a",
        "b",
        "<",
        "s",
        ">",
        "ab",
        "ba",
        "▁a",
        "▁ab",
        "bab",
        *across_words,
    ]
    model_proto = make_unigram_model_file(vocabulary, byte_fallback)
    rng = random.Random(2)
    parts = ["a", "b", "ab", " ", "  ", "é", "\n", "<s>"]
    texts = ["".join(rng.choices(parts, k=n % 9)) for n in range(300)]
    encoded = PieceCodec(model_proto, threads=1).encode(pa.array(texts))
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert encoded.field("ids").to_pylist() == reference.encode(texts)
    assert encoded.field("parity").false_count == 0


def test_flags_parity_and_round_trip_failures():
    codec = PieceCodec(read_tokenizer_file(PIECE_MODEL), threads=1)
    piece_id = [piece.text for piece in codec.model.pieces].index("▁the")
    codec.model.pieces[piece_id] = codec.model.pieces[piece_id]._replace(
        kind=piece_model.UNUSED
    )
    encoded = codec.encode(pa.array(["in a way", "in the way", "a▁marker"]))
    assert encoded.field("parity").to_pylist() == [True, False, True]
    assert encoded.field("round_trip").to_pylist() == [True, True, False]


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    ids_df = make_df(
        spark, "ids array<long>", (None,), ([],), ([1, None, 272, -1, 2**40, 2],)
    )
    assert_rows_equal(
        decode_pieces(ids_df, PIECE_MODEL).select("text"), [("",), ("",), ("the",)]
    )


def test_full_word_cache_retains_earliest_entries():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int8())

    cache = WordCache(compute_lengths, max_bytes=30)
    for words in (["a", "bb", "a"], ["bb", "c" * 30], ["a", "bb"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "c" * 30, "bb"]


def test_handles_empty_input_and_rejects_invalid_model(spark):
    assert_rows_equal(encode_pieces(documents(spark, []), PIECE_MODEL), [])
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(b'{"model": "json"}')
