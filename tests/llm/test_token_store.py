"""Tests for lossless token ID storage, using both full scans and random access."""

import random
import zlib
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealprism.llm.addressable_codes import AddressableCodes, encode
from dealprism.llm.queries import BYTE_TOKENIZER
from dealprism.llm.token_store import TokenStore
from dealprism.llm.wordwise import read_tokenizer_file
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.tables import make_df


def open_token_store(encoded, read_sizes=None):
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return AddressableCodes(read_at)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_uint32_values_round_trip(values):
    codes = open_token_store(encode(np.array(values, np.uint32)))
    assert codes.read_all().tolist() == list(codes) == values


def test_skewed_values_compress_and_support_random_access():
    values = (50_000 ** np.random.default_rng(1).random(100_000)).astype(np.uint32)
    encoded, read_sizes = encode(values), []
    tail_counts = [(values >= 1 << bit).sum() for bit in range(16)]
    optimal_bits = min(
        sum(
            tail_counts[low] * (high - low + (high < 16) * 17 / 16)
            for low, high in pairwise(boundaries)
        )
        for num_splits in range(6)
        for boundaries in (
            [0, *splits, 16] for splits in combinations(range(1, 16), num_splits)
        )
    )
    assert len(encoded) <= optimal_bits / 8 + 64 < 2 * len(values)
    codes = open_token_store(encoded, read_sizes)
    for position in [0, 511, 512, 513, *range(1000, 100_000, 37), 99_999]:
        read_sizes.clear()
        assert codes[position] == values[position] and sum(read_sizes) < 400


@pytest.mark.parametrize("vocabulary", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_stored_ids_match_reference_tokenizer_in_document_order(
    spark, tmp_path, vocabulary
):
    rng = random.Random(1)
    parts = [*"a1.'s \n\té\u00a0\u2003\u3000", "  ", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = make_df(spark, "doc_id long, text string", *rng.sample(rows, len(rows)))
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        add_conflicting_columns(docs_df, "start", "file"),
        vocabulary,
        end_id=2,
        file_tokens=1000,
    )

    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(vocabulary))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
        )
    ]
    assert_rows_equal(store.documents(), expected)
    assert store.manifest().count() > 1

    stream = [token_id for token_ids in ids_per_doc for token_id in token_ids]
    valid_positions = [*range(0, len(stream), 97), len(stream) - 1, 0]
    positions_df = make_df(
        spark, "position int", *zip([*valid_positions, -1, len(stream), None])
    )
    assert_rows_equal(
        store.tokens_at(positions_df),
        [(position, stream[position]) for position in valid_positions],
    )


def test_empty_store_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, (tmp_path / "store").as_uri())
    store.write(documents(spark, []), BYTE_TOKENIZER, end_id=2)
    (tmp_path / "store/files/left-by-a-lost-task.dac").write_bytes(b"DA")
    assert_rows_equal(store.documents(), [])
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ["text"]), BYTE_TOKENIZER, end_id=2)
