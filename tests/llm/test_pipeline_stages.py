"""Test each corpus pipeline stage on edge-case rows and on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from dealprism.llm.queries import read_corpus_table
from dealprism.scratch import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.tables import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "digest",
    "secrets",
    "size",
    "seat",
    "before",
    "room",
    "row",
    "ids",
)
# Fake password used only for testing.
LEAKED_SECRET = "password = q7Zr4mXw92LkTb"


def make_document_row(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


NULL = make_document_row(1, None)
EMPTY = make_document_row(2, "")
BLANK = make_document_row(3, " \n")
ALL_NULL = (None,) * 5
REPEATED = make_document_row(4, generate_text(4, 80), None, None)
LONG = make_document_row(5, generate_text(5, 60_000))
UNNAMED = make_document_row(None, generate_text(6, 80))
EDGE_CASE_ROWS = [NULL, EMPTY, BLANK, ALL_NULL, REPEATED, REPEATED, LONG, UNNAMED]


@pytest.fixture
def run_stage(spark, medium_dir):
    def run(stage, rows):
        docs_df = add_conflicting_columns(
            make_df(spark, SCHEMA, *rows), *CONFLICTING_COLUMNS
        )
        result_df = materialize(stage(spark, docs_df, medium_dir))
        if stage is corpus_pipeline.tokenize:
            return result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        result_rows = result_df.collect()
        assert all(set(row[5:]) == {"other"} for row in result_rows)
        return Counter(tuple(row[:5]) for row in result_rows)

    return run


def test_quality_filter_depends_only_on_text(spark, medium_dir, run_stage):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "n_chars between 1000 and 3000"
    )
    text = high_quality_df.orderBy("doc_id").first().text
    expected = [
        make_document_row(None, text),
        *[make_document_row(-1, text, None, None)] * 2,
    ]
    rows = [
        NULL,
        EMPTY,
        BLANK,
        ALL_NULL,
        make_document_row(-2, f"{text}\n" * 300),
        *expected,
    ]
    assert run_stage(corpus_pipeline.filter_quality, rows) == Counter(expected)


def test_deduplication_keeps_first_document_per_cluster(run_stage):
    rows = [
        *EDGE_CASE_ROWS,
        make_document_row(7, f"{LONG[1]} and so on"),
        make_document_row(8, None),
    ]
    expected = [
        NULL,
        EMPTY,
        ALL_NULL,
        REPEATED,
        LONG,
        UNNAMED,
        make_document_row(8, None),
    ]
    assert run_stage(corpus_pipeline.remove_near_duplicates, rows) == Counter(expected)


def test_redacts_secret_at_end_of_long_text_and_preserves_other_rows(run_stage):
    secret_row, redacted_row = (
        make_document_row(7, f"{LONG[1]} {suffix}")
        for suffix in (LEAKED_SECRET, "password = <SECRET>")
    )
    actual = run_stage(corpus_pipeline.remove_secrets, [*EDGE_CASE_ROWS, secret_row])
    assert actual == Counter([*EDGE_CASE_ROWS, redacted_row])


def test_mixing_excludes_documents_without_words(run_stage):
    row_counts = run_stage(corpus_pipeline.mix_to_weights, EDGE_CASE_ROWS)
    assert set(row_counts) == {REPEATED, LONG, UNNAMED}
    assert row_counts[REPEATED] == 4 and max(row_counts[LONG], row_counts[UNNAMED]) <= 2


def test_tokenizes_every_row(run_stage):
    actual = run_stage(corpus_pipeline.tokenize, EDGE_CASE_ROWS)
    expected = Counter((row[0], bool(row[1])) for row in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, bool(row.ids)) for row in actual) == expected
    assert all(row.parity and row.round_trip for row in actual)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(run_stage, stage):
    assert not run_stage(stage, [])
