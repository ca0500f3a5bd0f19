"""End-to-end tests for the corpus queries and pipeline."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from dealprism.llm import queries, sql
from dealprism.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import collect_sorted_by_doc_id
from tests.plan_shapes import get_physical_plan
from tests.tables import make_df


@pytest.fixture(scope="module")
def documents(spark, medium_dir):
    return collect_sorted_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "documents")
    )


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    rows = assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), sql.URL_VERDICTS, medium_dir
    )
    assert {row[-1] for row in rows} == {"allow", "block"}


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.pseudonymized_documents, queries.source_mix]
)
def test_native_queries_avoid_python_udfs_and_cartesian_joins(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_quality_predictions_match_labels(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.document_quality(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    is_correct = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_language_identification_is_accurate_on_held_out_documents(
    spark, medium_dir, documents
):
    rows = collect_sorted_by_doc_id(queries.document_languages(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == doc.lang for row, doc in zip(rows, documents) if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_secret_spans_are_counted_and_hashed(spark, medium_dir):
    rows = queries.document_secrets(spark, medium_dir).collect()
    for row in rows:
        base_spans = [
            span for span in row.spans.split(",") if not span.startswith("novel")
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            row.spans.count("assign"),
            row.spans.count("hex"),
        )
    nested_matches = (
        re.search(r"assign:(\d+):(\d+),hex:(\d+):\2\b", row.spans) for row in rows
    )
    assert any(
        int(match[3]) - int(match[1]) == len('token = "')
        for match in nested_matches
        if match
    )


def test_hashed_assignment_span_starts_at_key_name(spark, tmp_path):
    # These keys are fake test values.
    text = f'🙂 Api_Key = "0123456789abcdef" token:AKIA{"X" * 14} secret=short'
    docs_df = make_df(spark, "doc_id long, text string", (0, text))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:29,hex:13:29,assign:31:55,access:37:55"
    expected = (0, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans)
    assert_rows_equal(queries.document_secrets(spark, str(tmp_path)), [expected])


def test_each_pipeline_stage_transforms_documents(spark, medium_dir, documents):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    results = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = results

    assert set(deduplicated) < set(filtered) < set(documents) and len(
        deduplicated
    ) > 0.7 * len(documents)
    assert len({doc.text for doc in deduplicated}) == len(deduplicated) == len(redacted)
    redacted_counts = [
        sum('token = "<SECRET>"' in doc.text for doc in docs)
        for docs in (deduplicated, redacted)
    ]
    assert redacted_counts[0] == 0 < redacted_counts[1] and all(
        doc.n_chars == len(doc.text) for doc in redacted
    )
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert sorted(row.doc_id for row in encoded) == sorted(doc.doc_id for doc in mixed)
    assert all(row.parity and row.round_trip for row in encoded)
