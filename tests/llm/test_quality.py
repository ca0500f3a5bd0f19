"""Tests for text statistics, rule-based quality checks and isolation forest filtering."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealprism.llm.isolation_forest import IsolationForest
from dealprism.llm.quality import (
    score_quality,
    filter_by_quality,
    compute_text_statistics,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.plan_shapes import get_physical_plan
from tests.tables import make_df

LABELS_SCHEMA = "doc_id long, quality int"

# Deliberate text corruptions that the rule-based checks do not detect.
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.replace(" ", " | "),
]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", "b ", "a b c ", "#", "é", "🙂", "\u00a0", " ", "\n", "\r\n"]
        )
    )
)
def test_text_statistics_match_reference(parts):
    text = "".join(parts)
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    assert compute_text_statistics(text)[:5] == (
        len(words),
        sum(map(len, words)),
        text.count("#"),
        sum(
            bool(word_pattern.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_distant_outliers_score_higher_than_rare_nearby_points():
    points = np.column_stack([np.random.default_rng(1).normal(size=500), np.zeros(500)])
    points[:10, 1], points[10:20, 0] = 0.01, 8
    inlier_score, rare_score, outlier_score = IsolationForest.grow(
        points, 100, 64, seed=1
    ).scores(np.array([[0, 0], [0, 0.01], [8, 0]]))
    assert (
        rare_score == pytest.approx(inlier_score, abs=0.02)
        and outlier_score > inlier_score + 0.2
    )


def test_filter_drops_unlabelled_corrupt_documents_and_keeps_clean_ones(spark):
    clean = [
        *(generate_text(n, 60 + n) for n in range(300)),
        generate_text(0, 3000),
        f"a b\n{generate_text(1, 70)}\na b",
    ]
    corrupted = [CORRUPTIONS[n % 3](generate_text(500 + n, 100 + n)) for n in range(36)]
    docs_df = documents(spark, clean + corrupted, "kept", "n_words", "document")
    labels = [
        (n, int(n < len(clean)))
        for n in range(0, len(clean + corrupted), 2)
        if n != 300
    ]
    filtered_df = filter_by_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, *labels, (1, None), (None, 0), (304, 1))
    )
    assert_rows_equal(
        filtered_df,
        [(n, text, "other", "other", "other") for n, text in enumerate(clean)],
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]], ids=["none", "only good"])
def test_falls_back_to_base_rules_without_negative_labels(spark, labels):
    def make_repetitive_text(num_repeats, num_words):
        return " ".join(
            ["same"] * num_repeats + [f"w{n}" for n in range(num_words - num_repeats)]
        )

    cases = {(0, 49): False, (0, 50): True, (50, 100): True, (51, 100): False}
    rows = [
        (n, make_repetitive_text(*counts), kept)
        for n, (counts, kept) in enumerate(cases.items())
    ]
    rows += [
        rows[1],
        (None, EDGE_CASE_TEXTS[-1], True),
        (8, None, False),
        (9, "", False),
    ]
    docs_df = make_df(spark, "doc_id long, text string, base_failed boolean", *rows)
    scored_df = score_quality(docs_df, make_df(spark, LABELS_SCHEMA, *labels))
    expected = [(doc_id, not kept, kept) for doc_id, _, kept in rows]
    assert_rows_equal(scored_df.select("doc_id", "base_failed", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        score_quality(documents(spark, []), make_df(spark, LABELS_SCHEMA, (1, 0))), []
    )
