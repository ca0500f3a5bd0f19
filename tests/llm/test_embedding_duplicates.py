"""Test that binary code estimates are unbiased and embedding duplicates match brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealprism.llm import binary_codes
from dealprism.llm.embedding_duplicates import find_embedding_duplicates
from dealprism.llm.sql import EMBEDDING_COMPONENTS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import add_conflicting_columns
from tests.tables import make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_estimates_are_unbiased_over_rotations():
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (0.6, 0.8)
    codes = (binary_codes.encode(pair, seed) for seed in range(400))
    estimates = [
        binary_codes.estimate_inner_products(code, code)[0, 1] for code in codes
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)


def test_similarity_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    vectors, noise = np.random.default_rng(1).normal(size=(2, 2000, 64))
    vectors = normalize_vectors(vectors)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    rotated = 0.93 * vectors + np.sqrt(1 - 0.93**2) * orthogonal
    candidate_mask = binary_codes.may_reach_threshold(
        *(binary_codes.encode(x, 1) for x in (vectors, rotated)), 0.93, 6
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2100


def test_link_counts_and_components_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 24))
    vectors = centroids[rng.integers(12, size=400)] + 0.33 * rng.normal(size=(400, 24))
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, 2.0],
    ]
    rows = [
        (vector.tolist(), [0, 0, 1, None][n % 4]) for n, vector in enumerate(vectors)
    ]
    rows += [(centroids[0].tolist(), 0)] * 100 + [
        (vector, 0) for vector in edge_cases * 2
    ]
    embeddings_df = make_df(spark, SCHEMA, *((n, *row) for n, row in enumerate(rows)))
    pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")

    actual_df = find_embedding_duplicates(
        add_conflicting_columns(embeddings_df, "node", "value", "kept"), block_rows=40
    )
    expected = assert_matches_sql(actual_df, EMBEDDING_COMPONENTS, str(tmp_path))
    assert len({n_links for _, n_links, _, _ in expected}) > 5


def test_handles_duplicate_ids_null_ids_and_extreme_magnitudes(spark):
    rows = [*[(1, [1e300, 0.0], 0)] * 2, (2, [1e-300, 0.0], 0), (None, [1.0, 0.0], 0)]
    actual_df = find_embedding_duplicates(make_df(spark, SCHEMA, *rows))
    assert_rows_equal(actual_df, [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_embedding_duplicates(make_df(spark, SCHEMA)), [])
