"""Test that hyperplane partitioning reduces comparisons without losing or duplicating similar pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealprism.llm.binary_codes import encode
from dealprism.llm.cells import HyperplanePartitioner
from dealprism.llm.embedding_duplicates import find_embedding_duplicates
from dealprism.llm.tiles import block_count

BLOCK_ROWS = 64


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def scattered(count, seed=0):
    return normalize_vectors(np.random.default_rng(seed).standard_normal((count, 48)))


def rotate_vectors(vectors, cosine):
    directions = scattered(len(vectors), seed=7)
    directions = normalize_vectors(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions


def partition_into_cells(spark, **groups):
    rows = [
        {"group": name, "probe": probe.tobytes()}
        for name, vectors in groups.items()
        for probe in encode(vectors, seed=1).probe
    ]
    return HyperplanePartitioner(0.93).deal(
        spark.createDataFrame(pa.Table.from_pylist(rows)), BLOCK_ROWS
    )


@pytest.mark.parametrize("planes", [1, 8, 16])
def test_miss_rate_at_threshold_is_within_configured_bound(planes):
    partitioner = HyperplanePartitioner(0.93, miss=0.05)
    vectors = scattered(1500)
    left_probes, right_probes = (
        encode(side, seed=1).probe for side in (vectors, rotate_vectors(vectors, 0.93))
    )
    after_all_rounds = pa.scalar({"planes": planes, "cut": partitioner.cuts(planes)})
    assert (
        0.95
        <= partitioner.met_before(after_all_rounds, left_probes, right_probes)
        .diagonal()
        .mean()
        < 1
    )


def test_cost_is_subquadratic_and_small_or_dense_groups_are_not_split(spark):
    dense_cluster = rotate_vectors(np.repeat(scattered(1), 4096, axis=0), 0.999)
    small, medium, large = map(scattered, (60, 4096, 4 * 4096))
    cells_df = partition_into_cells(
        spark, few=small, many=medium, more=large, crowd=dense_cluster
    )
    replicated_rows = F.sum(col("count") * block_count(col("count"), BLOCK_ROWS))
    costs = dict(
        cells_df.groupBy("group")
        .count()
        .groupBy("group.group")
        .agg(replicated_rows)
        .collect()
    )
    assert costs["few"] == 60 and costs["crowd"] == 4096**2 / BLOCK_ROWS
    assert costs["many"] < costs["crowd"] and costs["more"] < 7 * costs["many"]


def test_duplicates_in_partitioned_label_match_brute_force(spark):
    base = scattered(4600)
    dense_cluster = rotate_vectors(np.repeat(base[:1], 100, axis=0), 0.965)
    vectors = np.concatenate(
        [
            base,
            rotate_vectors(base[:200], 0.931),
            rotate_vectors(base[200:400], 0.929),
            dense_cluster,
        ]
    )
    assert partition_into_cells(spark, only=vectors).first().group.planes > 0
    ids = np.arange(len(vectors))
    table = pa.table({"vec_id": ids, "label": ids * 0, "embedding": list(vectors)})
    actual_df = find_embedding_duplicates(
        spark.createDataFrame(table), block_rows=BLOCK_ROWS
    )
    left_ids, right_ids = np.nonzero(vectors @ vectors.T >= 0.93)
    roots = ids.copy()
    while (roots[left_ids] != roots[right_ids]).any():
        np.minimum.at(roots, left_ids, roots[right_ids])
    expected = zip(ids, np.bincount(left_ids) - 1, roots, roots == ids)
    assert sorted(map(tuple, actual_df.collect())) == list(expected)
