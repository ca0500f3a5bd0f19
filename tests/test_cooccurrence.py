"""Tests for co-occurrence counts and top-k partners against brute force, across group sizes."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when

from dealprism.operators.cooccurrence import count_shared_groups, top_partners
from tests.compare import assert_rows_equal
from tests.tables import make_df


def generate_random_groups(seed):
    rng = random.Random(seed)
    sizes = [*(rng.randrange(1, 5) for _ in range(30)), 9, 20, 35, 35, 60]
    return [rng.sample(range(60), size) for size in sizes] + [[60], range(61, 80)]


def make_memberships_df(spark, groups):
    rows = (
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    )
    return make_df(spark, "page int, member bigint", *rows)


def count_pairs(groups):
    return Counter(pair for members in groups for pair in permutations(members, 2))


def reference_top_k_partners(groups, k):
    ranks = Counter()
    for (member, partner), shared_count in sorted(
        count_pairs(groups).items(), key=lambda p: (-p[1], p[0])
    ):
        ranks[member] += 1
        if ranks[member] <= k:
            yield member, partner, shared_count, ranks[member]


@pytest.mark.parametrize("block_size", [4, 1000])
def test_counts_each_pair_once_across_blocks(spark, block_size):
    groups = generate_random_groups(0)
    expected = [
        (a, b, shared_count)
        for (a, b), shared_count in count_pairs(groups).items()
        if a < b
    ]
    assert_rows_equal(
        count_shared_groups(make_memberships_df(spark, groups), ["page"], block_size),
        expected,
    )


@pytest.mark.parametrize("seed, block_size", [(1, 1), (2, 4), (3, 30), (4, 1000)])
def test_top_partners_match_reference_for_any_block_size(spark, seed, block_size):
    groups = generate_random_groups(seed)
    partners_df = top_partners(
        make_memberships_df(spark, groups), ["page"], 3, block_size
    )
    assert_rows_equal(partners_df, reference_top_k_partners(groups, 3))


def test_top_partners_handles_groups_too_large_to_self_join(spark):
    """A self-join on these three groups would produce over ten billion rows."""
    members_df = spark.range(100_000).toDF("member")
    pages = when(col("member") % 2 == 0, lit([0, 1])).otherwise(lit([0, 2]))
    partners_df = top_partners(
        members_df.withColumn("page", explode(pages)), ["page"], 2
    )
    assert_rows_equal(partners_df.groupBy("shared").count(), [(2, 200_000)])
    assert_rows_equal(
        partners_df.filter(col("member").isin(2, 99_999)),
        [(2, 0, 2, 1), (2, 4, 2, 2), (99_999, 1, 2, 1), (99_999, 3, 2, 2)],
    )


def test_top_partners_handles_large_groups_spanning_multiple_tiles(spark):
    rng = random.Random(5)
    groups = [rng.sample(range(1300), size) for size in [400] * 30 + [3] * 2000]
    incidence = np.zeros((len(groups), 1300))
    for group_id, members in enumerate(groups):
        incidence[group_id, members] = 1
    cooccurrence = (incidence.T @ incidence).astype(int) * (1 - np.eye(1300, dtype=int))
    expected = [
        (member, partner, int(cooccurrence[member, partner]), rank)
        for member, partners in enumerate(
            np.argsort(-cooccurrence, axis=1, kind="stable")[:, :3].tolist()
        )
        for rank, partner in enumerate(partners, 1)
    ]
    assert_rows_equal(
        top_partners(make_memberships_df(spark, groups), ["page"], 3), expected
    )
