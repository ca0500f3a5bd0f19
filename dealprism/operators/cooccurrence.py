"""Exact pairwise co-occurrence counts for members of groups, such as deals on pages.

Memberships are distinct rows consisting of the group columns and a non-null `member`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dealprism.functions.measures import zero_if_null
from dealprism.operators.joins import join_skewed
from dealprism.operators.overlaps import top_overlaps
from dealprism.operators.ranking import top_per_group
from dealprism.scratch import materialize

# Approximate number of members per block when generating pairs. Larger groups are called "wide".
BLOCK_SIZE = 256


def count_shared_groups(
    memberships: DataFrame, group_cols: Sequence[str], block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the groups `shared` by each co-occurring pair, where `member` < `partner`.

    Wide groups are split into blocks across tasks, and pairs are partially aggregated in the task
    that generates them. `memberships` is read more than once, so it should be materialized.
    """
    sizes = _group_sizes(memberships, group_cols).filter(col("size") > 1)
    with_sizes = join_skewed(memberships, sizes, list(group_cols))
    num_blocks = ceil(col("size") / block_size)
    replicated = with_sizes.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    salted = with_sizes.withColumn("block", pmod(xxhash64("member"), num_blocks))
    return _count_pairs(replicated, salted, [*group_cols, "block"])


def top_partners(
    memberships: DataFrame,
    group_cols: Sequence[str],
    k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each member's top `k` partners by `shared` groups, breaking ties by smallest partner.

    Pairs are enumerated only for narrow groups, giving fewer than `block_size` per membership.
    Wide groups are still counted exactly, using membership profiles: see `_add_wide_groups`.
    """
    wide_groups = materialize(
        _group_sizes(memberships, group_cols).filter(col("size") > block_size)
    )
    narrow_memberships = memberships.join(wide_groups, list(group_cols), "left_anti")
    candidates = _symmetrise_pairs(
        _count_pairs(narrow_memberships, narrow_memberships, group_cols)
    )
    if not wide_groups.isEmpty():
        wide_memberships = memberships.join(wide_groups, list(group_cols), "left_semi")
        candidates = _add_wide_groups(candidates, wide_memberships, group_cols, k)
    return top_per_group(
        candidates, ["member"], [desc("shared"), "partner"], k, "partner_rank"
    )


def _add_wide_groups(
    narrow_pairs: DataFrame,
    wide_memberships: DataFrame,
    group_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Add wide-group counts to the narrow pairs and include the remaining top-k candidates.

    Members of exactly the same wide groups share a profile and have identical overlaps there, so
    profiles are compared instead of members. A partner that co-occurs only in wide groups must be
    in the top `k + 1` for the member's profile, since one of those may be the member itself.
    """
    profiles = materialize(_membership_profiles(wide_memberships, group_cols))
    partner_profiles = profiles.select(
        col("member").alias("partner"), col("profile").alias("partner_profile")
    )
    pairs_with_profiles = narrow_pairs.join(profiles, "member", "left").join(
        partner_profiles, "partner", "left"
    )
    representatives = wide_memberships.join(
        profiles.filter("member = profile"), "member", "left_semi"
    )
    requested_pairs = pairs_with_profiles.select("profile", "partner_profile").toDF(
        "member", "partner"
    )
    profile_pairs = top_overlaps(representatives, group_cols, k + 1, requested_pairs)
    overlaps = materialize(profile_pairs.toDF("profile", "partner_profile", "overlap"))
    total_counts = pairs_with_profiles.join(
        overlaps, ["profile", "partner_profile"], "left"
    ).select(
        "member", "partner", (col("shared") + zero_if_null("overlap")).alias("shared")
    )

    smallest_partners = top_per_group(
        partner_profiles, ["partner_profile"], ["partner"], k + 1, "place"
    )
    candidates = join_skewed(overlaps, smallest_partners, "partner_profile")
    top_candidates = top_per_group(
        candidates, ["profile"], [desc("overlap"), "partner"], k + 1, "place"
    )
    wide_counts = (
        join_skewed(profiles, top_candidates, "profile")
        .filter(col("member") != col("partner"))
        .select("member", "partner", col("overlap").alias("shared"))
    )
    pairs = total_counts.unionByName(wide_counts).groupBy("member", "partner")
    return pairs.agg(F.max("shared").alias("shared"))


def _membership_profiles(
    wide_memberships: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Map each member to the smallest member whose set of groups has the same 128-bit digest."""
    hashes = {
        half: bit_xor(xxhash64(lit(half), *group_cols)) for half in ("upper", "lower")
    }
    digests = wide_memberships.groupBy("member").agg(
        count("*").alias("groups"),
        *(value.alias(half) for half, value in hashes.items())
    )
    profile_ids = digests.groupBy("groups", *hashes).agg(
        F.min("member").alias("profile")
    )
    return join_skewed(digests, profile_ids, ["groups", *hashes]).select(
        "member", "profile"
    )


def _count_pairs(
    members: DataFrame, partners: DataFrame, on: Sequence[str]
) -> DataFrame:
    partners = partners.select(*on, col("member").alias("partner"))
    return (
        members.join(partners.hint("merge"), list(on))
        .filter(col("member") < col("partner"))
        .groupBy("member", "partner")
        .agg(count("*").alias("shared"))
    )


def _group_sizes(memberships: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return memberships.groupBy(*group_cols).agg(count("*").alias("size"))


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col("partner").alias("member"), col("member").alias("partner"))
    return pairs.select(inline(array(struct("member", "partner"), swapped)), "shared")
