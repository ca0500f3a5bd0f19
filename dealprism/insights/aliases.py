"""Entity resolution for offers that are relaunched or renamed under new keys and permalinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, max_by, struct

from dealprism.operators.components import connected_components
from dealprism.operators.joins import join_skewed
from dealprism.plans.deals import raw_deal_links
from dealprism.plans.rollup import headline_sums
from dealprism.sources.raw import Sources


def with_group_keys(sources: Sources) -> DataFrame:
    """Assign each deal dimension row a `group_key`: the minimum key connected by shared permalinks.

    Each key is linked only to its permalink's minimum key, so the number of edges per permalink is
    linear rather than quadratic in its number of keys.
    """
    links = raw_deal_links(sources)
    min_keys = links.groupBy("content_name").agg(F.min("deal_key").alias("first_key"))
    edges = join_skewed(links, min_keys, "content_name")
    components = connected_components(edges, "deal_key", "first_key").toDF(
        "deal_key", "root"
    )
    return sources.deals.join(components, "deal_key", "left").select(
        "deal_key", "permalink", coalesce("root", "deal_key").alias("group_key")
    )


def deal_alias_groups(sources: Sources) -> DataFrame:
    """Return each deal key with its alias group (relaunches and renames) and the group's size."""
    deal_groups = with_group_keys(sources)
    group_sizes = deal_groups.groupBy("group_key").agg(
        count_distinct("deal_key").alias("group_keys"),
        count_distinct("permalink").alias("group_permalinks"),
    )
    key_mapping = deal_groups.select("deal_key", "group_key").distinct()
    return join_skewed(key_mapping, group_sizes, "group_key").select(
        "deal_key", *group_sizes.columns
    )


def offer_results(rollup: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate the rollup by alias group, with its name count, latest name and date range."""
    name_mapping = with_group_keys(sources).select(
        col("permalink").alias("content_name"), "group_key"
    )
    deal_totals = rollup.groupBy("content_name").agg(
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        *headline_sums(),
    )
    return (
        deal_totals.join(name_mapping.distinct(), "content_name")
        .groupBy("group_key")
        .agg(
            count("*").alias("names_shown"),
            max_by("content_name", struct("last_day", "content_name")).alias(
                "latest_name"
            ),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *(F.sum(name).alias(name) for name in ("impressions", "orders", "gb")),
        )
    )
