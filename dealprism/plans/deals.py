"""The deal dimensions: names, keys and taxonomy.

These tables grow with the business, so Spark decides whether to broadcast them based on size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dealprism.operators.joins import sort_for_compression, join_skewed
from dealprism.plans.columns import IMPRESSION_KEY, VIEW_KEY
from dealprism.plans.traffic import shown_deals
from dealprism.sources.raw import Sources

# A key with more permalink rows than this is a catch-all rather than one deal and its relaunches.
CATCH_ALL_KEY_ROWS = 32


def raw_deal_links(sources: Sources) -> DataFrame:
    """Return pairs of deal key and name (permalink), including duplicates."""
    named_deals = sources.deals.filter(col("permalink").isNotNull())
    return named_deals.select("deal_key", col("permalink").alias("content_name"))


def deal_links(sources: Sources) -> DataFrame:
    """Return distinct pairs of deal key and name. The relationship is many-to-many."""
    return raw_deal_links(sources).distinct()


def count_keys_per_deal(sources: Sources) -> DataFrame:
    """Count the distinct keys for each deal name as `deal_keys`."""
    return (
        deal_links(sources).groupBy("content_name").agg(count("*").alias("deal_keys"))
    )


def deal_names(sources: Sources) -> DataFrame:
    """Return the distinct deal permalinks as `content_name`."""
    return raw_deal_links(sources).select("content_name").distinct()


def filter_known_deals(df: DataFrame, sources: Sources) -> DataFrame:
    """Keep the rows whose `content_name` matches a deal permalink."""
    names = deal_names(sources)
    return join_skewed(
        sort_for_compression(df, "content_name"), names, "content_name"
    ).select(*df.columns)


def deal_taxonomy(sources: Sources) -> DataFrame:
    """Return the distinct taxonomy names across each deal's keys, including null."""
    attributes = sources.deal_attributes.select(
        "deal_key", "txnmy_pds_v3_name"
    ).distinct()
    return (
        raw_deal_links(sources).join(attributes, "deal_key").drop("deal_key").distinct()
    )


def with_deal_names(
    visits: DataFrame,
    sources: Sources,
    get_impressions: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each visit to every candidate `content_name` for its `deal_key`.

    Visits are mapped rather than impressions because there are far fewer of them. To limit join
    fan-out, a catch-all key matches only the names shown in the visit's page view. That branch
    reuses the `shown_deals` shuffle, or calls `get_impressions` for the distinct deals shown in
    those views. Adaptive query execution prunes the branch if there are no catch-all keys.
    """
    links = deal_links(sources)
    rows_per_key = raw_deal_links(sources).groupBy("deal_key").count()
    catch_all_keys = rows_per_key.filter(col("count") > CATCH_ALL_KEY_ROWS).select(
        "deal_key"
    )
    regular_links = links.join(catch_all_keys, "deal_key", "left_anti")
    catch_all_links = links.join(catch_all_keys, "deal_key")
    catch_all_visits = join_skewed(visits, catch_all_keys, "deal_key")
    impressions = (
        shown_deals(sources)
        if get_impressions is None
        else get_impressions(catch_all_visits)
    )
    shown_keys = join_skewed(
        impressions.select(*IMPRESSION_KEY), catch_all_links, "content_name"
    )
    catch_all_matches = join_skewed(visits, shown_keys, [*VIEW_KEY, "deal_key"])
    return join_skewed(visits, regular_links, "deal_key").unionByName(catch_all_matches)
