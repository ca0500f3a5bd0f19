"""Approximate distinct counts of page views and deals, using HyperLogLog sketches.

Sketches are bounded in size and mergeable, which avoids shuffling the values being counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from dealprism.functions.dates import month_start
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.deals import deal_taxonomy
from dealprism.plans.traffic import campaign_impressions, human_impressions
from dealprism.sources.layouts import PartitionLayout, by_month
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import BINARY, DATE, STRING, make_schema
from dealprism.sources.table import Table

# 2^14 registers take at most 16 KB and give a standard error of about 0.8%.
REGISTER_BITS = 14

# Aggregation levels of the cube by month and taxonomy name, indexed by grouping ID.
REACH_LEVELS = ["month_name", "month", "name", "all"]


def estimate_campaign_reach(sources: Sources) -> DataFrame:
    """Estimate distinct page views and deals per campaign, with exact first and last dates."""
    return (
        filter_not_null(campaign_impressions(sources), ["page_campaign"])
        .groupBy("page_campaign")
        .agg(
            hll_sketch_estimate(_build_sketch("page_id")).alias("page_views"),
            hll_sketch_estimate(_build_sketch("content_name")).alias("deals"),
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
        )
    )


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the daily sketch table, partitioned by month because the sketches are small."""
    schema = make_schema(log_date=DATE, txnmy_pds_v3_name=STRING, views=BINARY)
    return Table(spark, path, schema, PartitionLayout(by_month("log_date")))


def build_daily_sketches(sources: Sources) -> DataFrame:
    """Build a `views` sketch of human page views per day and taxonomy name of the deals shown."""
    taxonomy = filter_not_null(deal_taxonomy(sources), ["txnmy_pds_v3_name"])
    return (
        human_impressions(sources)
        .join(taxonomy, "content_name")
        .groupBy("log_date", "txnmy_pds_v3_name")
        .agg(_build_sketch("page_id").alias("views"))
    )


def estimate_distinct_views() -> Column:
    """Estimate distinct `page_views` by merging a group of daily sketches."""
    return hll_sketch_estimate(hll_union_agg("views")).alias("page_views")


def estimate_taxonomy_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct page views by month and taxonomy name, by each separately, and overall."""
    dimensions = ["month_start", "txnmy_pds_v3_name"]
    grouped = daily_sketches.groupBy(month_start("log_date"), "txnmy_pds_v3_name")
    monthly_sketches = grouped.agg(hll_union_agg("views").alias("views"))
    level = get(lit(REACH_LEVELS), grouping_id().cast("int"))
    cube = monthly_sketches.cube(*dimensions).agg(
        level.alias("level"), estimate_distinct_views()
    )
    return cube.select("level", *dimensions, "page_views")


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing it first because sketches skip empty strings."""
    return hll_sketch_agg(xxhash64(column), REGISTER_BITS)
