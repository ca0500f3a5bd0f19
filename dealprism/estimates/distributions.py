"""Approximate quantiles and heavy hitters, using bounded-size sketches built before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from dealprism.functions.dates import month_start
from dealprism.operators.joins import join_nulls_equal
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.orders import order_placements, with_order_amounts
from dealprism.plans.traffic import filter_deal_widgets
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# Pre-merge each month's sketches in this many groups so that no single task merges them all.
MERGE_GROUPS = 64


def order_value_quantiles(sources: Sources) -> DataFrame:
    """Estimate the p50, p90 and p99 values of the orders attributed to each campaign."""
    attributions = (
        order_placements(sources).select("page_campaign", "order_id").distinct()
    )
    order_values = filter_not_null(
        with_order_amounts(attributions, sources), ["gb"]
    ).select("page_campaign", "gb")
    return compute_campaign_quantiles(materialize(order_values))


def compute_campaign_quantiles(order_values: DataFrame) -> DataFrame:
    """Compute each campaign's `orders` count and `gb` quantiles from materialized order values.

    The sketch uses doubles, which lose precision for very large amounts. A second pass therefore
    counts the amounts below each estimate and each amount that rounds to it, then selects by rank.
    """
    gb_double = col("gb").cast("double")
    probabilities = list(QUANTILES.values())
    approx_quantiles = percentile_approx(gb_double, probabilities, RANK_ACCURACY)
    estimates = (
        order_values.groupBy("page_campaign")
        .agg(count("*").alias("orders"), approx_quantiles.alias("estimates"))
        .select(
            "page_campaign",
            "orders",
            posexplode("estimates").alias("quantile", "estimate"),
        )
    )
    group_keys = ["page_campaign", "orders", "quantile"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy(asc_nulls_first("tied"))
    )
    meets_target_rank = col("reached") >= lit(probabilities)[col("quantile")] * col(
        "orders"
    )

    def select_quantile_value(index: int) -> Column:
        candidate = when(col("quantile") == index, col("tied"))
        return coalesce(F.min(when(meets_target_rank, candidate)), F.max(candidate))

    return (
        join_nulls_equal(order_values, estimates, ["page_campaign"])
        .filter(gb_double <= col("estimate"))
        .groupBy(
            *group_keys, when(gb_double == col("estimate"), col("gb")).alias("tied")
        )
        .count()
        .withColumn("reached", running_count)
        .groupBy("page_campaign", "orders")
        .agg(
            *(
                select_quantile_value(index).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def find_heavy_hitter_deals(
    sources: Sources, min_share: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Find deals with about `min_share` or more of a month's raw deal slots, in a single scan.

    Estimates are within `max_error` as a fraction of the month's slots. Every deal with at least
    `min_share + max_error` is returned, and none with less than `min_share - max_error`.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("the error must be positive and less than half the share")
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its row count.
    num_counters = lit(int(3.5 / max_error) + 1)
    top_k = lit(int(1 / (min_share - max_error)) + 1)
    sketches = (
        filter_not_null(
            filter_deal_widgets(sources.widgets), ["log_date", "content_name"]
        )
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy(month_start("log_date"), "merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", "content_name", num_counters
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("month_start")
        .agg(
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
            F.sum("rows").alias("month_rows"),
        )
    )
    top_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    deals = sketches.select(
        "month_start", top_items.alias("content_name", "estimated_rows"), "month_rows"
    )
    return deals.filter(col("estimated_rows") >= min_share * col("month_rows"))
