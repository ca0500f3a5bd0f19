"""Campaign dashboard tables, built from the exposed deals that underlie the report.

The measures of an exposed row correspond to the report's in-campaign measures.
"""

from itertools import chain, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_sub,
    desc,
    explode,
    lead,
    row_number,
    sequence,
    when,
)

from dealprism.functions.dates import month_start
from dealprism.functions.measures import MONEY, safe_divide, sum_sparse_money
from dealprism.operators.joins import sort_for_compression
from dealprism.operators.ranking import top_per_group
from dealprism.operators.split import MeasureSplit, split_in_out
from dealprism.plans.columns import AMOUNTS, DEAL_DAY_KEY
from dealprism.plans.rollup import count_sums, headline_sums
from dealprism.plans.stripes import salted_deal_day_key, aggregate_with_salt
from dealprism.rules import NO_CAMPAIGN

HEADLINE_MEASURES = ["impressions", "orders", "gb"]


def campaign_scorecard(exposed: DataFrame) -> DataFrame:
    """Compare each campaign with the other same-day traffic of the deals it showed.

    Unlike in the report, the `out_*` columns exclude the campaign's own rows under other headers.
    """
    splits = [
        MeasureSplit(name, f"in_{name}", f"out_{name}", f"all_{name}")
        for name in HEADLINE_MEASURES
    ]
    daily_totals = aggregate_with_salt(
        exposed, [*DEAL_DAY_KEY, "page_campaign"], *headline_sums()
    )
    split_columns = [name for split in splits for name in (split.inside, split.outside)]
    lift = safe_divide(
        safe_divide("in_orders", "in_impressions"),
        safe_divide("out_orders", "out_impressions"),
    )
    return (
        split_in_out(daily_totals, salted_deal_day_key(daily_totals), splits)
        .filter(col("page_campaign") != NO_CAMPAIGN)
        .groupBy("page_campaign")
        .agg(
            count_distinct("content_name").alias("deals"),
            count_distinct("log_date").alias("active_days"),
            *(F.sum(name).alias(name) for name in split_columns),
        )
        .withColumn("lift", lift)
    )


def campaign_daily_trend(exposed: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per campaign, with 7-day rolling and cumulative totals."""
    campaign_window = Window.partitionBy("page_campaign").orderBy("log_date")
    daily_totals = exposed.groupBy("page_campaign", "log_date").agg(*headline_sums())
    gap_end = coalesce(date_sub(lead("log_date").over(campaign_window), 1), "log_date")
    date_ranges = daily_totals.withColumn("days", sequence("log_date", gap_end))
    is_active = col("day") == col("log_date")
    series = date_ranges.withColumn("day", explode("days")).select(
        "page_campaign",
        col("day").alias("log_date"),
        *(
            when(is_active, col(name)).otherwise(0).alias(name)
            for name in HEADLINE_MEASURES
        ),
    )
    rolling_window = campaign_window.rowsBetween(-6, 0)
    return series.withColumns(
        {
            f"{name}_7d": F.sum(name).over(rolling_window)
            for name in ("impressions", "orders")
        }
    ).withColumns(
        {
            "order_rate_7d": safe_divide("orders_7d", "impressions_7d"),
            "gb_to_date": F.sum("gb").over(campaign_window).cast(MONEY),
        }
    )


def campaign_taxonomy_cube(exposed: DataFrame) -> DataFrame:
    """Aggregate the report over every grouping set of month, campaign and taxonomy name.

    `rolled_up` is the grouping ID, with bits 4, 2 and 1 set when those dimensions are rolled up.
    Flagging each deal's first row per group in every grouping set makes distinct deal counts
    additive, so the cube's eightfold expansion applies only to pre-aggregated rows.
    """
    dimensions = ["month_start", "page_campaign", "txnmy_pds_v3_name"]
    money_sums = [sum_sparse_money(name).alias(name) for name in AMOUNTS]
    deal_months = (
        exposed.select("*", month_start("log_date"))
        .groupBy(*dimensions, "content_name")
        .agg(*count_sums(), *money_sums)
    )
    grouping_sets = product(*(([name], []) for name in dimensions))
    deal_windows = (
        Window.partitionBy("content_name", *chain(*keys)) for keys in grouping_sets
    )
    first_row_flags = {
        f"deals_{grouping_id}": (
            row_number().over(window.orderBy(*dimensions)) == 1
        ).cast("int")
        for grouping_id, window in enumerate(deal_windows)
    }
    flagged = (
        sort_for_compression(deal_months, "content_name")
        .repartition("content_name")
        .withColumns(first_row_flags)
    )
    sums = [
        *(
            F.sum(name).alias(name)
            for name in (*first_row_flags, "impressions", "orders")
        ),
        *money_sums,
    ]
    cube = (
        flagged.groupBy(*dimensions)
        .agg(*sums)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sums)
        .withColumn("deals", array(*first_row_flags)[col("rolled_up")])
    )
    return cube.select(
        "rolled_up", *dimensions, "deals", "impressions", "orders", *AMOUNTS
    )


def campaign_top_deals(exposed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` deals per campaign and month, ranked by bookings, then impressions."""
    deal_months = (
        exposed.filter(col("page_campaign") != NO_CAMPAIGN)
        .groupBy("page_campaign", month_start("log_date"), "content_name")
        .agg(*headline_sums())
    )
    group_keys = ["page_campaign", "month_start"]
    sort_order = [desc("gb"), desc("impressions"), "content_name"]
    ranked = top_per_group(deal_months, group_keys, sort_order, k, "deal_rank")
    return ranked.select(*group_keys, "deal_rank", "content_name", *HEADLINE_MEASURES)
