"""Bookings concentration, monthly taxonomy growth and deal cohort analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    datediff,
    desc,
    floor,
    lag,
    lit,
    when,
)

from dealprism.functions.dates import month_start
from dealprism.functions.measures import MONEY, safe_divide, sum_if
from dealprism.operators.ranking import with_running_totals
from dealprism.plans.columns import DEAL_DAY_KEY
from dealprism.plans.rollup import count_sums, headline_sums


def deal_bookings_concentration(rollup: DataFrame) -> DataFrame:
    """Rank all deals by bookings, with cumulative shares of bookings and impressions."""
    deals = rollup.groupBy("content_name").agg(*headline_sums()).drop("orders")
    measures = {"deals": lit(1), "gb": col("gb"), "impressions": col("impressions")}
    return with_running_totals(deals, [desc("gb"), "content_name"], measures).select(
        "content_name",
        col("running_deals").alias("deal_rank"),
        "gb",
        "impressions",
        col("running_gb").cast(MONEY).alias("cumulative_gb"),
        safe_divide("running_gb", "total_gb").alias("cumulative_gb_share"),
        safe_divide("running_impressions", "total_impressions").alias(
            "cumulative_impression_share"
        ),
    )


def taxonomy_monthly_growth(rollup: DataFrame) -> DataFrame:
    """Aggregate by taxonomy name and month, with campaign impression share and bookings growth."""
    campaign_impressions = sum_if(col("page_campaign").isNotNull(), "deal_impressions")
    monthly_totals = rollup.groupBy("txnmy_pds_v3_name", month_start("log_date")).agg(
        *headline_sums(),
        safe_divide(campaign_impressions, F.sum("deal_impressions")).alias(
            "campaign_share"
        )
    )
    window = Window.partitionBy("txnmy_pds_v3_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    with_previous_gb = monthly_totals.withColumn(
        "previous_gb", when(is_consecutive, lag("gb").over(window))
    )
    growth = safe_divide(col("gb") - col("previous_gb"), "previous_gb")
    return with_previous_gb.withColumn("gb_growth", growth)


def deal_age_curve(rollup: DataFrame) -> DataFrame:
    """Aggregate deals by launch-month cohort and weeks since their first appearance."""
    launch_day = F.min("log_date").over(Window.partitionBy("content_name"))
    daily_totals = (
        rollup.groupBy(*DEAL_DAY_KEY)
        .agg(*count_sums())
        .withColumn("launch_day", launch_day)
    )
    weekly_totals = daily_totals.groupBy(
        month_start("launch_day").alias("launch_month"),
        floor(datediff("log_date", "launch_day") / 7).cast("int").alias("age_weeks"),
    ).agg(
        count_distinct("content_name").alias("active_deals"),
        F.sum("impressions").alias("impressions"),
        F.sum("orders").alias("orders"),
    )
    # Every deal is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_deals").over(Window.partitionBy("launch_month"))
    return weekly_totals.withColumn("launched_deals", cohort_size).select(
        "launch_month",
        "age_weeks",
        "launched_deals",
        "active_deals",
        "impressions",
        "orders",
    )
