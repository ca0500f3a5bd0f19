"""Analyses of campaign lift, overlap and featured deals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, unix_date, when

from dealprism.functions.dates import day_range_window
from dealprism.functions.measures import zero_if_null, safe_divide
from dealprism.operators.cooccurrence import count_shared_groups
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import DEAL_DAY_KEY, VIEW_KEY
from dealprism.plans.deals import filter_known_deals
from dealprism.plans.details import shown_deal_outcomes
from dealprism.plans.rollup import count_sums, headline_sums
from dealprism.plans.traffic import (
    campaign_views,
    extracted_views,
    join_views,
    rename_view_key,
    view_arms,
)
from dealprism.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources

# Composite key identifying a deal within a campaign.
CAMPAIGN_DEAL_KEYS = ["page_campaign", "content_name"]


def campaign_stratified_lift(sources: Sources) -> DataFrame:
    """Compare each campaign's order rate with non-campaign views of the same deal and day.

    `lift` is the Mantel-Haenszel risk ratio over deal-days with both campaign and control views.
    """
    views = join_views(view_arms(sources), extracted_views(sources))
    arm_counts = (
        shown_deal_outcomes(sources, views)
        .groupBy(*DEAL_DAY_KEY, "page_campaign")
        .agg(count("*").alias("impressions"), count_if("ordered").alias("converted"))
    )
    is_control = col("page_campaign").isNull()
    deal_day_window = Window.partitionBy(*DEAL_DAY_KEY)
    control_sums = {
        f"control_{name}": F.sum(when(is_control, col(name))).over(deal_day_window)
        for name in ("impressions", "converted")
    }
    strata = filter_not_null(
        arm_counts.withColumns(control_sums), ["page_campaign", "control_impressions"]
    )
    stratum_size = col("impressions") + col("control_impressions")
    lift = safe_divide(
        F.sum(col("converted") * safe_divide("control_impressions", stratum_size)),
        F.sum(col("control_converted") * safe_divide("impressions", stratum_size)),
    )
    return (
        filter_known_deals(strata, sources)
        .groupBy("page_campaign")
        .agg(
            count("*").alias("deal_days"),
            *(
                F.sum(name).alias(name)
                for name in ("impressions", "converted", *control_sums)
            ),
            lift.alias("lift"),
        )
    )


def campaign_overlap(sources: Sources) -> DataFrame:
    """Compute the shared view count and Jaccard similarity for each pair of campaigns."""
    attributions = filter_not_null(
        rename_view_key(campaign_views(sources)), ["page_campaign"]
    )
    attributions = materialize(
        attributions.withColumnRenamed("page_campaign", "member")
    )
    view_counts = attributions.groupBy("member").count()
    pairs = count_shared_groups(attributions, VIEW_KEY).toDF(
        "campaign_a", "campaign_b", "shared_views"
    )
    pairs = join_skewed(pairs, view_counts.toDF("campaign_a", "views_a"), "campaign_a")
    pairs = join_skewed(pairs, view_counts.toDF("campaign_b", "views_b"), "campaign_b")
    union_size = col("views_a") + col("views_b") - col("shared_views")
    pair_counts = pairs.select(
        "campaign_a", "campaign_b", "views_a", "views_b", "shared_views"
    )
    return pair_counts.withColumn("overlap", safe_divide("shared_views", union_size))


def campaign_deal_runs(rollup: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a campaign featured a deal, with totals per run."""
    featured_deals = filter_not_null(rollup, ["page_campaign"])
    daily_totals = featured_deals.groupBy(*CAMPAIGN_DEAL_KEYS, "log_date").agg(
        *headline_sums()
    )
    window = Window.partitionBy(*CAMPAIGN_DEAL_KEYS)
    # Gaps and islands: date minus row number is constant across consecutive days.
    run_id = unix_date("log_date") - row_number().over(window.orderBy("log_date"))
    runs = (
        daily_totals.withColumn("run", run_id)
        .groupBy(*CAMPAIGN_DEAL_KEYS, "run")
        .agg(
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
            count("*").cast("int").alias("run_days"),
            *(F.sum(name).alias(name) for name in ("impressions", "orders", "gb")),
        )
        .withColumn("run_number", row_number().over(window.orderBy("first_day")))
    )
    return runs.select(
        *CAMPAIGN_DEAL_KEYS,
        "first_day",
        "last_day",
        "run_days",
        "run_number",
        "impressions",
        "orders",
        "gb",
    )


def campaign_entry_before_after(
    rollup: DataFrame,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Compare a deal's total traffic in the week before and the week starting at campaign entry.

    Only entries for which both weeks fall within the rollup's date range are returned.
    """
    measures = ("impressions", "orders")
    daily_totals = materialize(
        rollup.groupBy(*DEAL_DAY_KEY, "page_campaign").agg(*count_sums())
    )
    week_windows = {
        "before": day_range_window(["content_name"], "log_date", -7, -1),
        "after": day_range_window(["content_name"], "log_date", 0, 6),
    }
    deal_sums = {
        f"{name}_{period}": zero_if_null(F.sum(name).over(window))
        for period, window in week_windows.items()
        for name in measures
    }
    deal_days = daily_totals.groupBy(*DEAL_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    campaign_window = day_range_window(CAMPAIGN_DEAL_KEYS, "log_date", 0, 6)
    campaign_sums = {
        f"campaign_{name}_after": F.sum(name).over(campaign_window) for name in measures
    }
    entry_day = F.min("log_date").over(Window.partitionBy(*CAMPAIGN_DEAL_KEYS))
    entries = (
        filter_not_null(daily_totals, ["page_campaign"])
        .withColumns({**campaign_sums, "entry_day": entry_day})
        .filter(col("log_date") == col("entry_day"))
        .filter(
            col("entry_day").between(first_day + timedelta(7), last_day - timedelta(6))
        )
    )
    comparison = entries.join(deal_days.withColumns(deal_sums), DEAL_DAY_KEY)
    return comparison.select(
        *CAMPAIGN_DEAL_KEYS, "entry_day", *deal_sums, *campaign_sums
    )
