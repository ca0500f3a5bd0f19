"""Randomised holdout experiment analysis: each campaign's treatment effect per page view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from dealprism.functions.measures import zero_if_null, safe_divide, sum_money
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import AMOUNTS, VIEW_KEY
from dealprism.plans.orders import filter_converted_visits, with_order_amounts
from dealprism.plans.traffic import human_views, join_views, rename_view_key
from dealprism.sources.raw import Sources

ARMS = ("campaign", "holdout")
METRICS = ("orders", *AMOUNTS)

# Sample ratio mismatch threshold. A fair 50/50 split exceeds it by chance about once in 370 times.
MAX_IMBALANCE_STDDEVS = 3


def campaign_experiment_results(sources: Sources) -> DataFrame:
    """Compare orders and amounts per view between each campaign's arms, with one row per metric.

    `effect` is the difference in means and `standard_error` uses Welch's formula. `unbalanced`
    flags a sample ratio mismatch: views were lost after assignment, so the effect is unreliable.
    """
    outcomes = join_views(
        get_assigned_views(sources), _aggregate_view_outcomes(sources), "left"
    )
    arm_sizes = [count_if(col("arm") == arm).alias(f"{arm}_views") for arm in ARMS]
    metrics = array(*map(_compare_arms, METRICS)).alias("metrics")
    n_treatment, n_holdout = (col(f"{arm}_views") for arm in ARMS)
    is_unbalanced = (n_treatment - n_holdout) ** 2 > MAX_IMBALANCE_STDDEVS**2 * (
        n_treatment + n_holdout
    )
    return (
        outcomes.groupBy("page_campaign")
        .agg(*arm_sizes, metrics)
        .select("*", inline("metrics"))
        .select(
            "page_campaign",
            "metric",
            n_treatment,
            n_holdout,
            "campaign_mean",
            "holdout_mean",
            (col("campaign_mean") - col("holdout_mean")).alias("effect"),
            "standard_error",
            is_unbalanced.alias("unbalanced"),
        )
    )


def get_assigned_views(sources: Sources) -> DataFrame:
    """Return the human page views assigned to exactly one `page_campaign` and `arm`."""
    assignments = filter_not_null(sources.assignments, ["event_date", "page_campaign"])
    views = (
        rename_view_key(assignments.filter(col("arm").isin(*ARMS)))
        .groupBy(*VIEW_KEY)
        .agg(
            F.min(struct("page_campaign", "arm")).alias("first"),
            F.max(struct("page_campaign", "arm")).alias("last"),
        )
        .filter(col("first") == col("last"))
    )
    return join_views(views.select(*VIEW_KEY, "first.*"), human_views(sources))


def _aggregate_view_outcomes(sources: Sources) -> DataFrame:
    """Aggregate same-day order counts and amounts per view, across all deals."""
    visits = filter_not_null(
        rename_view_key(filter_converted_visits(sources.order_events)), VIEW_KEY
    )
    orders = with_order_amounts(
        visits.select(*VIEW_KEY, "order_id").distinct(), sources
    )
    return orders.groupBy(*VIEW_KEY).agg(
        count("*").alias("orders"),
        *(sum_money(amount).alias(amount) for amount in AMOUNTS),
    )


def _compare_arms(metric: str) -> Column:
    arm_values = {arm: when(col("arm") == arm, zero_if_null(metric)) for arm in ARMS}
    means = (
        safe_divide(F.sum(value), count(value)).alias(f"{arm}_mean")
        for arm, value in arm_values.items()
    )
    variance = sum(
        safe_divide(var_samp(value), count(value)) for value in arm_values.values()
    )
    return struct(
        lit(metric).alias("metric"), *means, sqrt(variance).alias("standard_error")
    )
