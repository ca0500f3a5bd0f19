"""Estimate campaign effects, controlling for the deals shown and for co-occurring campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from dealprism.functions.measures import zero_if_null
from dealprism.models.factors import RateModel
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import union_all, filter_not_null
from dealprism.plans.columns import VIEW_KEY
from dealprism.plans.orders import filter_converted_visits
from dealprism.plans.rollup import count_sums
from dealprism.plans.traffic import campaign_views, rename_view_key
from dealprism.scratch import cached, materialize, release
from dealprism.sources.raw import Sources

EFFECT_FEATURES = {"deal": "content_name", "campaign": "page_campaign"}


def fit_campaign_effects(rollup: DataFrame, sweeps: int = 10) -> DataFrame:
    """Fit one order-rate `factor` per deal and per campaign, treating null as its own campaign."""
    counts = materialize(rollup.groupBy(*EFFECT_FEATURES.values()).agg(*count_sums()))
    model = RateModel.fit(counts, dict.fromkeys(EFFECT_FEATURES.values(), 1.0), sweeps)
    release(counts)
    return union_all(
        model.factors[feature]
        .withColumnRenamed(feature, "name")
        .select(lit(kind).alias("kind"), "*")
        for kind, feature in EFFECT_FEATURES.items()
    )


def fit_campaign_credit(sources: Sources, iterations: int = 10) -> DataFrame:
    """Attribute orders from multi-campaign views in proportion to fitted campaign order rates.

    Credit and rates depend on each other, so they are updated in turn (expectation-maximisation).
    Only the few multi-campaign views with orders are reattributed in each iteration.
    """
    candidates = materialize(_attribution_candidates(sources))
    is_multi_campaign = col("campaigns") > 1
    shared_views = materialize(
        filter_not_null(candidates, ["orders"]).filter(is_multi_campaign)
    )
    direct_credit = materialize(
        candidates.groupBy("page_campaign").agg(
            count("*").alias("page_views"),
            zero_if_null(F.sum(when(~is_multi_campaign, col("orders"))))
            .cast("double")
            .alias("credit"),
        )
    )
    release(candidates)

    rates = materialize(
        direct_credit.select("page_campaign", lit(1.0).alias("order_rate"))
    )
    with cached(shared_views):
        for _ in range(iterations):
            previous_rates, rates = rates, materialize(
                _update_rates(rates, shared_views, direct_credit)
            )
            release(previous_rates)
    release(shared_views, direct_credit)
    return rates


def _update_rates(
    rates: DataFrame, shared_views: DataFrame, direct_credit: DataFrame
) -> DataFrame:
    views_with_rates = join_skewed(shared_views, rates, "page_campaign")
    rate_totals = views_with_rates.groupBy(*VIEW_KEY).agg(
        F.sum("order_rate").alias("view_rate")
    )
    credit = col("orders") * col("order_rate") / col("view_rate")
    shared_credit = join_skewed(views_with_rates, rate_totals, VIEW_KEY).select(
        "page_campaign", credit.alias("credit")
    )
    return (
        union_all([direct_credit, shared_credit])
        .groupBy("page_campaign")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.sum("credit").alias("order_credit"),
        )
        .withColumn("order_rate", col("order_credit") / col("page_views"))
    )


def _attribution_candidates(sources: Sources) -> DataFrame:
    """Return each view's non-null campaigns with its `campaigns` and nullable `orders` counts."""
    orders = (
        rename_view_key(filter_converted_visits(sources.order_events))
        .groupBy(*VIEW_KEY)
        .agg(count_distinct("order_id").alias("orders"))
    )
    views = rename_view_key(filter_not_null(campaign_views(sources), ["page_campaign"]))
    counts = (
        views.groupBy(*VIEW_KEY)
        .agg(count("*").alias("campaigns"))
        .join(orders, VIEW_KEY, "left")
    )
    return join_skewed(views, counts, VIEW_KEY)
