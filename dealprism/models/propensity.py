"""Estimate the probability that an impression leads to a same-day order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1

from dealprism.models.factors import RateModel
from dealprism.models.features import (
    FEATURE_PRIORS,
    build_impression_features,
    aggregate_by_features,
    pick_placement,
)
from dealprism.plans.columns import VIEW_KEY
from dealprism.plans.traffic import rename_view_key, page_info
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources


def score_order_propensity(
    sources: Sources, first_scored_day: date, sweeps: int = 2
) -> DataFrame:
    """Train on impressions before `first_scored_day` and `score` order probability for the rest."""
    min_campaign = F.min("page_campaign").alias("page_campaign")
    views = (
        rename_view_key(page_info(sources))
        .groupBy(*VIEW_KEY)
        .agg(pick_placement(), min_campaign)
    )
    impressions = materialize(build_impression_features(sources, views))
    is_holdout = col("log_date") >= first_scored_day
    train_counts = materialize(
        aggregate_by_features(impressions.filter(~is_holdout), FEATURE_PRIORS)
    )
    predictions = RateModel.fit(train_counts, FEATURE_PRIORS, sweeps).with_rate(
        impressions.filter(is_holdout)
    )
    order_probability = -expm1(-col("rate"))
    return predictions.select(
        "log_date",
        "page_id",
        "content_name",
        "ordered",
        order_probability.alias("score"),
    )
