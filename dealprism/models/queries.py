"""Query entry points that each fit and apply a model over a folder of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealprism.models import bots, effects, forecast, propensity, segments, taxonomy
from dealprism.models.uplift import UpliftModel
from dealprism.plans.rollup import count_rollup, impression_rollup
from dealprism.sources.raw import Sources

# The end of the reporting period is held out to evaluate predictions.
FIRST_SCORED_DAY = date(2015, 6, 1)
LAST_DAY_BEFORE_FORECAST = date(2015, 6, 30)


def campaign_effects_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each campaign's effect on order rate, controlling for the deals it showed."""
    return effects.fit_campaign_effects(
        count_rollup(Sources.of_report_period(spark, input_dir))
    )


def campaign_credit_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute orders from multi-campaign views in proportion to campaign order rates."""
    return effects.fit_campaign_credit(Sources.from_folder(spark, input_dir))


def order_propensity_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict same-day order probability for the last two months of impressions."""
    return propensity.score_order_propensity(
        Sources.of_report_period(spark, input_dir), FIRST_SCORED_DAY
    )


def campaign_uplift_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the incremental orders from featuring a deal in a campaign."""
    return UpliftModel(Sources.of_report_period(spark, input_dir)).featured_deals()


def campaign_deal_picks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend the ten active deals with the highest uplift for each campaign's next run."""
    return UpliftModel(Sources.of_report_period(spark, input_dir)).picks()


def taxonomy_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict a taxonomy name for every deal, including unlabelled deals."""
    return taxonomy.impute_taxonomy(Sources.from_folder(spark, input_dir))


def bot_flag_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict bot probability for every page view, even if its flags are missing or conflict."""
    return bots.score_bots(Sources.from_folder(spark, input_dir))


def header_impression_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks of deal impressions per site section, alongside the actuals."""
    rollup = impression_rollup(Sources.of_report_period(spark, input_dir))
    return forecast.forecast_header_impressions(rollup, LAST_DAY_BEFORE_FORECAST)


def deal_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster deals into six segments by reach, traffic mix and order rate."""
    return segments.cluster_deals(
        count_rollup(Sources.of_report_period(spark, input_dir))
    )
