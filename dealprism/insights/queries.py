"""Query entry points that run each analysis on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from dealprism.insights import (
    aliases,
    attribution,
    bridge,
    campaigns,
    dashboard,
    experiments,
    exposure,
    portfolio,
)
from dealprism.plans.queries import deal_rollup, exposed_deals, rollup_with_taxonomy
from dealprism.plans.rollup import count_rollup
from dealprism.plans.traffic import human_impressions
from dealprism.sources.raw import Sources


def campaign_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each campaign with out-of-campaign traffic for the same deals and days."""
    return dashboard.campaign_scorecard(exposed_deals(spark, input_dir))


def campaign_daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with rolling 7-day and cumulative totals."""
    return dashboard.campaign_daily_trend(exposed_deals(spark, input_dir))


def campaign_taxonomy_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the report into a cube over month, campaign and taxonomy name."""
    return dashboard.campaign_taxonomy_cube(exposed_deals(spark, input_dir))


def campaign_top_deals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten deals by bookings for each campaign and month."""
    return dashboard.campaign_top_deals(exposed_deals(spark, input_dir))


def campaign_stratified_lift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each campaign's order lift, stratified by deal-day to control for deal mix."""
    return campaigns.campaign_stratified_lift(
        Sources.of_report_period(spark, input_dir)
    )


def campaign_experiment_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each campaign's treatment effect per page view against its randomised holdout."""
    return experiments.campaign_experiment_results(
        Sources.from_folder(spark, input_dir)
    )


def campaign_bookings_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each campaign's monthly bookings change into deal mix, exposure and yield."""
    return bridge.campaign_bookings_bridge(deal_rollup(spark, input_dir))


def campaign_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of campaigns that share page views."""
    return campaigns.campaign_overlap(Sources.from_folder(spark, input_dir))


def campaign_deal_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the runs of consecutive days on which each campaign featured each deal."""
    return campaigns.campaign_deal_runs(deal_rollup(spark, input_dir))


def campaign_entry_before_after(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare deal traffic before and after campaign entry to check for incremental traffic."""
    rollup = count_rollup(Sources.of_report_period(spark, input_dir))
    return campaigns.campaign_entry_before_after(rollup)


def deal_impression_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a monthly histogram of deal-days by impression count."""
    return exposure.deal_impression_bins(
        human_impressions(Sources.from_folder(spark, input_dir))
    )


def deal_impression_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect spikes in the daily impressions of active deals."""
    return exposure.deal_impression_spikes(
        human_impressions(Sources.from_folder(spark, input_dir))
    )


def deals_shown_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each deal's top five co-occurring deals by shared pages."""
    return exposure.deals_shown_together(
        human_impressions(Sources.from_folder(spark, input_dir))
    )


def deal_bookings_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the concentration of bookings and impressions among the top deals."""
    return portfolio.deal_bookings_concentration(deal_rollup(spark, input_dir))


def taxonomy_monthly_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly impressions, bookings and month-over-month growth per taxonomy."""
    return portfolio.taxonomy_monthly_growth(rollup_with_taxonomy(spark, input_dir))


def deal_age_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate deal activity by launch-month cohort and weeks since launch."""
    return portfolio.deal_age_curve(
        count_rollup(Sources.of_report_period(spark, input_dir))
    )


def deal_alias_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the deal keys that identify the same offer across relaunches and renames."""
    return aliases.deal_alias_groups(Sources.from_folder(spark, input_dir))


def offer_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each offer's metrics across its relaunches and renames."""
    sources = Sources.from_folder(spark, input_dir)
    return aliases.offer_results(deal_rollup(spark, input_dir), sources)


def placement_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute deal open and order rates by page type and browse header."""
    return attribution.placement_funnel(Sources.of_report_period(spark, input_dir))


def fractional_order_credit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each order equally across its campaigns, so credits sum to the actual totals."""
    return attribution.fractional_order_credit(
        Sources.of_report_period(spark, input_dir)
    )


def campaign_refunds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each campaign's refund rate and net-to-gross bookings ratio."""
    return attribution.campaign_refunds(Sources.of_report_period(spark, input_dir))


def lookback_order_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each campaign's attributed orders by lag in days, using a 7-day lookback window."""
    return attribution.lookback_order_attribution(Sources.from_folder(spark, input_dir))
