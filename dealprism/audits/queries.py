"""Query entry points that run the audits on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from dealprism.audits import feeds, orders, traffic
from dealprism.sources.raw import Sources


def source_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the eight raw tables before a load."""
    return feeds.source_profile(Sources.from_folder(spark, input_dir))


def daily_feed_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which a feed is missing or its volume is too low for reporting."""
    return feeds.daily_feed_coverage(Sources.from_folder(spark, input_dir))


def late_arrival_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each feed's arrival lag to determine when a day can be finalized."""
    return feeds.late_arrival_profile(Sources.from_folder(spark, input_dir))


def impression_settling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the lag in days until each month's impressions are all available for reporting."""
    return feeds.impression_arrival_latency(Sources.of_report_period(spark, input_dir))


def extract_overlap_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the two page extracts on their overlapping dates."""
    return feeds.extract_overlap_check(Sources.from_folder(spark, input_dir))


def impression_attrition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the widget rows kept for the rollup and those excluded by each rule."""
    return traffic.impression_attrition(Sources.from_folder(spark, input_dir))


def deal_dimension_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show which displayed deals are dropped or fanned out by the dimension joins."""
    return traffic.deal_dimension_audit(Sources.from_folder(spark, input_dir))


def campaign_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find spelling variants that split a campaign's metrics across multiple names."""
    return traffic.campaign_spelling_variants(Sources.from_folder(spark, input_dir))


def campaign_traffic_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how much of each campaign's monthly traffic the report discards, and why."""
    return traffic.campaign_traffic_quality(Sources.from_folder(spark, input_dir))


def order_attribution_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ordered deals that the report cannot attribute to an impression."""
    return orders.order_attribution_gaps(Sources.of_report_period(spark, input_dir))


def order_master_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile order events with booked amounts for each order."""
    return orders.order_master_reconciliation(Sources.from_folder(spark, input_dir))


def order_double_counting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders whose amounts are counted more than once in the detail table."""
    return orders.order_double_counting(Sources.of_report_period(spark, input_dir))
