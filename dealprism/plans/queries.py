"""Read-only queries that run each step of the report on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from dealprism.plans import orders, report, rollup, traffic
from dealprism.rules import NO_CAMPAIGN
from dealprism.sources.raw import Sources


def campaign_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each human page view to its campaigns."""
    return traffic.campaign_views(Sources.from_folder(spark, input_dir))


def routed_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the archive and recent page extracts, selecting the source by date."""
    return traffic.routed_pages(Sources.of_report_period(spark, input_dir))


def page_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the page types, headers and campaigns of each human page view."""
    return traffic.page_info(Sources.of_report_period(spark, input_dir))


def view_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the orders attributed to each page view, by deal key."""
    return orders.view_orders(Sources.from_folder(spark, input_dir))


def deal_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate impressions, orders and amounts by day, deal, header and campaign."""
    return rollup.deal_rollup(Sources.of_report_period(spark, input_dir))


def rollup_with_taxonomy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the daily rollup table: deal totals joined to each of the deal's taxonomy names."""
    return rollup.taxonomy_rollup(Sources.of_report_period(spark, input_dir))


def exposed_deals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the labelled rollup rows for deal-days with campaign exposure."""
    return report.exposed_deals(rollup_with_taxonomy(spark, input_dir))


def in_out_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the in-campaign, out-of-campaign and total measures before nulls are filled."""
    return report.split_campaign_measures(exposed_deals(spark, input_dir))


def rollup_repeats_kept(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rollup without deduplicating source rows, to show how they inflate amounts."""
    return rollup.rollup_with_duplicates(Sources.of_report_period(spark, input_dir))


def report_repeats_kept(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the report with amounts that include duplicate source rows."""
    sources = Sources.of_report_period(spark, input_dir)
    totals = rollup.with_taxonomy(
        rollup.rollup_with_duplicates(sources).drop("detail_rows"), sources
    )
    return report.exposed_to_report(report.exposed_deals(totals))


def report_case_blind(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the report ignoring case and trailing spaces in string columns."""
    sources = Sources.of_report_period(spark, input_dir).case_blind()
    return report.build_report(sources, label=NO_CAMPAIGN.lower())
