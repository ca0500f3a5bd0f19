"""Trial runs of the streaming jobs. Each replays raw tables and writes to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession

from dealprism.scratch import new_scratch_path
from dealprism.sources.raw import Sources
from dealprism.streaming.clicks import CampaignViews, FeedMonitor
from dealprism.streaming.impressions import DealImpressions, ReportUpkeep
from dealprism.streaming.job import StreamingJob
from dealprism.streaming.orders import OrderAttribution, OrderTotals
from dealprism.streaming.replay import replay


def stream_campaign_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract deduplicated non-bot page views and their campaigns from the clickstream."""
    return _replay_job(CampaignViews, spark, input_dir)


def stream_feed_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute clickstream volume, bot, campaign and late-arrival metrics over sliding windows."""
    return _replay_job(FeedMonitor, spark, input_dir)


def stream_deal_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count impressions per day, deal and campaign from the widget stream."""
    return _replay_job(DealImpressions, spark, input_dir)


def stream_report_upkeep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally update the full report from the impression and order streams."""
    return _replay_job(ReportUpkeep, spark, input_dir)


def stream_order_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match orders to impressions within the attribution window, retaining unmatched orders."""
    return _replay_job(OrderAttribution, spark, input_dir)


def stream_order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally update each order's monetary totals from the booking stream."""
    return _replay_job(OrderTotals, spark, input_dir)


def _replay_job(
    job_class: type[StreamingJob], spark: SparkSession, input_dir: str
) -> DataFrame:
    job = job_class(
        Sources.from_folder(spark, input_dir), new_scratch_path(spark, "stream")
    )
    return replay(job, new_scratch_path(spark, "inbox"))
