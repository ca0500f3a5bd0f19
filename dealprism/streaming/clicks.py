"""Streaming jobs for the clickstream feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from dealprism.functions.dates import arrival_lag_days
from dealprism.plans.traffic import filter_human_clicks
from dealprism.rules import BOT_FLAG, HUMAN_FLAG
from dealprism.sources.layouts import PartitionLayout, by_month, by_plausible_day
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    BIGINT,
    CLICKS,
    DATE,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from dealprism.sources.table import Table
from dealprism.streaming.job import StreamingJob

# A click is on time if it arrives on its event date or up to this many days later.
ALLOWED_LATENESS_DAYS = 7

# The monitor counts a click as late if it arrives at least this many days after its event date.
LATE_THRESHOLD_DAYS = 2

_VIEW_SCHEMA = make_schema(event_date=DATE, page_view_id=BIGINT, page_campaign=STRING)
_MONITOR_COUNTS = [
    "click_rows",
    "bot_rows",
    "unflagged_rows",
    "campaign_rows",
    "late_rows",
]


class CampaignViews(StreamingJob):
    """Appends on-time human page views, deduplicated per campaign.

    Clicks that arrive before their event date or beyond the allowed lateness are quarantined.
    Each batch is deduplicated against the affected partitions, so files may arrive in any order.
    """

    feeds = (CLICKS,)

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources, output_dir)
        layout = PartitionLayout(by_plausible_day("event_date"))
        self.views = Table(
            self.spark, f"{output_dir}/campaign_views", _VIEW_SCHEMA, layout
        )
        self.untimely_dir = f"{output_dir}/untimely_clicks"

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        clicks_df = filter_human_clicks(streams.clicks)
        is_on_time = arrival_lag_days("event_date").between(0, ALLOWED_LATENESS_DAYS)
        views_df = clicks_df.filter(is_on_time).select(*_VIEW_SCHEMA.names)
        quarantine_writer = clicks_df.filter(~is_on_time).writeStream.format("parquet")
        return {
            "views": self.each_batch(views_df, self.views.append),
            "untimely": quarantine_writer.option("path", self.untimely_dir),
        }

    def result(self) -> DataFrame:
        return self.views.read()

    def untimely_clicks(self) -> DataFrame:
        """Read the quarantined human clicks."""
        return self.spark.read.schema(SOURCE_SCHEMAS[CLICKS]).parquet(self.untimely_dir)


class FeedMonitor(StreamingJob):
    """Counts click, bot, campaign and late rows in six-hour sliding windows of ingestion time.

    Windows are upserted as they change and never expire, so late rows are never dropped. State
    grows by only eight windows per day.
    """

    feeds = (CLICKS,)

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources, output_dir)
        schema = make_schema(
            window_start=TIMESTAMP_NTZ, **dict.fromkeys(_MONITOR_COUNTS, BIGINT)
        )
        layout = PartitionLayout(by_month("window_start"))
        self.windows = Table(self.spark, f"{output_dir}/windows", schema, layout)

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        flag = col("bot_ind")
        is_unflagged = flag.isNull() | ~flag.isin(HUMAN_FLAG, BOT_FLAG)
        counts_df = (
            streams.clicks.groupBy(window("loaded_at", "6 hours", "3 hours"))
            .agg(
                count("*").alias("click_rows"),
                count_if(flag == BOT_FLAG).alias("bot_rows"),
                count_if(is_unflagged).alias("unflagged_rows"),
                count("page_campaign").alias("campaign_rows"),
                count_if(arrival_lag_days("event_date") >= LATE_THRESHOLD_DAYS).alias(
                    "late_rows"
                ),
            )
            .select(col("window.start").alias("window_start"), *_MONITOR_COUNTS)
        )
        return {"windows": self.each_batch(counts_df, self._store).outputMode("update")}

    def result(self) -> DataFrame:
        return self.windows.read()

    def _store(self, counts_df: DataFrame) -> None:
        self.windows.upsert(counts_df, ["window_start"])
