"""Streaming jobs that maintain exact impression counts with arbitrarily late data.

Each job logs the distinct impressions received and recomputes the partitions affected by a batch.
The log and result are partitioned by day and deal hash bucket, so a late row recomputes only one
bucket of its day. Replaying a batch is idempotent: it logs nothing and recomputes the same rows.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dealprism.operators.rowsets import union_all
from dealprism.plans.codes import DealCodes
from dealprism.plans.columns import DEAL_CODE, REPORT_SCHEMA
from dealprism.plans.deals import deal_links, deal_names
from dealprism.plans.report import build_report
from dealprism.plans.stripes import aggregate_and_join_deals
from dealprism.plans.traffic import campaign_impressions, filter_deal_slots
from dealprism.rules import REPORT_DAYS
from dealprism.sources.layouts import PartitionLayout, by_day, by_hash, by_plausible_day
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    BIGINT,
    DATE,
    ORDER_EVENTS,
    STRING,
    WIDGETS,
    record_schema,
    make_schema,
)
from dealprism.sources.table import Table
from dealprism.streaming.activity import union_slots_and_orders, with_activity
from dealprism.streaming.job import StreamingJob

# Each bucket adds at least one file per day, so increase this only for high daily volumes. Target
# a few hundred megabytes of log per bucket. The count cannot change once a job has written data.
DEAL_BUCKETS = 2

_COUNT_KEY = dict(log_date=DATE, content_name=STRING, page_campaign=STRING)


class _DealDayJob(StreamingJob):
    """Base for jobs that recompute (day, bucket) partitions from a `log` of distinct deal slots."""

    def __init__(self, sources: Sources, output_dir: str, buckets: int):
        super().__init__(sources, output_dir)
        self.by_deal = by_hash("content_name", buckets)
        layout = PartitionLayout(by_plausible_day("log_date"), self.by_deal)
        self.log = self._table_by_deal("received", record_schema(WIDGETS), layout)

    def _table_by_deal(
        self, name: str, schema: StructType, layout: PartitionLayout
    ) -> Table:
        path = f"{self.output_dir}/{name}"
        return Table(self.spark, path, schema, layout, sort_by=["content_name"])


class DealImpressions(_DealDayJob):
    """Maintains distinct human page view counts per day, known deal and campaign."""

    feeds = (WIDGETS,)

    def __init__(self, sources: Sources, output_dir: str, buckets: int = DEAL_BUCKETS):
        super().__init__(sources, output_dir, buckets)
        schema = make_schema(**_COUNT_KEY, deal_impressions=BIGINT)
        self.counts = self._table_by_deal("deal_impressions", schema, self.log.layout)

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        slots_df = filter_deal_slots(streams.widgets).drop("loaded_at")
        return {"counts": self.each_batch(slots_df, self._store)}

    def result(self) -> DataFrame:
        return self.counts.read()

    def _store(self, slots_df: DataFrame) -> None:
        affected = self.log.partitions_of(slots_df)
        self.log.append(slots_df, affected)
        log_df = self.log.read(affected)
        sources = self.sources.on_days(_get_log_date_partitions(log_df)).with_tables(
            {WIDGETS: log_df}
        )
        codes = DealCodes(sources)
        counts_df = aggregate_and_join_deals(
            campaign_impressions(codes.sources).select(*_COUNT_KEY),
            codes.lookup(deal_names(sources)),
            list(_COUNT_KEY),
            count("*").alias("deal_impressions"),
        )
        self.counts.replace(codes.decoded(counts_df).drop(DEAL_CODE), affected)


class ReportUpkeep(_DealDayJob):
    """Incrementally maintains a report that matches the batch report over all rows received.

    Orders are far fewer than impressions and have no deal name, so their log is partitioned by
    day only.
    """

    feeds = (ORDER_EVENTS, WIDGETS)

    def __init__(
        self,
        sources: Sources,
        output_dir: str,
        buckets: int = DEAL_BUCKETS,
        days: Collection[date] = REPORT_DAYS,
    ):
        super().__init__(sources, output_dir, buckets)
        self.days = days
        schema = record_schema(ORDER_EVENTS)
        self.order_log = Table(
            self.spark, f"{output_dir}/received_orders", schema, "event_date"
        )
        layout = PartitionLayout(by_day("log_date"), self.by_deal)
        self.report = self._table_by_deal("exposure_report", REPORT_SCHEMA, layout)

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        activity_df = union_slots_and_orders(streams.on_days(self.days)).drop(
            "loaded_at"
        )
        return {"report": self.each_batch(activity_df, self._store)}

    def result(self) -> DataFrame:
        return self.report.read()

    def _store(self, activity_df: DataFrame) -> None:
        batch_sources = with_activity(self.sources, activity_df)
        self.log.append(batch_sources.widgets)
        self.order_log.append(batch_sources.order_events)
        deal_keys_df = activity_df.select("log_date", "deal_key").distinct()
        order_deals_df = deal_keys_df.join(deal_links(self.sources), "deal_key")
        deal_days_df = union_all([batch_sources.widgets, order_deals_df])
        affected = self.report.partitions_of(deal_days_df)
        days = {day for day, _ in affected}
        slots_df = self.report.within(
            self.log.read(self.log.partitions_of(deal_days_df)), affected
        )
        tables = {WIDGETS: slots_df, ORDER_EVENTS: self.order_log.read(days)}
        self.report.replace(
            build_report(self.sources.with_tables(tables).on_days(days)), affected
        )


def _get_log_date_partitions(slots_df: DataFrame) -> set[date]:
    return PartitionLayout(by_day("log_date")).partitions_of(slots_df)
