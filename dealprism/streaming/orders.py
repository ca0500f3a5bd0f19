"""Streaming jobs for order attribution and order totals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from dealprism.functions.dates import day_range
from dealprism.functions.measures import MONEY
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import union_all, filter_not_null
from dealprism.plans.columns import AMOUNTS, IMPRESSION_KEY, VIEW_KEY
from dealprism.plans.deals import with_deal_names
from dealprism.plans.orders import BOOKING_COLUMNS, amount_sums
from dealprism.plans.traffic import rename_view_key
from dealprism.scratch import staged
from dealprism.sources.layouts import PartitionLayout, by_id_range, by_plausible_day
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    BIGINT,
    DATE,
    ORDER_EVENTS,
    ORDER_MASTER,
    STRING,
    TIMESTAMP_NTZ,
    WIDGETS,
    extend_schema,
    record_schema,
    make_schema,
)
from dealprism.sources.table import Table
from dealprism.streaming.activity import (
    ACTIVITY_SCHEMA,
    union_slots_and_orders,
    with_activity,
)
from dealprism.streaming.job import StreamingJob

# Maximum gap between the arrival times of an order and its impression. Either may arrive first.
ATTRIBUTION_WINDOW = timedelta(days=2)

_ORDERED_DEAL_SCHEMA = dict(
    event_date=DATE, parent_page_view_id=BIGINT, deal_key=BIGINT, order_id=BIGINT
)


class OrderAttribution(StreamingJob):
    """Attributes orders to impressions incrementally as both streams arrive.

    An unmatched order is written immediately with a null `content_name`, and later matches replace
    that row. Both feeds are logged by arrival date, with duplicate records collapsed into one
    arrival interval, and each micro-batch is joined against the neighboring date partitions. A
    stream-stream join would instead shuffle all duplicates of a hot key to one task, and delay
    unmatched orders until later rows advance the watermark.
    """

    feeds = (ORDER_EVENTS, WIDGETS)

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources, output_dir)
        log_schema = extend_schema(
            ACTIVITY_SCHEMA,
            arrived_on=DATE,
            first_arrival=TIMESTAMP_NTZ,
            last_arrival=TIMESTAMP_NTZ,
        )
        self.log = Table(self.spark, f"{output_dir}/received", log_schema, "arrived_on")
        schema = make_schema(**_ORDERED_DEAL_SCHEMA, content_name=STRING)
        daily_layout = PartitionLayout(by_plausible_day("event_date"))
        self.attributions = Table(
            self.spark, f"{output_dir}/attributions", schema, daily_layout
        )

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        activity_df = union_slots_and_orders(streams).withColumn(
            "arrived_on", col("loaded_at").cast(DATE)
        )
        return {"attributions": self.each_batch(activity_df, self._store)}

    def result(self) -> DataFrame:
        return self.attributions.read()

    def _store(self, batch_df: DataFrame) -> None:
        arrival_aggs = [
            F.min("loaded_at").alias("first_arrival"),
            F.max("loaded_at").alias("last_arrival"),
        ]
        self.log.append(
            batch_df.groupBy(*ACTIVITY_SCHEMA.names, "arrived_on").agg(*arrival_aggs)
        )
        orders_df = filter_not_null(
            with_activity(self.sources, batch_df).order_events, _ORDERED_DEAL_SCHEMA
        )
        with staged(self.spark, self._spans_near(batch_df)) as intervals_df:
            matches_df = _matches(with_activity(self.sources, intervals_df))
            with staged(
                self.spark,
                union_all([matches_df, orders_df.select(*_ORDERED_DEAL_SCHEMA)]),
            ) as updates_df:
                self._merge(updates_df)

    def _spans_near(self, batch_df: DataFrame) -> DataFrame:
        """Read log rows for the batch's page views from partitions within the attribution window.

        Only the few page views that have an order in those partitions are returned.
        """
        candidate_dates = {
            candidate_date
            for arrival_date in self.log.partitions_of(batch_df)
            for candidate_date in day_range(
                arrival_date - ATTRIBUTION_WINDOW, arrival_date + ATTRIBUTION_WINDOW
            )
        }
        intervals_df = self.log.read(candidate_dates)
        order_views_df = (
            filter_not_null(intervals_df, ["order_id"]).select(*VIEW_KEY).distinct()
        )
        view_keys_df = order_views_df.join(
            batch_df.select(*VIEW_KEY).distinct(), VIEW_KEY
        )
        return join_skewed(intervals_df, view_keys_df, VIEW_KEY, "left_semi")

    def _merge(self, updates_df: DataFrame) -> None:
        partitions = self.attributions.partitions_of(updates_df)
        combined_df = (
            self.attributions.read(partitions).unionByName(updates_df).distinct()
        )
        matched_df = filter_not_null(combined_df, ["content_name"])
        unmatched_df = combined_df.join(
            matched_df, list(_ORDERED_DEAL_SCHEMA), "left_anti"
        )
        self.attributions.replace(matched_df.unionByName(unmatched_df), partitions)


class OrderTotals(StreamingJob):
    """Maintains one row of monetary totals per order as bookings, top-ups and refunds arrive.

    The deduplicated booking log and the totals are partitioned by order ID range. Each micro-batch
    reads and rewrites only the partitions containing its orders, which are few when IDs increase
    over time.
    """

    feeds = (ORDER_MASTER,)

    def __init__(self, sources: Sources, output_dir: str):
        super().__init__(sources, output_dir)
        layout = PartitionLayout(by_id_range("order_id"))
        log_schema = extend_schema(record_schema(ORDER_MASTER), arrived_on=DATE)
        self.log = Table(self.spark, f"{output_dir}/received", log_schema, layout)
        schema = make_schema(
            order_id=BIGINT,
            bookings=BIGINT,
            **dict.fromkeys(AMOUNTS, MONEY),
            units=BIGINT,
            last_changed_on=DATE,
        )
        self.totals = Table(self.spark, f"{output_dir}/order_totals", schema, layout)

    def sinks(self, streams: Sources) -> dict[str, DataStreamWriter]:
        arrived_on = col("loaded_at").cast(DATE).alias("arrived_on")
        bookings = streams.order_master.select(*BOOKING_COLUMNS, arrived_on)
        return {"totals": self.each_batch(bookings, self._store)}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _store(self, bookings: DataFrame) -> None:
        partitions = self.log.partitions_of(bookings)
        self.log.append(bookings, partitions)
        order_ids_df = bookings.select("order_id").distinct()
        totals_df = (
            join_skewed(
                self.log.read(partitions), order_ids_df, "order_id", "left_semi"
            )
            .groupBy(*BOOKING_COLUMNS)
            .agg(F.min("arrived_on").alias("arrived_on"))
            .groupBy("order_id")
            .agg(
                count("*").alias("bookings"),
                *amount_sums(),
                F.sum("units_sold").alias("units"),
                F.max("arrived_on").alias("last_changed_on"),
            )
        )
        self.totals.replace_keys(totals_df, order_ids_df)


def _matches(spans: Sources) -> DataFrame:
    """Join orders to the deal impressions that arrived within the attribution window.

    Arrival intervals are shorter than the window, so if two intervals are within the window of
    each other, at least one pair of their endpoints (actual arrival times) is too.
    """
    orders_df = with_deal_names(rename_view_key(spans.order_events), spans)
    slots_df = spans.widgets.select(
        *IMPRESSION_KEY,
        (col("first_arrival") - ATTRIBUTION_WINDOW).alias("opens"),
        (col("last_arrival") + ATTRIBUTION_WINDOW).alias("closes"),
    )
    return (
        orders_df.join(slots_df.hint("merge"), IMPRESSION_KEY)
        .filter(col("last_arrival") >= col("opens"))
        .filter(col("first_arrival") <= col("closes"))
        .select("log_date", "page_id", "deal_key", "order_id", "content_name")
        .toDF(*_ORDERED_DEAL_SCHEMA, "content_name")
    )
