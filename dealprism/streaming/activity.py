"""Combine deal slots and orders into one stream so both feeds arrive in the same micro-batch."""

from pyspark.sql import DataFrame

from dealprism.plans.orders import filter_converted_visits
from dealprism.plans.traffic import (
    filter_deal_slots,
    filter_deal_widgets,
    rename_view_key,
)
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    BIGINT,
    ORDER_EVENTS,
    WIDGETS,
    extend_schema,
    record_schema,
)

# Slots populate the widget columns. Orders populate log_date, page_id, deal_key and order_id.
ACTIVITY_SCHEMA = extend_schema(
    record_schema(WIDGETS), deal_key=BIGINT, order_id=BIGINT
)


def union_slots_and_orders(sources: Sources) -> DataFrame:
    """Union deal slots with converted visits, preserving `loaded_at`."""
    orders_df = rename_view_key(filter_converted_visits(sources.order_events))
    return filter_deal_slots(sources.widgets).unionByName(
        orders_df, allowMissingColumns=True
    )


def with_activity(sources: Sources, activity_df: DataFrame) -> Sources:
    """Split `activity_df` into widgets and order events, and override those feeds in `sources`."""
    orders_df = activity_df.drop("content_name", "content_type").withColumnsRenamed(
        {"log_date": "event_date", "page_id": "parent_page_view_id"}
    )
    slots_df = filter_deal_widgets(activity_df).drop("deal_key", "order_id")
    return sources.with_tables(
        {WIDGETS: slots_df, ORDER_EVENTS: filter_converted_visits(orders_df)}
    )
