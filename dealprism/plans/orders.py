"""Orders, their booking amounts, and their attribution to impressions."""

from pyspark.sql import Column, DataFrame

from dealprism.functions.measures import sum_money
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import AMOUNTS, IMPRESSION_KEY
from dealprism.plans.deals import with_deal_names
from dealprism.plans.traffic import (
    join_views,
    rename_view_key,
    page_info,
    shown_deals_for_views,
)
from dealprism.sources.raw import Sources

BOOKING_COLUMNS = ["order_id", *AMOUNTS.values(), "units_sold"]


def filter_converted_visits(order_events: DataFrame) -> DataFrame:
    """Keep the visits that have an order ID and an event date, including duplicates."""
    return filter_not_null(order_events, ["order_id", "event_date"])


def view_orders(sources: Sources) -> DataFrame:
    """Return the distinct orders for each page view and deal key."""
    visits = filter_converted_visits(sources.order_events)
    return visits.select(
        "event_date", "parent_page_view_id", "order_id", "deal_key"
    ).distinct()


def bookings(order_master: DataFrame) -> DataFrame:
    """Return each order's distinct bookings: the sale and any top-ups and refunds."""
    return order_master.select(*BOOKING_COLUMNS).distinct()


def bookings_for_visits(sources: Sources) -> DataFrame:
    """Return the bookings for the orders of the converted visits in `sources`.

    The order master has no date to prune by, so it is filtered with a semi-join instead.
    """
    order_ids = (
        filter_converted_visits(sources.order_events).select("order_id").distinct()
    )
    return bookings(
        join_skewed(sources.order_master, order_ids, "order_id", "left_semi")
    )


def amount_sums() -> list[Column]:
    """Return expressions that sum the four booking amounts as `gb`, `gr`, `nob` and `nor`."""
    return [sum_money(amount_col).alias(alias) for alias, amount_col in AMOUNTS.items()]


def with_order_amounts(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the booking totals for each row's order, or nulls if it has no bookings."""
    order_amounts = bookings_for_visits(sources).groupBy("order_id").agg(*amount_sums())
    return join_skewed(df, order_amounts, "order_id", "left")


def converted_view_impressions(sources: Sources) -> DataFrame:
    """Return the distinct deal impressions for the few views that led to a same-day order."""
    return shown_deals_for_views(sources, filter_converted_visits(sources.order_events))


def order_visits_with_deal_names(sources: Sources) -> DataFrame:
    """Join each distinct converted visit from a page view to the names of its deal key."""
    visits = filter_not_null(
        rename_view_key(view_orders(sources)), ["page_id", "deal_key"]
    )
    return with_deal_names(
        visits, sources, lambda views: shown_deals_for_views(sources, views)
    )


def order_origins(sources: Sources) -> DataFrame:
    """Return the distinct impression keys each order references, whether or not they were shown."""
    return (
        order_visits_with_deal_names(sources)
        .select(*IMPRESSION_KEY, "order_id")
        .distinct()
    )


def attributed_orders(sources: Sources) -> DataFrame:
    """Join each deal impression to the same-day orders placed for that deal from that view."""
    return order_origins(sources).join(
        converted_view_impressions(sources).hint("merge"), IMPRESSION_KEY
    )


def order_placements(sources: Sources) -> DataFrame:
    """Return one row per order and attributed impression, placement and campaign."""
    return join_views(attributed_orders(sources), page_info(sources))
