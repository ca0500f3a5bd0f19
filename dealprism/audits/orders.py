"""Audits of orders that are unattributed, missing amounts or double-counted in the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, isnull

from dealprism.functions.measures import (
    MONEY,
    count_distinct_with_null,
    first_matching_label,
    zero_if_null,
)
from dealprism.operators.joins import flag_matches
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import AMOUNTS, IMPRESSION_KEY, VIEW_KEY
from dealprism.plans.deals import raw_deal_links
from dealprism.plans.orders import (
    amount_sums,
    bookings,
    order_visits_with_deal_names,
    order_placements,
    converted_view_impressions,
    view_orders,
    with_order_amounts,
)
from dealprism.plans.traffic import filter_human_clicks, rename_view_key
from dealprism.sources.raw import Sources


def order_attribution_gaps(sources: Sources) -> DataFrame:
    """Return ordered deals not attributed to any impression, with the first matching `reason`."""
    impressions = converted_view_impressions(sources).hint("merge")
    matched_visits = order_visits_with_deal_names(sources).join(
        impressions, IMPRESSION_KEY
    )
    orders = rename_view_key(view_orders(sources))
    orders = flag_matches(orders, raw_deal_links(sources), ["deal_key"], "known")
    orders = flag_matches(orders, matched_visits, [*VIEW_KEY, "deal_key"], "shown")
    orders = flag_matches(
        orders, rename_view_key(filter_human_clicks(sources.clicks)), VIEW_KEY, "human"
    )
    orders = flag_matches(orders, rename_view_key(sources.pages), VIEW_KEY, "extracted")
    reason_rules = {
        "no_parent": col("page_id").isNull(),
        "unknown_deal": ~col("known"),
        "not_shown": ~col("shown"),
        "no_human_click": ~col("human"),
        "no_page": ~col("extracted"),
    }
    return orders.select(
        col("log_date").alias("event_date"),
        col("page_id").alias("parent_page_view_id"),
        "order_id",
        "deal_key",
        first_matching_label(reason_rules).alias("reason"),
    ).filter(col("reason").isNotNull())


def order_master_reconciliation(sources: Sources) -> DataFrame:
    """Reconcile each order's events with its bookings and report the first failed check."""
    events = (
        filter_not_null(sources.order_events, ["order_id"])
        .groupBy("order_id")
        .agg(count_distinct("deal_key").alias("deal_keys"))
    )
    has_null_amount = greatest(*map(isnull, AMOUNTS.values()))
    booking_totals = (
        bookings(sources.order_master)
        .groupBy("order_id")
        .agg(
            count("*").alias("bookings"),
            *amount_sums(),
            F.max(has_null_amount).alias("has_null")
        )
    )
    status_rules = {
        "no_master": col("bookings").isNull(),
        "no_event": col("deal_keys").isNull(),
        "null_amount": col("has_null"),
        "several_bookings": col("bookings") > 1,
    }
    return events.join(booking_totals, "order_id", "full").select(
        "order_id",
        zero_if_null("deal_keys").alias("deal_keys"),
        zero_if_null("bookings").alias("bookings"),
        "gb",
        "nob",
        first_matching_label(status_rules, otherwise="ok").alias("status"),
    )


def order_double_counting(sources: Sources) -> DataFrame:
    """Return orders fully attributed to multiple placements, with their excess gross bookings."""
    double_counted = (
        order_placements(sources)
        .groupBy("order_id")
        .agg(
            count("*").alias("placements"),
            count_distinct("content_name").alias("deals"),
            count_distinct("page_id").alias("page_views"),
            count_distinct_with_null("page_campaign").alias("campaigns"),
        )
        .filter(col("placements") > 1)
    )
    placements = col("placements")
    multipliers = {
        "counted_gb": placements,
        "booked_gb": 1,
        "excess_gb": placements - 1,
    }
    amounts = (
        (zero_if_null("gb") * factor).cast(MONEY).alias(name)
        for name, factor in multipliers.items()
    )
    return with_order_amounts(double_counted, sources).select(
        *double_counted.columns, *amounts
    )
