"""Alternatives to the report's model for attributing orders to pages and campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
)

from dealprism.functions.measures import zero_if_null, safe_divide, sum_money
from dealprism.operators.joins import join_skewed
from dealprism.plans.columns import AMOUNTS, IMPRESSION_KEY, PLACEMENT_COLUMNS
from dealprism.plans.deals import filter_known_deals, with_deal_names
from dealprism.plans.orders import (
    amount_sums,
    bookings_for_visits,
    order_placements,
    view_orders,
    with_order_amounts,
)
from dealprism.plans.traffic import (
    campaign_views,
    human_views,
    join_views,
    rename_view_key,
    shown_deals,
    view_placements,
)
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources


def placement_funnel(sources: Sources) -> DataFrame:
    """Compute the funnel of deal impressions, opens and orders per page type and header."""
    visits = (
        with_deal_names(rename_view_key(sources.order_events), sources)
        .groupBy(*IMPRESSION_KEY)
        .agg(bool_or(isnotnull("order_id")).alias("has_order"))
    )
    placements = join_views(
        rename_view_key(view_placements(sources)), human_views(sources)
    )
    step_counts = {
        "impressions": F.count("*"),
        "opened": F.count("has_order"),
        "ordered": count_if("has_order"),
    }
    deal_funnels = (
        join_views(
            shown_deals(sources).join(visits, IMPRESSION_KEY, "left"), placements
        )
        .groupBy(*PLACEMENT_COLUMNS, "content_name")
        .agg(*(count.alias(step) for step, count in step_counts.items()))
    )
    rates = {
        "open_rate": safe_divide("opened", "impressions"),
        "order_rate": safe_divide("ordered", "opened"),
    }
    return (
        filter_known_deals(deal_funnels, sources)
        .groupBy(*PLACEMENT_COLUMNS)
        .agg(*(F.sum(step).alias(step) for step in step_counts))
        .withColumns(rates)
    )


def fractional_order_credit(sources: Sources) -> DataFrame:
    """Split each order and its bookings equally across its attributed (day, campaign) pairs."""
    group_keys = ["log_date", "page_campaign"]
    attributions = materialize(
        order_placements(sources).select("order_id", *group_keys).distinct()
    )
    order_weights = attributions.groupBy("order_id").agg(
        (1 / F.count("*")).alias("share")
    )
    return (
        join_skewed(
            attributions, with_order_amounts(order_weights, sources), "order_id"
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("orders_touched"),
            F.sum("share").alias("order_credit"),
            F.sum(col("share") * zero_if_null("gb")).alias("gb_credit"),
        )
    )


def campaign_refunds(sources: Sources) -> DataFrame:
    """Compute the refund rate and net-to-gross ratio of each campaign's booked orders.

    An order counts once per attributed campaign, including the null campaign. It is considered
    refunded if any of its bookings has a negative net amount.
    """
    is_refund = col(AMOUNTS["nob"]) < 0
    bookings_by_order = bookings_for_visits(sources).groupBy("order_id")
    orders = bookings_by_order.agg(*amount_sums(), bool_or(is_refund).alias("refunded"))
    attributions = (
        order_placements(sources).select("page_campaign", "order_id").distinct()
    )
    rates = {
        "refund_rate": safe_divide("refunded_orders", "orders"),
        "net_share": safe_divide("nob", "gb"),
    }
    return (
        join_skewed(attributions, orders, "order_id")
        .groupBy("page_campaign")
        .agg(
            F.count("*").alias("orders"),
            count_if("refunded").alias("refunded_orders"),
            *(sum_money(name).alias(name) for name in ("gb", "nob")),
        )
        .withColumns(rates)
    )


def lookback_order_attribution(sources: Sources, lookback_days: int = 7) -> DataFrame:
    """Count each campaign's orders by the lag in days from impression to order.

    Orders are exploded to one row per day in the lookback window. This turns a range join into
    an equi-join while expanding only the smaller side.
    """
    lags = explode(sequence(lit(0), lit(lookback_days)))
    visits = (
        rename_view_key(view_orders(sources))
        .withColumn("lag_days", lags)
        .withColumn("log_date", date_sub("log_date", "lag_days"))
    )
    matches = with_deal_names(visits, sources).join(
        shown_deals(sources).hint("merge"), IMPRESSION_KEY
    )
    orders_by_lag = (
        join_views(matches, campaign_views(sources))
        .groupBy("page_campaign", "order_id")
        .agg(F.min("lag_days").alias("lag_days"))
        .groupBy("page_campaign", "lag_days")
        .agg(F.count("*").alias("orders"))
    )
    cumulative_window = Window.partitionBy("page_campaign").orderBy("lag_days")
    return orders_by_lag.withColumn(
        "orders_within", F.sum("orders").over(cumulative_window)
    )
