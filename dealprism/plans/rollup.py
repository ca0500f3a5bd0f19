"""Aggregate impressions, orders and amounts by day, deal, header and campaign.

The rollup is defined over the detail table, but is computed here in one scan of the widget log
without building that table. Variants with fewer measures are cheaper and read fewer tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from dealprism.functions.measures import zero_if_null, sum_sparse_money
from dealprism.operators.joins import (
    sort_for_compression,
    join_with_shared_shuffle,
    join_skewed,
)
from dealprism.operators.rowsets import union_all
from dealprism.plans.codes import DealCodes
from dealprism.plans.columns import (
    AMOUNTS,
    DEAL_CODE,
    IMPRESSION_KEY,
    ROLLUP_GROUP,
    ROLLUP_KEY,
    VIEW_KEY,
)
from dealprism.plans.deals import (
    raw_deal_links,
    deal_taxonomy,
    filter_known_deals,
    with_deal_names,
)
from dealprism.plans.orders import (
    amount_sums,
    attributed_orders,
    filter_converted_visits,
    with_order_amounts,
)
from dealprism.plans.stripes import aggregate_and_join_deals
from dealprism.plans.traffic import (
    filter_deal_slots,
    join_impressions_to_views,
    join_views,
    rename_view_key,
    view_placements,
    with_campaigns,
)
from dealprism.sources.raw import Sources


def rollup_details(details: DataFrame) -> DataFrame:
    """Aggregate stored detail rows. An order's amounts are added once per row it appears on."""
    impressions = details.select(
        *ROLLUP_GROUP, col("page_id").alias("shown")
    ).distinct()
    orders = (
        details.dropna("all", subset=["order_id", *AMOUNTS.values()])
        .groupBy(*ROLLUP_GROUP, "order_id")
        .agg(*amount_sums())
    )
    return _aggregate_totals(impressions, orders)


def impression_rollup(sources: Sources) -> DataFrame:
    """Compute the rollup of known deals with `deal_impressions` only."""
    impressions = join_impressions_to_views(sources, _view_contexts(sources))
    totals = impressions.groupBy(*ROLLUP_GROUP).agg(
        count("*").alias("deal_impressions")
    )
    return filter_known_deals(totals, sources)


def count_rollup(sources: Sources) -> DataFrame:
    """Compute the rollup of known deals with `deal_impressions` and `orders`, but no amounts."""
    contexts = _view_contexts(sources)
    impressions = join_impressions_to_views(sources, contexts).withColumnRenamed(
        "page_id", "shown"
    )
    orders = join_views(attributed_orders(sources), contexts).select(
        *ROLLUP_GROUP, "order_id"
    )
    return filter_known_deals(
        _aggregate_totals(impressions, orders.distinct()), sources
    )


def deal_rollup(sources: Sources) -> DataFrame:
    """Compute the rollup of known deals with all six measures."""
    return filter_known_deals(
        _aggregate_totals(*_impressions_and_orders(sources)), sources
    )


def taxonomy_rollup(sources: Sources, coded: bool = False) -> DataFrame:
    """Compute the daily rollup table. The taxonomy join already excludes unknown deals.

    If `coded`, deal names are read eagerly and encoded with `DealCodes` for the shuffle. The output
    then ends with a `deal_code` column, which lets the report's windows reuse that shuffle.
    """
    columns = [*ROLLUP_KEY, *AMOUNTS, "deal_impressions", "orders"]
    if not coded:
        return _salted_totals(sources, deal_taxonomy(sources)).select(*columns)
    codes = DealCodes(sources)
    totals = _salted_totals(codes.sources, codes.lookup(deal_taxonomy(sources)))
    return codes.decoded(totals).select(*columns, DEAL_CODE)


def rollup_for_storage(sources: Sources) -> DataFrame:
    """Compute `taxonomy_rollup` using deal codes and return it in the stored table's schema."""
    return taxonomy_rollup(sources, coded=True).drop(DEAL_CODE)


def with_taxonomy(rollup: DataFrame, sources: Sources) -> DataFrame:
    """Join each rollup row to all of its deal's taxonomy names; drop deals without attributes."""
    measures = [name for name in rollup.columns if name not in ROLLUP_GROUP]
    joined = join_with_shared_shuffle(
        sort_for_compression(rollup, "content_name"),
        deal_taxonomy(sources),
        "content_name",
    )
    return joined.select(*ROLLUP_KEY, *measures)


def count_sums() -> list[Column]:
    """Return sum expressions for `impressions` and `orders` over rollup rows."""
    return [
        F.sum("deal_impressions").alias("impressions"),
        F.sum("orders").alias("orders"),
    ]


def headline_sums() -> list[Column]:
    """Return sum expressions for `impressions`, `orders` and `gb`; null amounts count as zero."""
    return [*count_sums(), zero_if_null(sum_sparse_money("gb")).alias("gb")]


def rollup_with_duplicates(sources: Sources) -> DataFrame:
    """Compute the rollup and its `detail_rows` count without deduplicating source rows.

    Duplicate widget, deal, event and master rows fan out when joined. Their counts are used as
    weights instead, so the inflated detail rows are never materialized.
    """
    slots = (
        filter_deal_slots(sources.widgets)
        .groupBy(*IMPRESSION_KEY)
        .agg(count("*").alias("slots"))
    )
    fanout = col("slots") * col("page_types")
    totals = _weighted_totals(
        slots,
        _weighted_orders(sources, slots),
        sources,
        *_weighted_amount_sums(fanout),
        F.sum(when(col("is_first_row"), fanout)).alias("copies"),
        zero_if_null(F.sum(col("added_rows") * fanout)).alias("added_rows"),
    )
    deal_row_counts = (
        raw_deal_links(sources)
        .groupBy("content_name")
        .agg(count("*").alias("deal_rows"))
    )
    detail_row_count = col("copies") * col("deal_rows") + col("added_rows")
    return join_skewed(totals, deal_row_counts, "content_name").select(
        *ROLLUP_GROUP,
        *AMOUNTS,
        "deal_impressions",
        "orders",
        detail_row_count.alias("detail_rows"),
    )


def _impressions_and_orders(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return impressions and orders; amounts count once per page type, as in the detail table."""
    contexts = _view_contexts(sources)
    # Both joins read the same columns from `contexts`, so Spark computes it only once.
    impressions = join_impressions_to_views(sources, contexts).withColumnRenamed(
        "page_types", "shown"
    )
    orders = (
        join_views(with_order_amounts(attributed_orders(sources), sources), contexts)
        .groupBy(*ROLLUP_GROUP, "order_id")
        .agg(*_weighted_amount_sums(col("page_types")))
    )
    return impressions, orders


def _salted_totals(sources: Sources, deals: DataFrame) -> DataFrame:
    """Aggregate all six measures and join them to the `deals` lookup in one shuffle.

    Order amounts are packed into an array, so each impression row shuffles one null, not four.
    """
    impressions, orders = _impressions_and_orders(sources)
    packed_orders = orders.select(*ROLLUP_GROUP, array(*AMOUNTS).alias("amounts"))
    amounts = col("amounts")
    return aggregate_and_join_deals(
        union_all([impressions.select(*ROLLUP_GROUP, "shown"), packed_orders]),
        deals,
        ROLLUP_GROUP,
        *(
            sum_sparse_money(amounts[index]).alias(name)
            for index, name in enumerate(AMOUNTS)
        ),
        count("shown").alias("deal_impressions"),
        count(amounts).alias("orders"),
    )


def _aggregate_totals(impressions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count impressions (non-null `shown`) and orders, and sum amounts, per rollup group.

    Both inputs must be deduplicated within each group. This avoids a distinct count on the large
    impressions side and a join to the orders.
    """
    return (
        union_all([impressions.select(*ROLLUP_GROUP, "shown"), orders])
        .groupBy(*ROLLUP_GROUP)
        .agg(
            *(
                sum_sparse_money(name).alias(name)
                for name in AMOUNTS
                if name in orders.columns
            ),
            count("shown").alias("deal_impressions"),
            count("order_id").alias("orders"),
        )
    )


def _weighted_totals(
    impressions: DataFrame, orders: DataFrame, sources: Sources, *agg_exprs: Column
) -> DataFrame:
    """Count distinct impressions and their orders, and apply `agg_exprs`, per rollup group.

    An impression only has multiple rows if it has multiple orders. Flagging its first row on the
    small orders side avoids a distinct count on the large impressions side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*IMPRESSION_KEY).orderBy("order_id")
    )
    flagged_orders = orders.withColumn("is_first_row", row_number == 1)
    joined = impressions.join(flagged_orders, IMPRESSION_KEY, "left").fillna(
        {"is_first_row": True}
    )
    return (
        join_views(joined, _view_contexts(sources))
        .groupBy(*ROLLUP_GROUP)
        .agg(
            *agg_exprs,
            count_if("is_first_row").alias("deal_impressions"),
            count_distinct("order_id").alias("orders"),
        )
    )


def _view_contexts(sources: Sources) -> DataFrame:
    """Return one row per view, header and campaign, with its page type count in `page_types`."""
    by_header = view_placements(sources).groupBy(
        "event_date", "page_view_id", "browse_header"
    )
    return with_campaigns(by_header.agg(count("*").alias("page_types")), sources)


def _weighted_orders(sources: Sources, slots: DataFrame) -> DataFrame:
    """Compute the amounts and `added_rows` that orders contribute to one copy of an impression.

    Without orders, an impression has one detail row per deal dimension row. For a deal key with
    orders, that row is replaced by one row per matching pair of event and master rows.
    """
    events = (
        rename_view_key(filter_converted_visits(sources.order_events))
        .groupBy(*VIEW_KEY, "deal_key", "order_id")
        .agg(count("*").alias("events"))
    )
    order_totals = sources.order_master.groupBy("order_id").agg(
        *amount_sums(), count("*").alias("master_rows")
    )
    pair_count = col("events") * coalesce("master_rows", lit(1))
    additions = join_skewed(events, order_totals, "order_id", "left").withColumns(
        {**_weighted_amounts(col("events")), "added_rows": pair_count}
    )
    removals = events.select(
        *VIEW_KEY, "deal_key", lit(-1).alias("added_rows")
    ).distinct()
    link_counts = raw_deal_links(sources).groupBy("deal_key", "content_name").count()
    # Reference the slot count, or Spark would prune it and scan the widget log a second time.
    deltas = with_deal_names(
        union_all([additions, removals]), sources, lambda _: slots.filter("slots > 0")
    )
    weight = col("count")
    return join_skewed(deltas, link_counts, ["deal_key", "content_name"]).withColumns(
        {**_weighted_amounts(weight), "added_rows": col("added_rows") * weight}
    )


def _weighted_amounts(weight: Column) -> dict[str, Column]:
    return {name: col(name) * weight for name in AMOUNTS}


def _weighted_amount_sums(weight: Column) -> list[Column]:
    return [
        sum_sparse_money(amount).alias(name)
        for name, amount in _weighted_amounts(weight).items()
    ]
