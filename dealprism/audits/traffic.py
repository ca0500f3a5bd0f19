"""Audits of traffic that the report's rules drop, duplicate or split."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from dealprism.functions.dates import month_start, on_days
from dealprism.functions.measures import first_matching_label
from dealprism.operators.joins import flag_matches, join_skewed
from dealprism.operators.rowsets import union_all, filter_not_null
from dealprism.plans.columns import VIEW_KEY
from dealprism.plans.deals import deal_taxonomy, count_keys_per_deal
from dealprism.plans.traffic import filter_deal_widgets, join_views, rename_view_key
from dealprism.rules import (
    BOT_FLAG,
    DEAL_CONTENT_TYPE,
    HUMAN_FLAG,
    REPORT_DAYS,
    SEARCH_HEADER,
)
from dealprism.sources.raw import Sources


def impression_attrition(
    sources: Sources, days: Collection[date] = REPORT_DAYS
) -> DataFrame:
    """Count daily widget rows by the first rule that excludes them from the rollup, or 'kept'.

    Rows are pre-aggregated before every join. Their view and deal keys are set to null once the
    outcome is known, so only unclassified rows are shuffled at full granularity.
    """
    row_rules = {
        "out_of_range": ~on_days("log_date", days).eqNullSafe(True),
        "not_deal": ~col("content_type").eqNullSafe(DEAL_CONTENT_TYPE),
    }
    df = sources.widgets.withColumns(
        {"outcome": first_matching_label(row_rules), "widget_rows": lit(1)}
    )

    view_rules = {
        "no_click": col("human").isNull(),
        "not_human": ~col("human"),
        "no_page": col("extracted").isNull(),
    }
    views = _get_view_status(sources.on_days(days))
    df = join_views(_aggregate_by_outcome(df, "page_id", "content_name"), views, "left")
    df = df.withColumn("outcome", coalesce("outcome", first_matching_label(view_rules)))

    deal_rules = {
        "unknown_deal": col("deal_keys") == 0,
        "no_attributes": col("taxonomy_names") == 0,
    }
    df = _with_dimension_counts(_aggregate_by_outcome(df, "content_name"), sources)
    outcome = coalesce("outcome", first_matching_label(deal_rules, otherwise="kept"))
    return _aggregate_by_outcome(df.withColumn("outcome", outcome))


def deal_dimension_audit(sources: Sources) -> DataFrame:
    """Check each displayed deal for missing dimension rows or join fan-out."""
    displayed_deals = (
        filter_not_null(filter_deal_widgets(sources.widgets), ["content_name"])
        .groupBy("content_name")
        .agg(count("*").alias("widget_rows"))
    )
    status_rules = {
        "unknown": col("deal_keys") == 0,
        "no_attributes": col("taxonomy_names") == 0,
        "several_names": col("taxonomy_names") > 1,
        "several_keys": col("deal_keys") > 1,
    }
    status = first_matching_label(status_rules, otherwise="ok")
    return _with_dimension_counts(displayed_deals, sources).withColumn("status", status)


def campaign_spelling_variants(sources: Sources) -> DataFrame:
    """List campaign names that differ only in case or padding, with the most viewed spelling."""
    spellings = (
        filter_not_null(sources.clicks, ["page_campaign"])
        .groupBy("page_campaign")
        .agg(count_distinct("page_view_id").alias("page_views"))
        .withColumn("folded", lower(trim("page_campaign")))
    )
    most_viewed = min_by("page_campaign", struct(-col("page_views"), "page_campaign"))
    campaigns_with_variants = (
        spellings.groupBy("folded")
        .agg(count("*").alias("spellings"), most_viewed.alias("usual_spelling"))
        .filter(col("spellings") > 1)
    )
    variants = join_skewed(spellings, campaigns_with_variants, "folded")
    return variants.select("page_campaign", "folded", "page_views", "usual_spelling")


def campaign_traffic_quality(sources: Sources) -> DataFrame:
    """Count human, bot and unflagged views and search anomalies per campaign and month."""
    flags = {"human": HUMAN_FLAG, "bot": BOT_FLAG}
    traffic_rules = {
        traffic_type: bool_or(col("bot_ind") == flag)
        for traffic_type, flag in flags.items()
    }
    views = (
        rename_view_key(filter_not_null(sources.clicks, ["event_date"]))
        .groupBy(*VIEW_KEY, "page_campaign")
        .agg(first_matching_label(traffic_rules, otherwise="unflagged").alias("kind"))
    )
    searches = rename_view_key(sources.pages).filter(
        col("browse_header") == SEARCH_HEADER
    )
    is_anomaly = (
        col("is_search") & (col("kind") == "human") & isnotnull("page_campaign")
    )
    return (
        flag_matches(views, searches, VIEW_KEY, "is_search")
        .groupBy(month_start("log_date"), "page_campaign")
        .agg(
            *(
                count_if(col("kind") == traffic_type).alias(f"{traffic_type}_views")
                for traffic_type in [*traffic_rules, "unflagged"]
            ),
            count_if(is_anomaly).alias("search_anomalies"),
        )
    )


def _aggregate_by_outcome(df: DataFrame, *join_keys: str) -> DataFrame:
    """Sum `widget_rows` per day and outcome, retaining `join_keys` only for unclassified rows."""
    masked_keys = (when(isnull("outcome"), col(name)).alias(name) for name in join_keys)
    return df.groupBy("log_date", "outcome", *masked_keys).agg(
        F.sum("widget_rows").alias("widget_rows")
    )


def _get_view_status(sources: Sources) -> DataFrame:
    """Return per-view flags: `human` (null if no clicks) and `extracted` (null if no page row)."""
    clicks = sources.clicks.withColumn("human", col("bot_ind").eqNullSafe(HUMAN_FLAG))
    pages = sources.pages.withColumn("extracted", lit(True))
    views = rename_view_key(union_all([clicks, pages])).groupBy(*VIEW_KEY)
    return views.agg(
        bool_or("human").alias("human"), bool_or("extracted").alias("extracted")
    )


def _with_dimension_counts(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the `deal_keys` and `taxonomy_names` counts for each row's `content_name`."""
    taxonomy_counts = (
        deal_taxonomy(sources)
        .groupBy("content_name")
        .agg(count("*").alias("taxonomy_names"))
    )
    dimension_counts = count_keys_per_deal(sources).join(
        taxonomy_counts, "content_name", "left"
    )
    joined = join_skewed(df, dimension_counts, "content_name", "left")
    return joined.fillna(0, ["deal_keys", "taxonomy_names"])
