"""Completeness, timeliness and consistency checks to run on the raw tables before loading."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnull,
    least,
    length,
    lit,
    trim,
    when,
)

from dealprism.functions.dates import (
    day_range_window,
    arrival_lag_days,
    month_start,
    on_days,
)
from dealprism.functions.measures import (
    first_matching_label,
    zero_if_null,
    safe_divide,
    sum_if,
)
from dealprism.operators.rowsets import (
    create_small_dataframe,
    union_all,
    filter_not_null,
)
from dealprism.plans.columns import IMPRESSION_KEY, PLACEMENT_COLUMNS, VIEW_KEY
from dealprism.plans.traffic import (
    filter_deal_slots,
    filter_human_clicks,
    join_views,
    rename_view_key,
)
from dealprism.rules import CALENDAR_DAYS
from dealprism.sources import schemas
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import BIGINT, BOOLEAN, DATE, STRING, make_schema

# A day is low-volume ('thin') if its row count is below 25% of the prior 7-day average.
LOW_VOLUME_DIVISOR = 4 * 7


def source_profile(sources: Sources) -> DataFrame:
    """Profile each column's row, null, distinct and blank counts and maximum length.

    Each table is scanned once.
    """
    column_metadata = create_small_dataframe(
        sources.spark,
        (
            (source, name, schema[name].dataType == STRING, 0)
            for source, schema in schemas.SOURCE_SCHEMAS.items()
            for name in schemas.record_schema(source).names
        ),
        make_schema(
            source_name=STRING, column_name=STRING, is_text=BOOLEAN, rows=BIGINT
        ),
    )
    frequencies = (
        _count_value_frequencies(sources, source) for source in schemas.SOURCE_SCHEMAS
    )
    blank_count = sum_if(trim("text") == "", "rows")
    return (
        union_all([column_metadata, *frequencies])
        .groupBy("source_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(col("is_null"), "rows").alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            when(bool_or("is_text"), blank_count).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
        )
    )


def daily_feed_coverage(
    sources: Sources, days: Sequence[date] = CALENDAR_DAYS
) -> DataFrame:
    """Classify each feed's daily volume as 'missing', 'thin' (versus the prior week) or 'ok'."""
    filtered_sources = sources.on_days(days)
    feeds = {
        "clicks": filtered_sources.clicks,
        "pages": filtered_sources.pages,
        "widgets": filtered_sources.widgets,
        "orders": filtered_sources.order_events,
    }
    calendar = create_small_dataframe(
        sources.spark,
        ((day, feed, 0) for day in days for feed in feeds),
        make_schema(feed_date=DATE, feed=STRING, rows=BIGINT),
    )
    feed_rows = (
        rename_view_key(df)
        .select("log_date", lit(feed), lit(1))
        .toDF(*calendar.columns)
        for feed, df in feeds.items()
    )
    prior_week_window = day_range_window(["feed"], "feed_date", -7, -1)
    status_rules = {
        "missing": col("row_count") == 0,
        "thin": col("row_count") * LOW_VOLUME_DIVISOR < col("prior_rows"),
    }
    return (
        union_all([calendar, *feed_rows])
        .groupBy("feed_date", "feed")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn(
            "prior_rows", zero_if_null(F.sum("row_count").over(prior_week_window))
        )
        .withColumn("status", first_matching_label(status_rules, otherwise="ok"))
    )


def late_arrival_profile(sources: Sources) -> DataFrame:
    """Count each feed's records by arrival lag in days, with the cumulative share at each lag."""
    lag_counts = (
        union_all(_compute_arrival_lags(sources, feed) for feed in schemas.DAY_COLUMNS)
        .groupBy("source_name", "lag_days")
        .agg(count("*").alias("records"), F.sum("repeats").alias("repeats"))
    )
    return lag_counts.withColumn(
        "arrived_share", _cumulative_share_by_lag("records", "source_name")
    )


def impression_arrival_latency(sources: Sources) -> DataFrame:
    """Count monthly impressions by arrival lag in days, with the cumulative share at each lag.

    An impression requires a widget row, a human click and a page row, so the last to arrive
    determines its lag. Use the result to size the lookback window of a daily refresh.
    """

    def compute_min_lags(
        df: DataFrame, key_columns: list[str], lag_column: str
    ) -> DataFrame:
        min_lag = F.min(arrival_lag_days("log_date"))
        return rename_view_key(df).groupBy(*key_columns).agg(min_lag.alias(lag_column))

    views = compute_min_lags(
        filter_human_clicks(sources.clicks), VIEW_KEY, "click_lag"
    ).join(
        compute_min_lags(sources.pages, VIEW_KEY, "page_lag").hint("merge"), VIEW_KEY
    )
    lag_counts = (
        join_views(
            compute_min_lags(
                filter_deal_slots(sources.widgets), IMPRESSION_KEY, "widget_lag"
            ),
            views,
        )
        .withColumn("lag_days", greatest("click_lag", "page_lag", "widget_lag", lit(0)))
        .groupBy(month_start("log_date"), "lag_days")
        .agg(count("*").alias("impressions"))
    )
    return lag_counts.withColumn(
        "settled_share", _cumulative_share_by_lag("impressions", "month_start")
    )


def extract_overlap_check(sources: Sources) -> DataFrame:
    """Count matching, differing and missing views for each date present in both page extracts."""
    archive = sources.table(schemas.ARCHIVED_PAGES)
    recent = sources.table(schemas.RECENT_PAGES)
    # The extracts overlap by a few weeks at most; find those days first to avoid a full shuffle.
    archive_days, recent_days = (
        df.select("event_date").distinct() for df in (archive, recent)
    )
    overlap_days = [
        row.event_date for row in archive_days.join(recent_days, "event_date").collect()
    ]
    placements = (
        archive.withColumn("archived", lit(True))
        .unionByName(recent.withColumn("archived", lit(False)))
        .filter(on_days("event_date", overlap_days))
        .groupBy("event_date", "page_view_id", *PLACEMENT_COLUMNS)
        .agg(
            F.max("archived").alias("in_archive"),
            F.max(~col("archived")).alias("in_recent"),
        )
    )
    match_rules = {
        "only_archive": ~bool_or("in_recent"),
        "only_recent": ~bool_or("in_archive"),
        "agreeing": bool_and(col("in_archive") & col("in_recent")),
    }
    views = placements.groupBy("event_date", "page_view_id").agg(
        first_matching_label(match_rules, otherwise="differing").alias("verdict")
    )
    return views.groupBy("event_date").agg(
        *(
            count_if(col("verdict") == name).alias(name)
            for name in [*match_rules, "differing"]
        )
    )


def _count_value_frequencies(sources: Sources, source: str) -> DataFrame:
    """Count `rows` per distinct value of each column, retaining string values in `text`."""
    columns = schemas.record_schema(source).names
    string_columns = [
        name
        for name in columns
        if schemas.SOURCE_SCHEMAS[source][name].dataType == STRING
    ]
    column_name = first_matching_label({name: grouping(name) == 0 for name in columns})
    value_counts = (
        sources.table(source)
        .groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("rows"))
    )
    return value_counts.select(
        lit(source).alias("source_name"),
        "column_name",
        "rows",
        least(*map(isnull, columns)).alias("is_null"),
        coalesce(*string_columns, lit(None).cast(STRING)).alias("text"),
    )


def _compute_arrival_lags(sources: Sources, feed: str) -> DataFrame:
    """Return `lag_days` and the duplicate count (`repeats`) for each distinct dated feed record."""
    date_column = schemas.DAY_COLUMNS[feed]
    grouped_records = filter_not_null(sources.table(feed), [date_column]).groupBy(
        *schemas.record_schema(feed).names
    )
    return grouped_records.agg(
        F.min(arrival_lag_days(date_column)).alias("lag_days"),
        (count("*") - 1).alias("repeats"),
    ).select(lit(feed).alias("source_name"), "lag_days", "repeats")


def _cumulative_share_by_lag(count_column: str, partition_column: str) -> Column:
    window = Window.partitionBy(partition_column)
    return safe_divide(
        F.sum(count_column).over(window.orderBy("lag_days")),
        F.sum(count_column).over(window),
    )
