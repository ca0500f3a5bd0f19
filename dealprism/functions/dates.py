"""Date and timestamp helpers."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, datediff, expr, lit, month, trunc, unix_date


def day_range(first_day: date, last_day: date) -> tuple[date, ...]:
    """Return every date from `first_day` to `last_day`, inclusive."""
    if first_day > last_day:
        raise ValueError(
            f"the first day {first_day} lies after the last day {last_day}"
        )
    return tuple(
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )


def on_days(column: str, days: Collection[date]) -> Column:
    """Test whether a date is in `days`, in a form that supports Parquet predicate pushdown."""
    if not days:
        return lit(False)
    first_day, last_day = min(days), max(days)
    in_range = col(column).between(first_day, last_day)
    if len(set(days)) == (last_day - first_day).days + 1:
        return in_range
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return in_range & expr(f"`{column}` IN ({date_literals})")


def in_months(column: str, months: Collection[int]) -> Column:
    """Test whether a date falls in one of the given calendar months, regardless of year."""
    return month(column).isin(*months)


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(column, "month").alias("month_start")


def day_range_window(
    partition_keys: Sequence[str], date_column: str, start: int, end: int
) -> WindowSpec:
    """Return a range window from `start` to `end` calendar days relative to the current row.

    Intended for one row per key and day, which keeps partitions small even for hot keys.
    """
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(start, end)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def arrival_lag_days(date_column: str) -> Column:
    """Return the ingestion lag in calendar days, from `date_column` to `loaded_at`."""
    return datediff(col("loaded_at").cast("date"), date_column)
