"""Forecast daily impressions per header as a share of the site-wide forecast.

Most headers are too noisy to estimate weekly seasonality or trend, so both come from site totals.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode

from dealprism.functions.dates import day_range
from dealprism.functions.measures import zero_if_null, safe_divide
from dealprism.operators.joins import join_nulls_equal
from dealprism.scratch import materialize

# Half-life of the exponential decay applied to past days when estimating a header's share.
SHARE_HALF_LIFE_DAYS = 42


def forecast_header_impressions(
    rollup: DataFrame, cutoff_date: date, days_ahead: int = 28
) -> DataFrame:
    """Return `forecast` and `actual` impressions after the cutoff for each header seen up to it."""
    daily = materialize(
        rollup.groupBy("browse_header", "log_date").agg(
            F.sum("deal_impressions").alias("actual")
        )
    )
    history = daily.filter(col("log_date") <= cutoff_date)
    # Safe to collect: one row per calendar day, regardless of input size.
    site_totals = dict(history.groupBy("log_date").agg(F.sum("actual")).collect())
    site_forecast = forecast_series(
        _to_daily_series(site_totals, cutoff_date), days_ahead
    )

    decay = 0.5 ** (1 / SHARE_HALF_LIFE_DAYS)
    site_weight = sum(
        total * decay ** (cutoff_date - day).days for day, total in site_totals.items()
    )
    weight = col("actual") * F.pow(lit(decay), datediff(lit(cutoff_date), "log_date"))
    forecasts = (
        history.groupBy("browse_header")
        .agg(zero_if_null(safe_divide(F.sum(weight), lit(site_weight))).alias("share"))
        .select("*", posexplode(lit(site_forecast)).alias("position", "site"))
        .withColumn("log_date", date_add(lit(cutoff_date), col("position") + 1))
    )
    return join_nulls_equal(
        forecasts, daily, ["browse_header", "log_date"], "left"
    ).select(
        "browse_header",
        "log_date",
        zero_if_null("actual").alias("actual"),
        (col("share") * col("site")).alias("forecast"),
    )


def forecast_series(series: Sequence[float], days_ahead: int) -> list[float]:
    """Forecast a daily series of at least one week using weekly seasonality and a linear trend.

    Both are estimated with medians (Theil-Sen for the trend) for robustness to spikes and outages.
    Weeks are aligned to the end of the series. A leading partial week affects only the trend.
    """
    weeks = np.reshape([*[np.nan] * (-len(series) % 7), *series], (-1, 7))
    active_weeks = weeks[weeks.sum(axis=1) > 0]
    if not len(active_weeks):
        return [0.0] * days_ahead
    seasonality = np.median(
        active_weeks / active_weeks.mean(axis=1, keepdims=True), axis=0
    )
    if not seasonality.any():
        return [float(np.mean(series))] * days_ahead
    levels = np.nanmedian(
        weeks[:, seasonality > 0] / seasonality[seasonality > 0], axis=1
    )

    earlier, later = np.triu_indices(len(levels), k=1)
    slopes = (levels[later] - levels[earlier]) / (later - earlier)
    slope = np.median(slopes) if len(slopes) else 0.0
    intercept = np.median(levels - slope * np.arange(len(levels)))
    week, weekday = np.divmod(np.arange(days_ahead), 7)
    return (
        np.maximum(intercept + slope * (len(levels) + week), 0) * seasonality[weekday]
    ).tolist()


def _to_daily_series(totals: Mapping[date, int], last_day: date) -> list[int]:
    """Return zero-filled daily totals from the earliest date, padded to at least one week."""
    first_day = min([*totals, last_day - timedelta(days=6)])
    return [totals.get(day, 0) for day in day_range(first_day, last_day)]
