"""Bridge analysis of month-over-month changes in campaign bookings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, isnull, lit, when

from dealprism.functions.dates import month_start
from dealprism.functions.measures import (
    MONEY,
    zero_if_null,
    sum_money,
    sum_sparse_money,
)
from dealprism.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY

_MONTHLY_DEAL_KEYS = ["page_campaign", "content_name", "month_start"]


def campaign_bookings_bridge(
    rollup: DataFrame,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Decompose each campaign's monthly change in gross bookings into four parts that sum exactly.

    New deals add their bookings and ended deals subtract theirs. For a deal shown in both months,
    `exposure_gb` is the change in impressions times the previous bookings per impression, and
    `yield_gb` is the remainder. The period's first month is excluded because it has no baseline.
    """
    monthly_totals = rollup.groupBy(
        "page_campaign", "content_name", month_start("log_date")
    ).agg(
        F.sum("deal_impressions").alias("shown"),
        zero_if_null(sum_sparse_money("gb")).alias("gb"),
    )
    month = col("month_start")
    deals = _with_previous_month(monthly_totals).filter(
        (month > first_day) & (month <= last_day)
    )
    exposure_effect = _scale_by_impressions(
        col("previous_gb"), col("shown") - col("previous_shown")
    )
    bridge_columns = {
        "previous_gb": col("previous_gb"),
        "new_deals_gb": when(isnull("previous_gb"), col("gb")),
        "ended_deals_gb": when(isnull("gb"), -col("previous_gb")),
        "exposure_gb": exposure_effect,
        "yield_gb": col("gb") - col("previous_gb") - exposure_effect,
        "gb": col("gb"),
    }
    return deals.groupBy("page_campaign", "month_start").agg(
        *(
            zero_if_null(sum_money(expr)).alias(name)
            for name, expr in bridge_columns.items()
        )
    )


def _with_previous_month(monthly_totals: DataFrame) -> DataFrame:
    """Pair each month's measures with the previous month's, using null where the deal is absent."""
    exploded = monthly_totals.withColumn("lag", explode(lit([0, 1]))).withColumn(
        "month_start", add_months("month_start", "lag")
    )
    return exploded.groupBy(*_MONTHLY_DEAL_KEYS).agg(
        *(
            F.max(when(col("lag") == lag, col(measure))).alias(f"{prefix}{measure}")
            for lag, prefix in enumerate(["", "previous_"])
            for measure in ("shown", "gb")
        )
    )


def _scale_by_impressions(amount: Column, impressions: Column) -> Column:
    """Return amount * impressions / `previous_shown`, rounded half away from zero to the cent.

    Uses integer arithmetic because decimal division would round twice.
    """
    cents = (amount * 100).cast("decimal(38,0)") * impressions
    numerator = 2 * F.abs(cents) + col("previous_shown")
    denominator = 2 * col("previous_shown")
    rounded = (
        (numerator - numerator % denominator) / denominator * Decimal("0.01")
    ).cast(MONEY)
    return when(cents < 0, -rounded).otherwise(rounded)
