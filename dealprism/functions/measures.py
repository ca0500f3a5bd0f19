"""Sums, ratios and classifications."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)

# Neither the quotient sum nor the remainder sum overflows for nine billion maximum-value bookings.
_MONEY_SPLIT_FACTOR = 10_000_000


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, ignoring nulls; return null if all amounts are null."""
    return F.sum(amount).cast(MONEY)


def sum_sparse_money(amount: Column | str) -> Column:
    """Compute the same result as `sum_money`, but faster when most amounts are null.

    Spark rebuilds a high-precision decimal sum for every row, even null ones. Integer sums are far
    cheaper, so each amount is split into a quotient and a remainder in cents, summed separately.
    """
    amount = _to_column(amount)
    quotient_sum = F.sum(call_function("div", amount, lit(_MONEY_SPLIT_FACTOR)))
    remainder_cents = F.sum((amount % _MONEY_SPLIT_FACTOR * 100).cast("bigint"))
    return (
        quotient_sum * Decimal(_MONEY_SPLIT_FACTOR) + remainder_cents * Decimal("0.01")
    ).cast(MONEY)


def count_distinct_with_null(column: str) -> Column:
    """Count the distinct values of a column, including null."""
    return count_distinct(column) + F.max(isnull(column).cast("int"))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition; return zero if none match."""
    return zero_if_null(F.sum(when(condition, col(column))))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision; return null if the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    (first_label, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
