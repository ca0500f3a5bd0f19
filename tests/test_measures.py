"""Test edge cases of sums, ratios and distinct counts."""

from decimal import Decimal

from dealprism.functions.measures import (
    count_distinct_with_null,
    safe_divide,
    sum_money,
    sum_sparse_money,
)
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.tables import make_df

LARGEST_AMOUNT = "9999999999999999.99"


def test_sparse_sums_are_exact_beyond_64_bits_and_for_negative_amounts(spark):
    groups = [
        [LARGEST_AMOUNT] * 50,
        [f"-{LARGEST_AMOUNT}", "0.01", None],
        ["10000000.00", "-0.01"],
        ["-10000000.01", "9999999.99", "0.02"],
        [None, None],
    ]
    rows = (
        (n, amount and Decimal(amount))
        for n, amounts in enumerate(groups)
        for amount in amounts
    )
    grouped = make_df(spark, "n int, amount decimal(38,2)", *rows).groupBy("n")
    assert_dataframes_equal(
        grouped.agg(sum_sparse_money("amount").alias("total")),
        grouped.agg(sum_money("amount").alias("total")),
    )


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark):
    df = make_df(spark, "a int, b int", (1, 4), (1, 0), (1, None))
    assert_rows_equal(df.select(safe_divide("a", "b")), [(0.25,), (None,), (None,)])


def test_null_counts_as_one_distinct_value(spark):
    df = make_df(
        spark, "n int, v string", (1, None), (1, None), (1, ""), (2, "a"), (2, "a")
    )
    assert_rows_equal(
        df.groupBy("n").agg(count_distinct_with_null("v")), [(1, 2), (2, 1)]
    )
