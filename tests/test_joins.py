"""Test joins on null and skewed keys."""

import pytest
from pyspark.sql.functions import col, when

from dealprism.operators.joins import flag_matches, join_nulls_equal, join_skewed
from dealprism.session import session_settings
from tests.compare import assert_rows_equal
from tests.plan_shapes import LARGE_INPUT_CONFIG, get_executed_plan
from tests.tables import make_df


@pytest.mark.parametrize("join", [join_skewed, join_nulls_equal])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, join, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts_df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    lookup_df = facts_df.groupBy("key").count()
    with session_settings(spark, LARGE_INPUT_CONFIG):
        totals_df = join(facts_df, lookup_df, ["key"], how).groupBy("key").sum()
        assert "skew=true" in get_executed_plan(totals_df)
        assert sum(row["sum(id)"] for row in totals_df.collect()) == sum(range(60_000))


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = make_df(spark, "k string", (None,), ("",), ("a",))
    right_df = make_df(spark, "k string, v int", (None, 1), ("a", 2))
    assert_rows_equal(
        join_nulls_equal(left_df, right_df, ["k"], "left"),
        [(None, 1), ("", None), ("a", 2)],
    )


def test_flag_matches_does_not_duplicate_rows_or_match_nulls(spark):
    df = make_df(spark, "k int", (1,), (2,), (None,))
    lookup_df = make_df(spark, "k int", (1,), (1,), (None,))
    assert_rows_equal(
        flag_matches(df, lookup_df, ["k"], "found"),
        [(1, True), (2, False), (None, False)],
    )
