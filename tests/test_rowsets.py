"""Test that deletes, updates and merges follow SQL null semantics."""

import pytest
from pyspark.sql.functions import col, lit

from dealprism.operators import rowsets
from dealprism.operators.split import MeasureSplit, split_in_out
from tests.compare import assert_rows_equal
from tests.tables import make_df


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = make_df(spark, "n int", (1,), (2,), (None,))
    assert_rows_equal(rowsets.delete_where(df, col("n") == 1), [(2,), (None,)])


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", (1, 2), (5, 6), (None, 7))
    swapped_df = rowsets.update_where(df, {"a": col("b"), "b": col("a")}, col("a") < 3)
    assert_rows_equal(swapped_df, [(2, 1), (5, 6), (None, 7)])


def test_update_from_changes_only_matched_rows_that_meet_the_condition(spark):
    target_df = make_df(
        spark, "k int, v int", (1, 0), (2, 0), (3, 0), (4, 9), (None, 0)
    )
    source_df = make_df(
        spark, "k int, new int", (1, 10), (2, None), (4, 40), (None, 50), (6, 60)
    )
    updated_df = rowsets.update_from(
        target_df, source_df, ["k"], {"v": "new"}, col("v") == 0
    )
    assert_rows_equal(updated_df, [(1, 10), (2, None), (3, 0), (4, 9), (None, 0)])


def test_update_from_raises_on_duplicate_key(spark):
    source_df = make_df(spark, "k int, v int", (1, 10), (1, 11))
    with pytest.raises(rowsets.DuplicateKeyError, match="'k': 1"):
        rowsets.update_from(source_df, source_df, ["k"], {"v": "v"}, lit(True))


def test_rows_not_in_is_null_safe(spark):
    target_df = make_df(spark, "a int, b string", (1, None), (None, None))
    source_df = make_df(
        spark, "a int, b string", (1, None), (1, ""), (None, None), (0, None)
    )
    assert_rows_equal(rowsets.rows_not_in(source_df, target_df), [(1, ""), (0, None)])


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = make_df(spark, "k int, v int", (1, 1), (1, 2), (None, 3), (2, 4))
    source_df = make_df(spark, "k int, v int", (1, 5), (None, 6), (3, 7))
    merged_df = rowsets.upsert_rows(target_df, source_df, source_df.select("k"))
    assert_rows_equal(merged_df, [(1, 5), (None, 6), (2, 4), (3, 7)])


def test_detect_changes_distinguishes_null_from_zero(spark):
    target_df = make_df(spark, "k int, v int", (1, None), (2, None), (None, 3))
    source_df = make_df(spark, "k int, v int", (1, 0), (2, None), (None, 3), (4, None))
    changes_df = rowsets.detect_changes(target_df, source_df, ["k"]).select(
        "k", "v", "change"
    )
    assert_rows_equal(changes_df, [(1, 0, "update"), (4, None, "insert")])


def test_split_ignores_nulls_in_total_but_propagates_them_to_remainder(spark):
    df = make_df(spark, "g int, m int", (1, 2), (1, 3), (1, None), (2, None))
    split_df = split_in_out(df, ["g"], [MeasureSplit("m", "own", "rest", "whole")])
    assert_rows_equal(
        split_df,
        [(1, 2, 3, 5), (1, 3, 2, 5), (1, None, None, 5), (2, None, None, None)],
    )


def test_find_mismatched_groups_detects_moved_nulls_duplicates_and_swapped_values(
    spark,
):
    schema = "g int, a string, b string"
    common_rows = [(0, "x", None), (2, "x", "y")]
    left_df = make_df(
        spark,
        schema,
        *common_rows,
        (1, "x", None),
        (3, "a", "b"),
        (3, "c", "d"),
        (None, "", "")
    )
    right_df = make_df(
        spark,
        schema,
        *common_rows,
        (1, None, "x"),
        (3, "a", "d"),
        (3, "c", "b"),
        common_rows[1]
    )
    assert_rows_equal(
        rowsets.find_mismatched_groups(left_df, right_df, ["g"]),
        [(1,), (2,), (3,), (None,)],
    )
