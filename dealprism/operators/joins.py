"""Join helpers that handle null keys and data skew.

None of them forces a broadcast. Spark broadcasts a side only if its size is below the session's
threshold, and shuffles both sides otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    spark_partition_id,
    split_part,
    when,
    xxhash64,
)

from dealprism.session import enable_shared_shuffles

_NOOP_COALESCE_PARTITIONS = 1 << 24

# Spark sizes tasks by their input, so use small blocks to keep output proportional to input.
_BLOCK_ROWS = 4
_MAX_BLOCKS = 4096
# Cap the number of salted keys so that the optimizer knows the list is small. The remaining keys
# are joined without salting, and each has less than a ten-thousandth of the rows.
_MAX_SPLIT_KEYS = 10_000


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed on the left side.

    Adaptive query execution (AQE) splits a hot key across tasks, unless the join shares its
    partitioning with an upstream or downstream operator, such as an aggregation on the same key.
    This join isolates its partitioning from both.
    """
    return _clear_output_partitioning(
        _clear_output_partitioning(left).join(
            _clear_output_partitioning(right), on, how
        )
    )


def join_with_shared_shuffle(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large left side, sharing its shuffle with upstream and downstream operators.

    Spark splits a key and reshuffles for downstream operators only if it detects skew.
    """
    enable_shared_shuffles(left.sparkSession)
    return left.join(_clear_output_partitioning(right), on, how)


def sort_for_compression(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort within partitions by `leading_cols`, then by the string columns, ahead of a shuffle.

    Repeated strings compress in a shuffle only if they are close together. String columns are also
    moved to the end of the row so that the other fields' offsets repeat. The always-true filter
    prevents Spark from optimizing away a sort that does not affect the result.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    reordered = df.select(*sorted(df.columns, key=string_cols.__contains__))
    sorted_df = reordered.sortWithinPartitions(
        *dict.fromkeys([*leading_cols, *string_cols])
    )
    return sorted_df.filter(spark_partition_id() >= 0)


def shuffle_compactly(
    df: DataFrame, key_cols: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `shuffle` after `sort_for_compression`, with non-key decimals packed into one string.

    A high-precision decimal takes 24 bytes per row even when null, and most amounts are null.
    """
    decimal_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype.startswith("decimal") and name not in key_cols
    }
    if not decimal_types:
        return shuffle(sort_for_compression(df, *key_cols)).select(*df.columns)
    decimal_strings = (
        coalesce(col(name).cast("string"), lit("")) for name in decimal_types
    )
    any_not_null = array_max(array(*map(isnotnull, decimal_types)))
    packed = df.withColumn(
        "_decimals", when(any_not_null, concat_ws(",", *decimal_strings))
    )
    unpacked_cols = {
        name: nullif(split_part("_decimals", lit(","), lit(position)), lit("")).cast(
            dtype
        )
        for position, (name, dtype) in enumerate(decimal_types.items(), start=1)
    }
    return (
        shuffle(sort_for_compression(packed.drop(*decimal_types), *key_cols))
        .withColumns(unpacked_cols)
        .select(*df.columns)
    )


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping the left side's key columns.

    A null-safe join always has its own partitioning, so AQE can still split hot keys.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_in_blocks(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many join for keys whose output may be too large for one task.

    AQE sees only input sizes, not join fan-out. The left rows of a hot key are therefore hashed
    into blocks, and its right rows are replicated to each block. Other keys are shuffled only
    once. Both sides are read repeatedly, so they should end in shuffles that Spark can reuse.
    """
    for key in on:
        left = left.filter(isnotnull(key))
        right = right.filter(isnotnull(key))
    blocks_per_key = least(ceil(count("*") / _BLOCK_ROWS), lit(_MAX_BLOCKS))
    hot_keys = (
        left.groupBy(*on)
        .agg(blocks_per_key.alias("_blocks"))
        .filter(col("_blocks") > 1)
        .orderBy(desc("_blocks"), *on)
        .limit(_MAX_SPLIT_KEYS)
    )
    num_blocks = col("_blocks")
    # Spark would push an anti-join below the left side's shuffle, causing the shuffle to run twice.
    unsalted_left = (
        left.join(hot_keys, list(on), "left")
        .filter(num_blocks.isNull())
        .drop("_blocks")
    )
    unsalted_result = unsalted_left.join(right.hint("merge"), list(on))
    salted_left = left.join(hot_keys, list(on)).select(
        *left.columns, pmod(xxhash64(*left.columns), num_blocks).alias("_block")
    )
    replicated_right = right.join(hot_keys, list(on)).select(
        *right.columns, explode(sequence(lit(0), num_blocks - 1)).alias("_block")
    )
    salted_result = salted_left.join(
        replicated_right.hint("merge"), [*on, "_block"]
    ).drop("_block")
    return unsalted_result.unionByName(salted_result)


def flag_matches(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in `other`; nulls never match."""
    keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return join_skewed(df, keys, list(on), "left").fillna({flag_col: False})


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce that moves no rows."""
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)
