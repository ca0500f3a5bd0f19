"""DELETE, UPDATE, INSERT and MERGE as DataFrame transformations, with SQL null semantics."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealprism.operators.joins import join_nulls_equal, join_skewed


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source make an update ambiguous."""


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark has size statistics for it."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.where(reduce(and_, map(isnotnull, columns)))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where `condition` is true. Rows where it is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows where `condition` is true. All assignments read the pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    assignments: Mapping[str, str],
    condition: Column,
) -> DataFrame:
    """Update target rows that satisfy `condition` from the source row with the same key.

    `assignments` maps target columns to source columns. Unmatched rows, including those with a
    null key, are unchanged. Raises `DuplicateKeyError` eagerly if the source has duplicate keys.
    """
    duplicate_key = (
        source.groupBy(*key_cols)
        .count()
        .where(col("count") > 1)
        .select(*key_cols)
        .first()
    )
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"the update source has this key twice: {duplicate_key.asDict()}"
        )
    matches = source.select(
        *key_cols, struct(*set(assignments.values())).alias("_match")
    )
    updated = update_where(
        join_skewed(target, matches, list(key_cols), "left"),
        {name: col("_match")[source_name] for name, source_name in assignments.items()},
        condition & col("_match").isNotNull(),
    )
    return updated.select(*target.columns)


def rows_not_in(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows that are not in `existing`, using null-safe equality."""
    return join_nulls_equal(incoming, existing, incoming.columns, "left_anti")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch so that heavily duplicated rows do not skew a later shuffle."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).combine_chunks().to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups whose rows, including duplicate counts, differ between two DataFrames.

    Only aggregates are shuffled: groups are compared by row count and the sums of two 64-bit row
    hashes. `xxhash64` skips nulls, so null indicators are included in its input.
    """
    signed = union_all(
        [left.withColumn("_sign", lit(1)), right.withColumn("_sign", lit(-1))]
    )
    hash_inputs = [*left.columns, *map(isnull, left.columns)]
    hashes = (
        xxhash64(lit(salt), *hash_inputs).cast("decimal(19,0)") for salt in (1, 2)
    )
    differences = array(*(F.sum(col("_sign") * value) != 0 for value in (1, *hashes)))
    compared = signed.groupBy(*group_cols).agg(array_max(differences).alias("_differs"))
    return compared.where("_differs").select(*group_cols)


def upsert_rows(existing: DataFrame, incoming: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the existing rows that match `keys`, then append the incoming rows."""
    return join_nulls_equal(existing, keys, keys.columns, "left_anti").unionByName(
        incoming
    )


def detect_changes(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or changed non-key values.

    Adds `change`, which is 'insert' or 'update', and `old`, a struct of the existing values.
    """
    values = struct(*(name for name in existing.columns if name not in key_cols))
    joined = join_nulls_equal(
        incoming, existing.select(*key_cols, values.alias("old")), key_cols, "left"
    )
    return joined.where(~values.eqNullSafe(col("old"))).withColumn(
        "change", when(col("old").isNull(), "insert").otherwise("update")
    )
