"""Ranks and running totals that avoid shuffling a whole table or skewed group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from dealprism.operators.rowsets import create_small_dataframe
from dealprism.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark recognises a limit on a row number and also applies it before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` over the whole table. Measures must be non-null.

    Rows are range-partitioned by `order_by`, which should have no ties. Each partition is summed
    independently and offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(measure).alias(f"_start_{name}") for name, measure in measures.items())
    )
    # Safe to collect: there is one row per shuffle partition, regardless of table size.
    offsets, totals = [], [0] * len(measures)
    for partition_id, *subtotals in sorted(partition_totals.collect()):
        offsets.append((partition_id, *totals))
        totals = [total + subtotal for total, subtotal in zip(totals, subtotals)]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, partition_totals.schema
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = []
    for (name, measure), total in zip(measures.items(), totals):
        running_total = col(f"_start_{name}") + F.sum(measure).over(running_window)
        total_cols += [
            running_total.alias(f"running_{name}"),
            lit(total).alias(f"total_{name}"),
        ]
    return partitioned.join(offsets_df, "_range").select(*df.columns, *total_cols)


def with_ordered_ids(df: DataFrame, order_by: str, id_col: str) -> DataFrame:
    """Add unique integer IDs that sort like `order_by`, as surrogate keys for long strings.

    The IDs are materialized before use so that task recomputation cannot change them.
    """
    return materialize(
        df.orderBy(order_by).withColumn(id_col, monotonically_increasing_id())
    )
