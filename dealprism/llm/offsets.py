"""Running sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from dealprism.scratch import materialize


def with_offsets(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each group.

    Rows are range-partitioned, so a skewed group spans many tasks. The partitions are materialized
    before summing because recomputation could produce different range boundaries. Only one
    subtotal per partition and group goes through a group-wide window.
    """
    partition_key = struct(spark_partition_id().alias("_range"), *by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_part", partition_key)
    )
    group_window = Window.partitionBy(*(col("_part")[key] for key in by)).orderBy(
        "_part"
    )
    partition_offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_part", _exclusive_prefix_sum(col("_total"), group_window).alias("_start")
        )
    )
    local_offset = _exclusive_prefix_sum(
        value, Window.partitionBy("_part").orderBy(*order_by)
    )
    return partitioned.join(partition_offsets, "_part").select(
        *df.columns, (col("_start") + local_offset).alias(output_col)
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
