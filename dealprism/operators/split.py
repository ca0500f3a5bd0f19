"""Compare each row with the rest of its group."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class MeasureSplit(NamedTuple):
    """A measure and the names of its three output columns."""

    measure: str
    inside: str
    outside: str
    total: str


def split_in_out(
    df: DataFrame, group_cols: Sequence[str | Column], splits: Sequence[MeasureSplit]
) -> DataFrame:
    """Replace each measure with the row's value, the remainder of its group, and the group total.

    Totals ignore nulls, and the remainder is null if the value or the total is null. All measures
    share one window, so the input should already be aggregated.
    """
    group_window = Window.partitionBy(*group_cols)
    measures = {split.measure for split in splits}
    columns = [col(name) for name in df.columns if name not in measures]
    for measure, inside, outside, total in splits:
        columns += [
            col(measure).alias(inside),
            (col(total) - col(measure)).alias(outside),
            col(total),
        ]
    totals = {split.total: F.sum(split.measure).over(group_window) for split in splits}
    return df.withColumns(totals).select(*columns)
