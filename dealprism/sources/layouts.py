"""Partition directory layouts for stored tables."""

from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when, xxhash64

from dealprism.functions.dates import month_start, on_days
from dealprism.rules import CALENDAR_DAYS
from dealprism.sources.schemas import PARTITION_DAY

# A partition is identified by its value, or by a tuple of values in a multi-level layout.
Partition = Hashable

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLevel:
    """One level of partitioning, with values derived from a source column."""

    name: str
    column: str
    derive: Callable[[str], Column] = col
    parse: Callable[[str], Hashable] = date.fromisoformat


def by_day(column: str) -> PartitionLevel:
    """Partition by day."""
    return PartitionLevel(column, column)


def by_month(column: str) -> PartitionLevel:
    """Partition by calendar month, using its first day as the partition value."""
    return PartitionLevel("month_start", column, month_start)


def by_plausible_day(column: str) -> PartitionLevel:
    """Partition by day, routing out-of-range dates to the null partition."""
    return PartitionLevel(PARTITION_DAY, column, plausible_day)


def by_hash(column: str, buckets: int) -> PartitionLevel:
    """Hash-partition a column into a fixed number of buckets."""
    name = f"bucket_of_{buckets}"
    return PartitionLevel(
        name, column, lambda col_name: pmod(xxhash64(col_name), buckets), int
    )


def by_id_range(column: str, bits: int = 16, buckets: int = 4096) -> PartitionLevel:
    """Partition by ID range, ignoring the low `bits` bits. Ranges wrap around modulo `buckets`."""
    return PartitionLevel(
        "id_range",
        column,
        lambda col_name: pmod(shiftright(col_name, bits), buckets),
        int,
    )


def plausible_day(column: str) -> Column:
    """Return the date if it is within `CALENDAR_DAYS`, otherwise null."""
    return when(on_days(column, CALENDAR_DAYS), col(column))


class PartitionLayout:
    """A table's partition levels, outermost first."""

    def __init__(self, *levels: PartitionLevel):
        self.levels = levels
        self.names = [level.name for level in levels]
        self.columns = [level.column for level in levels]

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns to `df`."""
        derived_levels = (level for level in self.levels if level.name != level.column)
        derived_columns = {
            level.name: level.derive(level.column) for level in derived_levels
        }
        return df.withColumns(derived_columns) if derived_columns else df

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of `df`. Every level type has low cardinality."""
        return self.collect(self.with_values(df).select(*self.names).distinct())

    def collect(self, partition_values: DataFrame) -> set[Partition]:
        """Collect a DataFrame of distinct partition values into a set of partitions."""
        return {self._partition(row) for row in partition_values.collect()}

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Build a filter for the given partitions, to apply to the output of `with_values`."""
        if not partitions:
            return lit(False)
        columns_sql = ", ".join(
            f"coalesce(string(`{name}`), '{_NULL_PARTITION_VALUE}')"
            for name in self.names
        )
        values_sql = "', '".join(
            "/".join(self._texts(partition)) for partition in partitions
        )
        return expr(f"concat_ws('/', {columns_sql}) IN ('{values_sql}')")

    def folder(self, partition: Partition) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{name}={value}" for name, value in zip(self.names, self._texts(partition))
        )

    def parse(self, paths: Iterable[str]) -> set[Partition]:
        """Parse relative paths into partitions; raise `ValueError` if the layout does not match."""
        return set(map(self._parse, paths))

    def _parse(self, path: str) -> Partition:
        names, _, raw_values = zip(*(part.partition("=") for part in path.split("/")))
        if list(names) != self.names:
            raise ValueError(f"the folder {path} is not partitioned by {self.names}")
        parsers = (level.parse for level in self.levels)
        return self._partition(
            [
                None if value == _NULL_PARTITION_VALUE else parse(value)
                for parse, value in zip(parsers, raw_values)
            ]
        )

    def _partition(self, values: list | tuple) -> Partition:
        return tuple(values) if len(self.levels) > 1 else values[0]

    def _texts(self, partition: Partition) -> list[str]:
        values = partition if len(self.levels) > 1 else [partition]
        return [
            _NULL_PARTITION_VALUE if value is None else str(value) for value in values
        ]
