"""File-backed tables that support appends, updates and deletes."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from dealprism.operators import rowsets
from dealprism.sources.layouts import Partition
from dealprism.sources.partitioned import PartitionedFolder


class Table(PartitionedFolder):
    """A partitioned directory with copy-on-write row-level operations.

    Updates and deletes read the affected partitions, transform their rows, and overwrite them.
    """

    def append(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Append distinct rows that are not already in the table, without rewriting any files.

        Only the input's `partitions` are checked for duplicates. If they are not specified, `df`
        is evaluated twice and should be staged.
        """
        df = self._fit(df, partitions)
        existing_df = self.read(
            self.partitions_of(df) if partitions is None else partitions
        )
        if not self.sort_by:
            self.insert(rowsets.rows_not_in(df.distinct(), existing_df))
            return
        # A single shuffle on the table's sort order finds new rows and clusters them for writing.
        incoming_df = rowsets.deduplicate_within_batches(df)
        union_df = rowsets.union_all(
            [incoming_df, existing_df.withColumn("_stored", lit(True))]
        )
        grouped = self.in_ranges(union_df, *df.columns).groupBy(*df.columns)
        new_df = (
            grouped.agg(count("_stored").alias("_stored"))
            .filter("_stored = 0")
            .drop("_stored")
        )
        self.insert(new_df, arranged=True)

    def replace_keys(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete existing rows that match `keys_df` on its columns, and insert `df`.

        `keys_df` must include the layout's columns. It is evaluated twice, so it should be staged.
        """
        if affected := self.partitions_of(keys_df):
            self.replace(
                rowsets.upsert_rows(self.read(affected), self._fit(df), keys_df),
                affected,
            )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert staged rows, matching on `key_columns` and the layout's columns."""
        self.replace_keys(
            df, df.select(*dict.fromkeys([*key_columns, *self.layout.columns]))
        )

    def delete_where(self, condition: Column) -> None:
        """Delete rows that match `condition`."""
        if affected := self._partitions_where(condition):
            remaining_df = rowsets.delete_where(self.read(affected), condition)
            self.replace(remaining_df, affected, arranged=True)

    def update_where(
        self,
        assignments: Mapping[str, Column],
        condition: Column,
        deduplicate: bool | Column = True,
    ) -> None:
        """Update rows that match `condition`, deduplicating the result by default.

        If only some rows can have duplicates, `deduplicate` may be a predicate that selects
        them. The remaining rows are then rewritten without a shuffle.
        """
        if affected := self._partitions_where(condition):
            updated_df = rowsets.update_where(
                self.read(affected), assignments, condition
            )
            if isinstance(deduplicate, Column):
                deduplicated_df = self._without_copies(updated_df.filter(deduplicate))
                updated_df = rowsets.delete_where(updated_df, deduplicate).union(
                    deduplicated_df
                )
            elif deduplicate:
                updated_df = self._without_copies(updated_df)
            self.replace(updated_df, affected, arranged=True)

    def update_from(
        self,
        source_df: DataFrame,
        join_keys: Sequence[str],
        assignments: Mapping[str, str],
        condition: Column,
        rebalance: bool = True,
    ) -> None:
        """Update rows from `source_df`, matching on `join_keys`; see `rowsets.update_from`.

        Without `rebalance`, each join task writes its own file to every partition. This avoids
        a shuffle and suits tables with few partitions.
        """
        affected = self._partitions_where(condition)
        df = rowsets.update_from(
            self.read(affected), source_df, join_keys, assignments, condition
        )
        self.replace(df, affected, arranged=not rebalance)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        range_keys = (
            name for name, data_type in df.dtypes if not data_type.startswith("decimal")
        )
        return self.in_ranges(df, *range_keys).distinct()

    def _partitions_where(self, condition: Column) -> set[Partition]:
        return self.partitions_of(self.read().filter(condition))
