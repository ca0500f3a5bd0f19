"""Partitioned file directories that support overwriting partitions without data loss."""

import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from dealprism import files
from dealprism.operators.joins import shuffle_compactly
from dealprism.operators.rowsets import find_mismatched_groups, create_small_dataframe
from dealprism.session import is_local_session, session_settings
from dealprism.sources.formats import PARQUET, FileFormat
from dealprism.sources.layouts import PartitionLayout, Partition, by_day
from dealprism.sources.schemas import SchemaMismatchError, require_columns

logger = logging.getLogger(__name__)

# Readers skip directories whose names begin with an underscore.
_REWRITE_PREFIX = "_rewrite-"

# Writes have per-file overhead as well as per-byte cost, so even small ones should use every core.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# On a local disk, listing directories on the driver is much faster than launching a task for each.
_LOCAL_READ_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"
}


class PartitionedFolder:
    """A single-writer directory with a declared schema, partitioned by a layout or date column.

    Every change is a standard Spark write limited to the affected partitions. Spark overwrites a
    partition with a delete followed by a rename, which is not atomic, so new rows are staged in
    the table directory before existing partitions are rewritten. If the rewrite is interrupted,
    `read` serves those partitions from the staged rows and the next write completes it.

    Writes shuffle the input once. Pass `arranged` to skip the shuffle when the input is already
    clustered by partition, such as output of `read` or `in_ranges` that has not been reshuffled.
    Files are sorted by the `sort_by` columns, which reduces file size and later shuffle size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout | str,
        file_format: FileFormat = PARQUET,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = (
            PartitionLayout(by_day(layout)) if isinstance(layout, str) else layout
        )
        self.file_format = file_format
        self.sort_by = sort_by

    def partitions(self) -> set[Partition]:
        """Return the existing partitions without scanning data."""
        return self._partition_folders().union(*self._unfinished_rewrites().values())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` belong to."""
        return self.layout.partitions_of(df)

    def within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        """Filter `df` to the given partitions."""
        filtered_df = self.layout.with_values(df).filter(self.layout.holds(partitions))
        return filtered_df.select(*df.columns)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. An unwritten table reads as empty."""
        existing = self._partition_folders()
        pending = self._unfinished_rewrites()
        requested = (
            existing.union(*pending.values()) if partitions is None else set(partitions)
        )
        df = self._read_folders((requested & existing).difference(*pending.values()))
        for staging_path, targets in pending.items():
            df = df.union(
                self.within(self._staged_rows(staging_path), requested & targets)
            )
        return df

    def read_in_ranges(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read range-partitioned rows that stay clustered when grouped by layout and sort keys."""
        return self.in_ranges(self.read(partitions))

    def in_ranges(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Range-partition rows evenly across tasks, possibly splitting a large table partition."""
        keys = list(
            dict.fromkeys([*self.layout.columns, *self.sort_by, *extra_columns])
        )
        return shuffle_compactly(
            df, keys, lambda compact_df: compact_df.repartitionByRange(*keys)
        )

    def insert(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows without deduplicating them or reading the table."""
        self._finish_rewrites()
        self._write(self._arrange(self._fit(df), arranged), "append")
        logger.info("added rows to %s", self.path)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table with `df`."""
        df = self._arrange(self._fit(df), arranged)
        self._rewrite(df, self.partitions(), self._all_partitions)

    def replace(
        self, df: DataFrame, partitions: Collection[Partition], arranged: bool = False
    ) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        df = self._arrange(self._fit(df, partitions), arranged)
        self._rewrite(df, self.partitions() & set(partitions), self._all_partitions)

    def replace_changed(
        self, df: DataFrame, partitions: Collection[Partition], arranged: bool = False
    ) -> None:
        """Overwrite partitions like `replace`, skipping those whose rows are unchanged."""
        df = self._arrange(self._fit(df, partitions), arranged)
        self._rewrite(df, self.partitions() & set(partitions), self._changed_partitions)

    def rebuild(
        self, df: DataFrame, partitions: Collection[Partition], arranged: bool = False
    ) -> None:
        """Overwrite partitions like `replace` in one write, for data derived from other tables.

        Nothing is staged, so an interrupted rebuild must be rerun to restore the partitions.
        """
        self._finish_rewrites()
        df = self._arrange(self._fit(df, partitions), arranged)
        if existing := self.partitions() & set(partitions):
            self._write_over(df, existing)
        else:
            self._write(df, "append")

    def register(self, name: str) -> None:
        """Register the table in the catalog and refresh its partitions and statistics."""
        self._finish_rewrites()
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            catalog.createTable(
                name, self.path, self.file_format.name, **self.file_format.read_options
            )
        catalog.recoverPartitions(name)
        self.spark.sql(
            "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS", {"name": name}
        )

    def drop_if_created_here(self) -> bool:
        """Drop the directory if this application created it; return True if no partitions exist."""
        if folder := files.ManagedFolder.made_at(self.path):
            folder.remove()
        return not self.partitions()

    def _fit(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Validate the schema and make the write fail on any row outside `partitions`."""
        require_columns(f"rows for {self.path}", df.schema, self.schema)
        if extra_columns := [
            name for name in df.columns if name not in self.schema.names
        ]:
            raise SchemaMismatchError(f"{self.path} has no columns {extra_columns}")
        if partitions is not None:
            error = raise_error(
                f"a row lies outside the partitions named for {self.path}"
            )
            column = self.layout.columns[0]
            validated_column = when(
                self.layout.holds(partitions), col(column)
            ).otherwise(error)
            df = self.layout.with_values(df).withColumn(column, validated_column)
        return self._declared_columns(df)

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def _partition_folders(self) -> set[Partition]:
        names = files.list_names(self.spark, self.path)
        folders = [
            name for name in names if name.startswith(f"{self.layout.names[0]}=")
        ]
        for _ in self.layout.names[1:]:
            folders = files.list_subfolder_paths(self.spark, self.path, folders)
        return self.layout.parse(folders)

    def _read_folders(self, partitions: set[Partition]) -> DataFrame:
        if not partitions:
            return create_small_dataframe(self.spark, [], self.schema)
        settings = _LOCAL_READ_SETTINGS if is_local_session(self.spark) else {}
        with session_settings(self.spark, settings):
            df = self.spark.read.load(
                sorted(
                    f"{self.path}/{self.layout.folder(partition)}"
                    for partition in partitions
                ),
                format=self.file_format.name,
                schema=self.schema,
                basePath=self.path,
                **self.file_format.read_options,
            )
        return self._declared_columns(df)

    def _arrange(self, df: DataFrame, arranged: bool) -> DataFrame:
        """Rebalance to write a few well-sized files per partition, splitting skewed partitions."""
        if arranged:
            return df
        if self.sort_by:
            return shuffle_compactly(
                df, [*self.sort_by, *self.layout.columns], self._balanced
            )
        return self._declared_columns(self._balanced(df))

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self.layout.with_values(df).hint("rebalance", *self.layout.names)

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return self.layout.with_values(df).sortWithinPartitions(
            *self.layout.names, *self.sort_by
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        with suppress(FileExistsError):
            files.ManagedFolder(self.spark, self.path)
        options = {
            **self.file_format.write_options,
            "partitionOverwriteMode": "dynamic",
            # With the default ID, an append would also commit leftover files from a killed append.
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
        }
        writer = self._in_file_order(df).write
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.save(
                self.path, self.file_format.name, mode, self.layout.names, **options
            )

    def _write_over(self, df: DataFrame, targets: set[Partition]) -> None:
        """Overwrite the target partitions, truncating any that receive no rows.

        Dynamic overwrite skips such partitions, so they are detected by their remaining old files.
        """
        folders = list(map(self.layout.folder, targets & self._partition_folders()))
        old_files = set(files.list_subfolder_paths(self.spark, self.path, folders))
        self._write(df, "overwrite")
        stale = old_files.intersection(
            files.list_subfolder_paths(self.spark, self.path, folders)
        )
        for partition in self.layout.parse(file.rpartition("/")[0] for file in stale):
            create_small_dataframe(self.spark, [], self.schema).drop(
                *self.layout.names
            ).write.save(
                f"{self.path}/{self.layout.folder(partition)}",
                self.file_format.name,
                "overwrite",
                **self.file_format.write_options,
            )

    def _rewrite(
        self,
        df: DataFrame,
        existing: set[Partition],
        select_partitions: Callable[[DataFrame, set[Partition]], set[Partition]],
    ) -> None:
        """Stage replacement rows, then overwrite the partitions chosen by `select_partitions`."""
        if not existing:
            self.insert(df, arranged=True)
            return
        self._finish_rewrites()
        staging = files.ManagedFolder(
            self.spark, f"{self.path}/{_REWRITE_PREFIX}{uuid4().hex}"
        )
        try:
            with session_settings(df.sparkSession, _WRITE_SETTINGS):
                sorted_df = self._declared_columns(self._in_file_order(df))
                sorted_df.write.options(**PARQUET.write_options).parquet(
                    f"{staging.path}/rows"
                )
        except Exception:
            staging.remove()
            raise
        if targets := select_partitions(self._staged_rows(staging.path), existing):
            folders = list(map(self.layout.folder, targets))
            files.write_lines(self.spark, f"{staging.path}/staged", folders)
            self._apply(staging.path, targets)
        staging.remove()
        logger.info("rewrote %d partitions of %s", len(targets), self.path)

    def _all_partitions(
        self, df: DataFrame, existing: set[Partition]
    ) -> set[Partition]:
        return existing | self.partitions_of(df)

    def _changed_partitions(
        self, df: DataFrame, existing: set[Partition]
    ) -> set[Partition]:
        new_df, old_df = map(self.layout.with_values, (df, self.read(existing)))
        return self.layout.collect(
            find_mismatched_groups(new_df, old_df, self.layout.names)
        )

    def _apply(self, staging_path: str, targets: set[Partition]) -> None:
        self._write_over(self.within(self._staged_rows(staging_path), targets), targets)
        files.rename(self.spark, f"{staging_path}/staged", f"{staging_path}/applied")

    def _staged_rows(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")

    def _unfinished_rewrites(self) -> dict[str, set[Partition]]:
        """Map the path of each fully staged but unapplied rewrite to its target partitions."""
        names = files.list_names(self.spark, self.path)
        paths = (
            f"{self.path}/{name}" for name in names if name.startswith(_REWRITE_PREFIX)
        )
        return {
            staging_path: self.layout.parse(
                files.read_lines(self.spark, f"{staging_path}/staged")
            )
            for staging_path in paths
            if "staged" in files.list_names(self.spark, staging_path)
        }

    def _finish_rewrites(self) -> None:
        for staging_path, targets in self._unfinished_rewrites().items():
            logger.warning("completing the interrupted rewrite %s", staging_path)
            self._apply(staging_path, targets)
