"""Warehouse table definitions for a single output directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dealprism.plans import columns
from dealprism.scratch import new_scratch_path
from dealprism.sources.layouts import (
    PartitionLayout,
    by_day,
    by_month,
    by_plausible_day,
)
from dealprism.sources.table import Table


class Warehouse:
    """The report and its upstream tables, partitioned by the day or month of `log_date`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tables: dict[str, Table] = {}

        def add_table(name: str, schema: StructType, partition_level=by_day) -> Table:
            path = f"{folder}/{name}"
            layout = PartitionLayout(partition_level("log_date"))
            self.tables[name] = Table(
                spark, path, schema, layout, sort_by=["content_name"]
            )
            return self.tables[name]

        self.details = add_table("impression_details", columns.DETAILS_SCHEMA)
        self.rollup = add_table("deal_rollup", columns.ROLLUP_SCHEMA)
        self.exposed = add_table("exposed_deals", columns.LABELLED_SCHEMA)
        self.report = add_table("exposure_report", columns.REPORT_SCHEMA)
        # Only the standalone labelling and counting steps use these. They keep out-of-range dates.
        self.history = add_table(
            "rollup_of_all_days", columns.ROLLUP_SCHEMA, by_plausible_day
        )
        self.labelled = add_table("labelled_rollup", columns.LABELLED_SCHEMA, by_month)
        self.counts = add_table(
            "campaign_counts", columns.CAMPAIGN_COUNTS_SCHEMA, by_month
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the shared, application-scoped scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def register(self, database: str) -> None:
        """Register the tables that have been written in an existing catalog database."""
        for name, table in self.tables.items():
            if table.partitions():
                table.register(f"{database}.{name}")
