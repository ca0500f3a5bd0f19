"""Raw source tables and filtered views of them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import Enum
from functools import cache, lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealprism import files
from dealprism.functions.dates import on_days, timestamp_ntz_literal
from dealprism.functions.text import normalize_text_columns
from dealprism.rules import FIRST_RECENT_EXTRACT_DAY, REPORT_DAYS
from dealprism.sources import schemas


class PageSource(Enum):
    """The extract used to look up a page view's page type."""

    BY_DAY = "by-day"
    ARCHIVE = "archive"
    RECENT = "recent"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet` with its declared schema.

    A missing Parquet column would be read as nulls, so the file schema is validated first.
    """
    path = f"{source_dir}/{name}.parquet"
    _check_stored_schema(spark, name, path, files.get_modification_time(spark, path))
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)


@lru_cache(maxsize=256)
def _check_stored_schema(
    spark: SparkSession, name: str, path: str, modified_at: int
) -> None:
    """Validate a table's schema; `modified_at` invalidates the cached check after a rewrite."""
    schemas.require_columns(
        path, spark.read.parquet(path).schema, schemas.INPUT_SCHEMAS[name]
    )


@dataclass(frozen=True)
class Sources:
    """A job's raw input tables, each loaded lazily on first access."""

    spark: SparkSession
    table: Callable[[str], DataFrame]
    page_source: PageSource = PageSource.BY_DAY

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Create sources from a directory of Parquet tables, with no date filter."""
        return cls(spark, cache(partial(read_source, spark, source_dir)))

    @classmethod
    def of_report_period(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Create sources from a directory of Parquet tables, filtered to the reporting period."""
        return cls.from_folder(spark, source_dir).on_days(REPORT_DAYS)

    @property
    def widgets(self) -> DataFrame:
        """One row per item displayed on a page."""
        return self.table(schemas.WIDGETS)

    @property
    def clicks(self) -> DataFrame:
        """Clickstream events with each page view's campaign and bot flag."""
        return self.table(schemas.CLICKS)

    @property
    def order_events(self) -> DataFrame:
        """Deal page visits, some of which convert to an order."""
        return self.table(schemas.ORDER_EVENTS)

    @property
    def order_master(self) -> DataFrame:
        """Amounts booked on orders."""
        return self.table(schemas.ORDER_MASTER)

    @property
    def deals(self) -> DataFrame:
        """The permalinks of each deal key."""
        return self.table(schemas.DEALS)

    @property
    def deal_attributes(self) -> DataFrame:
        """The taxonomy names of each deal key."""
        return self.table(schemas.DEAL_ATTRIBUTES)

    @property
    def assignments(self) -> DataFrame:
        """Random assignments of page views to a campaign's treatment or holdout group."""
        return self.table(schemas.ASSIGNMENTS)

    @property
    def pages(self) -> DataFrame:
        """The union of the page extracts, with each row tagged by `source_name`.

        The extracts overlap and conflict, so by default each day has one authoritative source.
        """

        def read_extract(name: str) -> DataFrame:
            return self.table(name).withColumn("source_name", lit(name))

        if self.page_source is PageSource.ARCHIVE:
            return read_extract(schemas.ARCHIVED_PAGES)
        if self.page_source is PageSource.RECENT:
            return read_extract(schemas.RECENT_PAGES)
        is_recent = col("event_date") >= FIRST_RECENT_EXTRACT_DAY
        archived_df = read_extract(schemas.ARCHIVED_PAGES).filter(~is_recent)
        return archived_df.unionByName(
            read_extract(schemas.RECENT_PAGES).filter(is_recent)
        )

    def with_pages_from(self, page_source: PageSource) -> Sources:
        """Return a copy that reads pages from the given extract."""
        return replace(self, page_source=page_source)

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(
            self,
            table=lambda name: (
                overrides[name] if name in overrides else self.table(name)
            ),
        )

    def on_days(self, days: Collection[date]) -> Sources:
        """Filter the five dated feeds to the given days, pushing the filter down to the scan."""

        def filter_by_date(name: str, df: DataFrame) -> DataFrame:
            if name not in schemas.DAY_COLUMNS:
                return df
            if schemas.PARTITION_DAY in df.columns:
                in_default_partition = col(schemas.PARTITION_DAY).isNull()
                df = df.filter(
                    on_days(schemas.PARTITION_DAY, days) | in_default_partition
                )
            return df.filter(on_days(schemas.DAY_COLUMNS[name], days))

        return self._derive(filter_by_date)

    def loaded_before(self, cutoff: datetime) -> Sources:
        """Filter to rows loaded before `cutoff`; dimensions have no history and are unfiltered."""
        is_before_cutoff = col("loaded_at") < timestamp_ntz_literal(cutoff)
        return self._derive(
            lambda _, df: (
                df.filter(is_before_cutoff) if "loaded_at" in df.columns else df
            )
        )

    def loaded_since(self, cutoff: datetime) -> Sources:
        """Filter to rows loaded at or after `cutoff`; dimensions are unfiltered."""
        is_new = col("loaded_at") >= timestamp_ntz_literal(cutoff)
        return self._derive(
            lambda _, df: df.filter(is_new) if "loaded_at" in df.columns else df
        )

    def case_blind(self) -> Sources:
        """Normalize all string columns so comparisons ignore case and trailing spaces."""
        return self._derive(lambda _, df: normalize_text_columns(df))

    def _derive(self, transform: Callable[[str, DataFrame], DataFrame]) -> Sources:
        return replace(
            self, table=cache(lambda name: transform(name, self.table(name)))
        )
