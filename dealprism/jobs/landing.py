"""Land the dated feeds as day-partitioned tables, so downstream jobs can prune partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from dealprism.operators.rowsets import union_all
from dealprism.sources.layouts import plausible_day
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    DATE,
    DAY_COLUMNS,
    PARTITION_DAY,
    SOURCE_SCHEMAS,
    extend_schema,
    record_schema,
)
from dealprism.sources.table import Table


def get_landed_table(spark: SparkSession, landing_dir: str, feed: str) -> Table:
    """Return a feed's landing table. Missing or out-of-range dates go to the null partition."""
    schema = extend_schema(SOURCE_SCHEMAS[feed], **{PARTITION_DAY: DATE})
    return Table(spark, f"{landing_dir}/{feed}", schema, PARTITION_DAY)


def with_landed_feeds(sources: Sources, landing_dir: str) -> Sources:
    """Return sources that read the five dated feeds from their landing tables."""
    return sources.with_tables(
        {
            feed: get_landed_table(sources.spark, landing_dir, feed).read()
            for feed in DAY_COLUMNS
        }
    )


def land_feeds(sources: Sources, landing_dir: str) -> DataFrame:
    """Deduplicate and write the dated feeds, keeping each record's earliest `loaded_at`.

    Missing or out-of-range dates share the null partition, so bad timestamps cannot create many
    small partitions. Return a manifest comparing `rows_read` with `rows_stored` per partition.
    """
    # Open every feed first so a schema mismatch fails the job before anything is written.
    feeds = {
        feed: sources.table(feed).withColumn(PARTITION_DAY, plausible_day(day_column))
        for feed, day_column in DAY_COLUMNS.items()
    }
    tagged_dfs = []
    for feed, df in feeds.items():
        table = get_landed_table(sources.spark, landing_dir, feed)
        grouped_records = df.groupBy(*record_schema(feed).names, PARTITION_DAY)
        table.overwrite(grouped_records.agg(F.min("loaded_at").alias("loaded_at")))
        tagged_dfs += [
            _tag_feed_rows(df, feed, stored=False),
            _tag_feed_rows(table.read(), feed, stored=True),
        ]
    return (
        union_all(tagged_dfs)
        .groupBy("source_name", PARTITION_DAY)
        .agg(
            count_if(~col("stored")).alias("rows_read"),
            count_if("stored").alias("rows_stored"),
        )
    )


def _tag_feed_rows(df: DataFrame, feed: str, stored: bool) -> DataFrame:
    return df.select(
        lit(feed).alias("source_name"), PARTITION_DAY, lit(stored).alias("stored")
    )
