"""Query entry points for trial runs of the batch jobs on a directory of raw tables.

Each starts from an empty temporary warehouse, runs one workflow against it, and returns the
persisted result.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealprism.functions.dates import day_range
from dealprism.jobs import delimited, landing
from dealprism.jobs.warehouse import Warehouse
from dealprism.operators.rowsets import union_all
from dealprism.plans import report
from dealprism.plans.columns import DEAL_CODE
from dealprism.plans.rollup import (
    impression_rollup,
    rollup_for_storage,
    taxonomy_rollup,
    with_taxonomy,
)
from dealprism.rules import (
    FIRST_RECENT_EXTRACT_DAY,
    LAST_REPORT_DAY,
    REPORT_DAYS,
    REPORT_MONTHS,
)
from dealprism.scratch import materialize, new_scratch_path
from dealprism.sources.raw import PageSource, Sources

# The last week of the reporting period and the two weeks that follow it.
REFRESHED_DAYS = day_range(date(2015, 7, 25), date(2015, 8, 14))

# Reporting period cutoff. Rows loaded at or after this time are late-arriving.
PERIOD_CLOSED_AT = datetime(2015, 8, 1)

# Time of the initial warehouse load, one month before the reporting period closes.
FIRST_LOAD_AT = datetime(2015, 7, 1)


def campaign_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the number of campaigns per deal and day."""
    sources = Sources.from_folder(spark, input_dir)
    counts_table = Warehouse.temporary(spark).counts
    rollup = with_taxonomy(impression_rollup(sources), sources)
    counts_table.overwrite(report.campaign_counts(report.labelled_rollup(rollup)))
    return counts_table.read()


def source_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the five dated feeds as day-partitioned tables and return the load manifest."""
    return landing.land_feeds(
        Sources.from_folder(spark, input_dir), new_scratch_path(spark, "landing")
    )


def report_extract_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the report as CSV files partitioned by month and return their control totals."""
    report_df = report.build_report(
        Sources.of_report_period(spark, input_dir), coded=True
    )
    return delimited.export_report(report_df, new_scratch_path(spark, "extract"))
