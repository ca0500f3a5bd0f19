"""CSV import and export jobs for exchanging data with external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from dealprism.functions.dates import month_start
from dealprism.functions.measures import first_matching_label, sum_money
from dealprism.plans.columns import REPORT_SCHEMA
from dealprism.scratch import staged
from dealprism.sources.formats import CSV
from dealprism.sources.layouts import PartitionLayout, by_month, by_plausible_day
from dealprism.sources.schemas import BIGINT, DATE, STRING, make_schema
from dealprism.sources.table import Table

_WIDGET_FIELDS = dict(
    log_date=DATE, page_id=BIGINT, content_name=STRING, content_type=STRING
)
_RAW_FIELDS = {f"raw_{name}": STRING for name in _WIDGET_FIELDS}
_MONTHLY_LAYOUT = PartitionLayout(by_month("log_date"))


class WidgetLog:
    """Imported widget log tables: typed `records` partitioned by day and `quarantine` by month."""

    def __init__(self, spark: SparkSession, base_dir: str):
        daily_layout = PartitionLayout(by_plausible_day("log_date"))
        record_schema = make_schema(**_WIDGET_FIELDS)
        self.records = Table(
            spark,
            f"{base_dir}/widget_log",
            record_schema,
            daily_layout,
            sort_by=["content_name"],
        )
        quarantine_schema = make_schema(
            **_WIDGET_FIELDS, status=STRING, **_RAW_FIELDS, raw_record=STRING
        )
        self.quarantine = Table(
            spark, f"{base_dir}/quarantine", quarantine_schema, _MONTHLY_LAYOUT
        )

    def read(self) -> DataFrame:
        """Return every imported record with its `status`."""
        valid_df = self.records.read().withColumn("status", lit("ok"))
        return valid_df.unionByName(self.quarantine.read().select(*valid_df.columns))


def read_widget_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse CSV exports into typed columns, a validation `status`, and the raw field values.

    Records with the wrong number of fields get status 'bad_layout' and keep their full text in
    `raw_record`. Otherwise the status is 'bad_date' or 'bad_page' for the first unparseable field
    (which is set to null), or 'ok' if both parse. A file with a mismatched header is rejected.
    """
    string_schema = make_schema(
        **dict.fromkeys(_WIDGET_FIELDS, STRING), raw_record=STRING
    )
    options = {
        **CSV.read_options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "raw_record",
    }
    # Require yyyy-MM-dd, because a cast alone would also accept yyyy or yyyy-MM.
    full_date = when(col("log_date").rlike(r"^\d{4}-\d\d-\d\d$"), col("log_date"))
    records = spark.read.load(export_dir, CSV.name, string_schema, **options).select(
        full_date.try_cast(DATE).alias("log_date"),
        col("page_id").try_cast(BIGINT).alias("page_id"),
        "content_name",
        "content_type",
        *(col(name).alias(f"raw_{name}") for name in _WIDGET_FIELDS),
        "raw_record",
    )
    error_conditions = {
        "bad_layout": col("raw_record").isNotNull(),
        "bad_date": col("log_date").isNull(),
        "bad_page": col("page_id").isNull(),
    }
    return records.withColumn(
        "status", first_matching_label(error_conditions, otherwise="ok")
    )


def import_widget_log(
    spark: SparkSession, export_dir: str, output_dir: str
) -> WidgetLog:
    """Load a full widget log export, keeping duplicates and quarantining invalid records."""
    widget_log = WidgetLog(spark, output_dir)
    is_valid = col("status") == "ok"
    raw_columns = {name: when(~is_valid, col(name)) for name in _RAW_FIELDS}
    with staged(
        spark, read_widget_export(spark, export_dir).withColumns(raw_columns)
    ) as records:
        widget_log.records.overwrite(records.filter(is_valid).select(*_WIDGET_FIELDS))
        widget_log.quarantine.overwrite(records.filter(~is_valid))
    return widget_log


def get_report_extract_table(spark: SparkSession, extract_dir: str) -> Table:
    """Return the report extract table, stored as CSV and partitioned by calendar month."""
    return Table(
        spark,
        extract_dir,
        REPORT_SCHEMA,
        _MONTHLY_LAYOUT,
        CSV,
        sort_by=["content_name"],
    )


def export_report(report: DataFrame, extract_dir: str) -> DataFrame:
    """Overwrite the report extract and return control totals computed from the written files."""
    extract = get_report_extract_table(report.sparkSession, extract_dir)
    # Skip the shuffle: with few monthly partitions, each task can write its own file per month.
    extract.overwrite(report, arranged=True)
    return (
        extract.read()
        .groupBy(month_start("log_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("page_campaign").alias("campaigns"),
            count_distinct("content_name").alias("deals"),
            count_if(col("browse_header").isNull()).alias("null_headers"),
            F.sum("in_campaign_deal_impressions").alias("impressions"),
            sum_money("in_campaign_gb").alias("gb"),
        )
    )
