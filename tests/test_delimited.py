"""Tests for CSV import validation and lossless export."""

import csv
from datetime import date

import pytest

from dealprism.jobs import delimited
from dealprism.plans.columns import REPORT_SCHEMA
from dealprism.plans.report import build_report
from dealprism.scratch import materialize
from tests.compare import assert_rows_equal, assert_dataframes_equal, list_data_files
from tests.tables import DAY

# Synthetic test data with deliberately malformed records.
CSV_EXPORT = """\
log_date,page_id,content_name,content_type
2015-07-31,1,"a,""b""
c",deal
2015-07-31,2,"",
2015-07-31,2,"",
31/07/2015,x,d1,deal
2015-02-30,3,d1,deal
2015,4,d1,deal
2015-07-31,5.5,d1,deal
2015-07-31,6,d1
"""


def test_malformed_records_are_quarantined_with_raw_values(spark, tmp_path):
    csv_path = tmp_path / "widgets.csv"
    csv_path.write_text(CSV_EXPORT)
    for _ in range(2):
        widget_log = delimited.import_widget_log(
            spark, str(csv_path), str(tmp_path / "imported")
        )
    assert_rows_equal(
        widget_log.records.read(),
        [(DAY, 1, 'a,"b"\nc', "deal"), *[(DAY, 2, "", None)] * 2],
    )
    assert_rows_equal(
        widget_log.quarantine.read().select(
            "status", "raw_log_date", "raw_page_id", "page_id"
        ),
        [
            ("bad_date", "31/07/2015", "x", None),
            ("bad_date", "2015-02-30", "3", 3),
            ("bad_date", "2015", "4", 4),
            ("bad_page", "2015-07-31", "5.5", None),
            ("bad_layout", "2015-07-31", "6", 6),
        ],
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "widgets.csv").write_text(
        "page_id,log_date,content_name,content_type\n1,2,3,4\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_widget_export(spark, str(tmp_path)).collect()


def test_export_round_trips_and_overwrites_previous_output(spark, messy, tmp_path):
    report_df = materialize(build_report(messy))
    extract_table = delimited.get_report_extract_table(spark, str(tmp_path))
    delimited.export_report(report_df, extract_table.path)
    assert_dataframes_equal(extract_table.read(), report_df)

    last_day_df = report_df.filter(report_df.log_date == DAY)
    totals_df = delimited.export_report(last_day_df, extract_table.path)
    assert_rows_equal(
        totals_df.select("month_start", "row_count"),
        [(date(2015, 7, 1), last_day_df.count())],
    )

    campaign_content_pairs = []
    for path in list_data_files(extract_table):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == REPORT_SCHEMA.names
        campaign_content_pairs += [record[:2] for record in records]
    assert_rows_equal(
        last_day_df.select("page_campaign", "content_name"), campaign_content_pairs
    )
