"""Test that landed feeds are deduplicated and partitioned by day."""

from datetime import date, timedelta

from dealprism.jobs import landing
from dealprism.plans.report import build_report
from dealprism.sources.schemas import CLICKS
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.tables import DAY, NOON, ONE_DAY, make_sources


def test_landing_deduplicates_and_routes_invalid_dates_to_null_partition(
    spark, tmp_path
):
    invalid_date = date(2016, 1, 1)
    late_loaded_at = NOON + timedelta(days=3)
    clicks = [
        (1, DAY, None, 0, late_loaded_at),
        (1, DAY, None, 0),
        (2, invalid_date, "", 0),
        (3, None, "", 0),
    ]
    sources = make_sources(spark, {CLICKS: clicks})
    for _ in range(2):
        manifest_df = landing.land_feeds(sources, str(tmp_path))
        assert_rows_equal(manifest_df, [(CLICKS, DAY, 2, 1), (CLICKS, None, 2, 2)])

    landed_sources = landing.with_landed_feeds(sources, str(tmp_path))
    assert_rows_equal(
        landed_sources.clicks.select("event_date", "loaded_at", "partition_day"),
        [(DAY, NOON, DAY), (invalid_date, NOON, None), (None, NOON, None)],
    )
    assert_rows_equal(
        landed_sources.on_days([invalid_date]).clicks.select("page_view_id"), [(2,)]
    )


def test_report_from_landed_feeds_matches_report_from_raw_feeds(spark, tmp_path):
    raw_sources = make_sources(spark, ONE_DAY)
    landing.land_feeds(raw_sources, str(tmp_path))
    landed_sources = landing.with_landed_feeds(raw_sources, str(tmp_path))
    assert_dataframes_equal(
        build_report(landed_sources.on_days([DAY])), build_report(raw_sources)
    )
