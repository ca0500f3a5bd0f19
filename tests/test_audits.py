"""Tests for the data quality audits, using inputs small enough to verify by hand."""

from datetime import date

from dealprism.audits import feeds, orders, traffic
from dealprism.functions.dates import day_range
from dealprism.sources.schemas import CLICKS, DEAL_ATTRIBUTES, DEALS, ORDER_EVENTS
from tests.compare import assert_rows_equal
from tests.tables import DAY, ONE_DAY, make_sources


def test_profile_includes_empty_tables_and_does_not_count_tabs_as_blank(spark):
    deals = [(1, "  "), (1, "\t"), (2, "週末の"), (2, None)]
    profile_df = feeds.source_profile(make_sources(spark, {DEALS: deals}))
    assert_rows_equal(
        profile_df.filter(profile_df.source_name.isin(DEALS, DEAL_ATTRIBUTES)),
        [
            (DEALS, "deal_key", 4, 0, 2, None, None),
            (DEALS, "permalink", 4, 1, 3, 1, 3),
            (DEAL_ATTRIBUTES, "deal_key", 0, 0, 0, None, None),
            (DEAL_ATTRIBUTES, "txnmy_pds_v3_name", 0, 0, 0, 0, None),
        ],
    )


def test_flags_daily_volume_below_quarter_of_weekly_average(spark):
    days = day_range(date(2015, 3, 1), date(2015, 3, 4))
    clicks = [
        (1, day, None, 0)
        for day, row_count in zip(days, (28, 1, 1, 0))
        for _ in range(row_count)
    ]
    coverage_df = feeds.daily_feed_coverage(make_sources(spark, {CLICKS: clicks}), days)
    assert_rows_equal(
        coverage_df.filter("feed = 'clicks'").select("feed_date", "status"),
        zip(days, ("ok", "ok", "thin", "missing")),
    )


def test_every_widget_row_is_accounted_for(spark):
    dropped_counts = dict.fromkeys(
        ["not_deal", "no_click", "not_human", "unknown_deal", "no_attributes"], 1
    )
    attrition_df = traffic.impression_attrition(make_sources(spark, ONE_DAY))
    assert_rows_equal(
        attrition_df.drop("log_date"), [*dropped_counts.items(), ("kept", 9)]
    )


def test_unattributed_orders_report_first_matching_reason(spark):
    order_events = [
        (None, DAY, 99, 1),
        (1, DAY, None, 2),
        (1, DAY, 2, 3),
        (3, DAY, 1, 4),
        (1, DAY, 1, 5),
    ]
    gaps_df = orders.order_attribution_gaps(
        make_sources(spark, {**ONE_DAY, ORDER_EVENTS: order_events})
    )
    assert_rows_equal(
        gaps_df.select("order_id", "reason"),
        [
            (1, "no_parent"),
            (2, "unknown_deal"),
            (3, "not_shown"),
            (4, "no_human_click"),
        ],
    )


def test_detects_double_counted_order_for_view_with_two_campaigns(spark):
    double_counted_df = orders.order_double_counting(make_sources(spark, ONE_DAY))
    assert_rows_equal(double_counted_df, [(100, 2, 1, 1, 2, 20, 10, 10)])
