"""Test edge cases of the insight queries on datasets small enough to verify by hand."""

from datetime import date, timedelta

from dealprism.insights import (
    aliases,
    attribution,
    campaigns,
    dashboard,
    exposure,
    portfolio,
)
from dealprism.sources.schemas import CLICKS, DEALS, ORDER_EVENTS, RECENT_PAGES, WIDGETS
from tests.compare import assert_rows_equal
from tests.tables import DAY, ONE_DAY, make_df, make_sources


def march_date(day):
    return date(2015, 3, 1) + timedelta(day - 1)


def make_rollup_df(spark, *rows):
    schema = "log_date date, content_name string, page_campaign string, deal_impressions bigint"
    return make_df(spark, f"{schema}, orders bigint, gb decimal(38,2)", *rows)


def make_impressions_df(spark, counts_by_deal):
    """Build an impressions DataFrame from each deal's daily counts, starting on March 1."""
    rows = (
        (march_date(day), view_id, deal)
        for deal, counts in counts_by_deal.items()
        for day, count in enumerate(counts, start=1)
        for view_id in range(count)
    )
    return make_df(spark, "log_date date, page_id bigint, content_name string", *rows)


def test_scorecard_baseline_excludes_all_rows_of_same_campaign(spark):
    exposed_df = make_rollup_df(
        spark,
        (DAY, "d", "A", 6, 2, 20),
        (DAY, "d", "A", 4, 0, None),
        (DAY, "d", "B", 20, 1, 5),
    )
    assert_rows_equal(
        dashboard.campaign_scorecard(exposed_df),
        [("A", 1, 1, 10, 20, 2, 1, 20, 5, 4.0), ("B", 1, 1, 20, 10, 1, 2, 5, 20, 0.25)],
    )


def test_daily_trend_fills_date_gaps_and_uses_seven_day_rolling_window(spark):
    exposed_df = make_rollup_df(
        spark,
        (march_date(1), "d", "A", 4, 1, 10),
        (march_date(9), "d", "A", 2, 0, None),
    )
    assert_rows_equal(
        dashboard.campaign_daily_trend(exposed_df),
        [
            ("A", march_date(1), 4, 1, 10, 4, 1, 0.25, 10),
            *(("A", march_date(day), 0, 0, 0, 4, 1, 0.25, 10) for day in range(2, 8)),
            ("A", march_date(8), 0, 0, 0, 0, 0, None, 10),
            ("A", march_date(9), 2, 0, 0, 2, 0, 0.0, 10),
        ],
    )


def test_deal_runs_split_on_date_gap_but_not_month_boundary(spark):
    featured_rows = (
        (march_date(day), "d", "A", 1, 0, None) for day in (31, 31, 32, 34)
    )
    unfeatured_row = (march_date(33), "d", None, 1, 0, None)
    runs_df = campaigns.campaign_deal_runs(
        make_rollup_df(spark, *featured_rows, unfeatured_row)
    )
    assert_rows_equal(
        runs_df.select(
            "first_day", "last_day", "run_days", "run_number", "impressions"
        ),
        [
            (march_date(31), march_date(32), 2, 1, 3),
            (march_date(34), march_date(34), 1, 2, 1),
        ],
    )


def test_before_and_after_windows_split_at_campaign_entry_date(spark):
    impressions_by_day = {2: 1, 3: 10, 9: 100, 16: 1000, 17: 10_000}
    unfeatured_rows = (
        (march_date(day), "d", None, count, 0, None)
        for day, count in impressions_by_day.items()
    )
    featured_rows = [
        (march_date(10), "d", "A", 5, 1, 0),
        (march_date(17), "d", "A", 7, 1, 0),
    ]
    assert_rows_equal(
        campaigns.campaign_entry_before_after(
            make_rollup_df(spark, *unfeatured_rows, *featured_rows)
        ),
        [("A", "d", march_date(10), 110, 0, 1005, 1, 5, 1)],
    )


def test_stratified_lift_controls_for_deal_selection_bias(spark):
    """Deal 1 converts at 50% and deal 2 at 25%, with or without the campaign."""
    arms = [("A", 1, 8), ("A", 2, 4), (None, 1, 4), (None, 2, 16)]
    views = [(campaign, key) for campaign, key, count in arms for _ in range(count)]
    tables = {
        DEALS: ONE_DAY[DEALS],
        CLICKS: [(n, DAY, campaign, 0) for n, (campaign, _) in enumerate(views)],
        RECENT_PAGES: [(n, DAY, "home", None) for n in range(len(views))],
        WIDGETS: [(DAY, n, f"d{key}", "deal") for n, (_, key) in enumerate(views)],
        ORDER_EVENTS: [
            (n, DAY, key, n) for n, (_, key) in enumerate(views) if n % (2 * key) == 0
        ],
    }
    lift_df = campaigns.campaign_stratified_lift(make_sources(spark, tables))
    assert_rows_equal(lift_df, [("A", 2, 12, 5, 20, 6, 1.0)])


def test_bins_begin_at_powers_of_two(spark):
    bins_df = exposure.deal_impression_bins(
        make_impressions_df(spark, {"a": [1, 7, 8], "b": [4]})
    )
    assert_rows_equal(
        bins_df.drop("month_start"),
        [(1, 1, 1, 1, 1, 0.05), (4, 7, 2, 2, 11, 0.55), (8, 15, 1, 1, 8, 0.4)],
    )


def test_spike_requires_min_history_min_volume_and_over_three_times_median(spark):
    counts_by_deal = {
        "spike": [99, *[0] * 6, 3, 3, 3, 3, 4, 4, 4, 4, 11],
        "exactly three times": [*[4] * 7, 12],
        "too new": [*[1] * 6, 50],
        "too small": [*[1] * 7, 9],
    }
    spikes_df = exposure.deal_impression_spikes(
        make_impressions_df(spark, counts_by_deal)
    )
    assert_rows_equal(spikes_df, [("spike", march_date(16), 11, 8, 3.5)])


def test_bookings_share_is_null_when_total_is_zero(spark):
    rollup_df = make_rollup_df(
        spark, (DAY, "b", None, 3, 0, None), (DAY, "a", None, 1, 0, 0)
    )
    assert_rows_equal(
        portfolio.deal_bookings_concentration(rollup_df),
        [("a", 1, 0, 1, 0, None, 0.25), ("b", 2, 0, 3, 0, None, 1.0)],
    )


def test_null_permalinks_do_not_link_deal_keys(spark):
    deals = [(3, "a"), (2, "a"), (2, "b"), (9, "b"), (9, None), (1, None), (4, "B")]
    assert_rows_equal(
        aliases.deal_alias_groups(make_sources(spark, {DEALS: deals})),
        [(1, 1, 1, 0), (2, 2, 3, 2), (3, 2, 3, 2), (4, 4, 1, 1), (9, 2, 3, 2)],
    )


def test_fractional_credit_sums_to_actual_order_totals(spark):
    assert_rows_equal(
        attribution.fractional_order_credit(make_sources(spark, ONE_DAY)),
        [(DAY, "A", 1, 0.5, 5.0), (DAY, "B", 1, 0.5, 5.0), (DAY, None, 3, 3.0, 25.0)],
    )


def test_lookback_window_spans_seven_days_and_uses_min_lag_per_order(spark):
    order_lags = [(100, -1), (200, 0), (200, 3), (300, 7), (400, 8)]
    order_events = [
        (7, DAY + timedelta(lag), 1, order_id) for order_id, lag in order_lags
    ]
    sources = make_sources(spark, {**ONE_DAY, ORDER_EVENTS: order_events})
    assert_rows_equal(
        attribution.lookback_order_attribution(sources),
        [("C", 0, 1, 1), ("C", 7, 1, 2)],
    )
