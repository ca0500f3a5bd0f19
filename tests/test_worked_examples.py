"""Tests for analyses and audits using small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from dealprism.audits import feeds, orders, traffic
from dealprism.insights import (
    aliases,
    attribution,
    bridge,
    dashboard,
    experiments,
    portfolio,
)
from dealprism.operators.rowsets import create_small_dataframe
from dealprism.plans import queries as plans
from dealprism.plans.columns import ROLLUP_SCHEMA
from dealprism.sources.schemas import (
    ARCHIVED_PAGES,
    ASSIGNMENTS,
    CLICKS,
    DEAL_ATTRIBUTES,
    DEALS,
    ORDER_EVENTS,
    ORDER_MASTER,
    RECENT_PAGES,
    WIDGETS,
)
from tests.compare import assert_rows_equal
from tests.tables import DAY, DAY_BEFORE, NOON, ONE_DAY, make_sources, write_tables

MARCH, APRIL, MAY, JUNE, JULY = (date(2015, month, 1) for month in range(3, 8))
MARCH_31 = date(2015, 3, 31)
MIDNIGHT = datetime(2015, 8, 1)


def make_rollup_row(
    day, deal, gb=None, impressions=1, campaign="A", taxonomy=None, orders=0
):
    return (
        day,
        deal,
        taxonomy,
        None,
        campaign,
        gb,
        None,
        None,
        None,
        impressions,
        orders,
    )


def rollup(spark, *rows):
    return create_small_dataframe(spark, rows, ROLLUP_SCHEMA)


def test_top_deals_break_ties_by_impressions_and_then_by_name(spark):
    tied_rows = [
        make_rollup_row(MARCH, "a", 5),
        make_rollup_row(MARCH, "B", 5),
        make_rollup_row(MARCH, "c", 2),
        make_rollup_row(MARCH_31, "c", 3),
    ]
    other_rows = [
        make_rollup_row(APRIL, "a"),
        make_rollup_row(APRIL, "b", -1),
        make_rollup_row(MARCH, "z", 99, campaign="NO CAMPAIGN"),
    ]
    assert_rows_equal(
        dashboard.campaign_top_deals(rollup(spark, *tied_rows, *other_rows), k=2),
        [
            ("A", MARCH, 1, "c", 2, 0, 5),
            ("A", MARCH, 2, "B", 1, 0, 5),
            ("A", APRIL, 1, "a", 1, 0, 0),
            ("A", APRIL, 2, "b", 1, 0, -1),
        ],
    )


def test_cube_distinguishes_null_taxonomy_from_total(spark):
    rows = [
        make_rollup_row(MARCH, "a", 5, taxonomy="Spa"),
        make_rollup_row(APRIL, "a", 1, 2, "B", "Spa"),
    ]
    cube_df = dashboard.campaign_taxonomy_cube(
        rollup(spark, *rows, make_rollup_row(MARCH, "b"))
    )
    assert_rows_equal(
        cube_df.filter("rolled_up IN (3, 6, 7)").drop("orders", "gr", "nob", "nor"),
        [
            (3, MARCH, None, None, 2, 2, 5),
            (3, APRIL, None, None, 1, 2, 1),
            (6, None, None, "Spa", 1, 3, 6),
            (6, None, None, None, 1, 1, None),
            (7, None, None, None, 2, 4, 6),
        ],
    )


def test_monthly_growth_is_null_without_previous_month_bookings(spark):
    rows = [
        make_rollup_row(MARCH, "a"),
        make_rollup_row(APRIL, "a", 4),
        make_rollup_row(APRIL, "b", None, 3, campaign=None),
    ]
    rows += [make_rollup_row(MAY, "a", 5), make_rollup_row(JULY, "a", 6)]
    assert_rows_equal(
        portfolio.taxonomy_monthly_growth(rollup(spark, *rows)).drop("orders"),
        [
            (None, MARCH, 1, 0, 1.0, None, None),
            (None, APRIL, 4, 4, 0.25, 0, None),
            (None, MAY, 1, 5, 1.0, 4, 0.25),
            (None, JULY, 1, 6, 1.0, None, None),
        ],
    )


def test_deal_age_curve_starts_second_week_seven_days_after_launch(spark):
    impressions_by_age = {0: 1, 6: 10, 7: 100}
    rows = [
        make_rollup_row(MARCH_31 + timedelta(age), "a", impressions=n)
        for age, n in impressions_by_age.items()
    ]
    rows += [make_rollup_row(MARCH, "b"), make_rollup_row(APRIL, "c", orders=1)]
    curve_df = portfolio.deal_age_curve(rollup(spark, *rows))
    assert_rows_equal(
        curve_df,
        [(MARCH, 0, 2, 2, 12, 0), (MARCH, 1, 2, 1, 100, 0), (APRIL, 0, 1, 1, 1, 1)],
    )


def test_offer_results_do_not_double_count_permalink_with_two_keys(spark):
    tables = {DEALS: [(3, "old"), (4, "old"), (4, "new"), (9, "alone")]}
    rows = [
        make_rollup_row(MARCH, "old", 5),
        make_rollup_row(MAY, "old"),
        make_rollup_row(MAY, "new", 2),
        make_rollup_row(MAY, "alone"),
    ]
    assert_rows_equal(
        aliases.offer_results(rollup(spark, *rows), make_sources(spark, tables)),
        [(3, 2, "old", MARCH, MAY, 3, 0, 7), (9, 1, "alone", MAY, MAY, 1, 0, 0)],
    )


def test_bookings_bridge_rounds_half_away_from_zero_and_reconciles(spark):
    cent = Decimal("0.01")
    retained_rows = [
        make_rollup_row(MARCH, "kept", 5 * cent, 2, None),
        make_rollup_row(APRIL, "kept", 1, 1, None),
    ]
    ended_and_new_rows = [
        make_rollup_row(MARCH, "ended", 7, campaign=None),
        make_rollup_row(APRIL, "new", 3, campaign=None),
    ]
    below_half_cent_rows = [
        make_rollup_row(JUNE, "a", cent, 10**9 + 1),
        make_rollup_row(JULY, "a", None, 15 * 10**8 + 1),
    ]
    assert_rows_equal(
        bridge.campaign_bookings_bridge(
            rollup(spark, *retained_rows, *ended_and_new_rows, *below_half_cent_rows),
            MARCH,
        ),
        [
            (None, APRIL, 705 * cent, 3, -7, -3 * cent, 98 * cent, 4),
            (None, MAY, 4, 0, -4, 0, 0, 0),
            ("A", JUNE, 0, cent, 0, 0, 0, cent),
            ("A", JULY, cent, 0, 0, 0, -cent, 0),
        ],
    )


def test_experiment_includes_views_without_orders_and_excludes_invalid_views(spark):
    arms = {
        1: "campaign",
        2: "campaign",
        3: "holdout",
        4: "holdout",
        5: "holdout",
        6: "Holdout",
    }
    assignments = [(view_id, DAY, "A", arm) for view_id, arm in arms.items()]
    assignments += [assignments[0], (2, DAY, None, "holdout"), (5, DAY, "B", "holdout")]
    assignments += [(view_id, DAY, "lopsided", "campaign") for view_id in range(9, 20)]
    tables = {
        ASSIGNMENTS: assignments,
        CLICKS: [(view_id, DAY, None, int(view_id == 9)) for view_id in range(20)],
        ORDER_EVENTS: [
            (1, DAY, 1, 7),
            (1, DAY, 2, 7),
            (1, DAY, 1, 8),
            (3, DAY_BEFORE, 1, 7),
        ],
        ORDER_MASTER: [
            (7, 4, None, 0, 0, 1),
            (7, 4, None, 0, 0, 1),
            (7, 2, None, 0, 0, 1),
        ],
    }
    results_df = experiments.campaign_experiment_results(make_sources(spark, tables))
    assert_rows_equal(
        results_df.filter("metric IN ('orders', 'gb', 'gr')"),
        [
            ("A", "orders", 2, 2, 1.0, 0.0, 1.0, 1.0, False),
            ("A", "gb", 2, 2, 3.0, 0.0, 3.0, 3.0, False),
            ("A", "gr", 2, 2, 0.0, 0.0, 0.0, 0.0, False),
            *(
                ("lopsided", metric, 10, 0, 0.0, *[None] * 3, True)
                for metric in ("orders", "gb", "gr")
            ),
        ],
    )


def test_funnel_counts_visit_without_order_as_opened(spark):
    tables = {
        **ONE_DAY,
        WIDGETS: [*ONE_DAY[WIDGETS], (DAY_BEFORE, 6, "d1", "deal")],
        ORDER_EVENTS: [*ONE_DAY[ORDER_EVENTS], (7, DAY, 3, None)],
    }
    assert_rows_equal(
        attribution.placement_funnel(make_sources(spark, tables)),
        [
            ("browse", "featured", 7, 4, 3, 4 / 7, 0.75),
            ("search", "query-search", 2, 1, 1, 0.5, 1.0),
            ("home", None, 1, 0, 0, 0.0, None),
        ],
    )


def test_refund_is_attributed_to_every_campaign_of_its_order(spark):
    tables = {
        **ONE_DAY,
        ORDER_MASTER: [*ONE_DAY[ORDER_MASTER], *[(100, 0, 0, -3, -1, -1)] * 2],
    }
    assert_rows_equal(
        attribution.campaign_refunds(make_sources(spark, tables)),
        [
            *((campaign, 1, 1, 10, 5, 1.0, 0.5) for campaign in "AB"),
            (None, 2, 0, 25, 20, 0.0, 0.8),
        ],
    )


def test_impression_latency_uses_last_arriving_of_three_feeds(spark):
    early_ts = NOON - timedelta(days=2)
    late_ts = NOON + timedelta(days=5)
    tables = {
        WIDGETS: [(DAY, view_id, "d1", "deal", early_ts) for view_id in (1, 2, 3, 4)],
        CLICKS: [
            (1, DAY, None, 0, late_ts),
            *((view_id, DAY, None, 0, early_ts) for view_id in (1, 2, 3, 4)),
        ],
        RECENT_PAGES: [
            (view_id, DAY, None, None, ts)
            for view_id, ts in enumerate([early_ts, MIDNIGHT, late_ts], 1)
        ],
    }
    assert_rows_equal(
        feeds.impression_arrival_latency(make_sources(spark, tables)),
        [(JULY, 0, 1, 1 / 3), (JULY, 1, 1, 2 / 3), (JULY, 5, 1, 1.0)],
    )


def test_late_arrival_profile_uses_earliest_load_time_for_duplicates(spark):
    arrivals = [
        (1, MIDNIGHT - timedelta.resolution),
        (1, MIDNIGHT),
        (2, MIDNIGHT),
        (3, MIDNIGHT),
    ]
    clicks = [
        *((view_id, DAY, None, 0, ts) for view_id, ts in arrivals),
        (4, None, None, 0),
    ]
    assert_rows_equal(
        feeds.late_arrival_profile(make_sources(spark, {CLICKS: clicks})),
        [(CLICKS, 0, 1, 1, 1 / 3), (CLICKS, 1, 2, 0, 1.0)],
    )


def test_extract_overlap_check_is_null_safe_and_detects_extra_distinct_row(spark):
    shared_rows = [
        (1, DAY, "home", None),
        (2, DAY, "home", None),
        (9, None, "home", None),
    ]
    tables = {
        ARCHIVED_PAGES: [
            *shared_rows,
            shared_rows[0],
            (3, DAY, "home", None),
            (4, DAY_BEFORE, "home", None),
        ],
        RECENT_PAGES: [
            *shared_rows,
            (2, DAY, "home", ""),
            (5, DAY, None, None),
            (6, DAY, None, None),
        ],
    }
    assert_rows_equal(
        feeds.extract_overlap_check(make_sources(spark, tables)), [(DAY, 1, 2, 1, 1)]
    )


def test_dimension_audit_counts_null_taxonomy_as_distinct_value(spark):
    tables = {
        WIDGETS: [
            (None, None, name, "deal") for name in ("a", "a", "A", "b", "c", "d", None)
        ],
        DEALS: [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "c"), (5, "d"), (6, "d")],
        DEAL_ATTRIBUTES: [(1, None), (3, "Spa"), (4, None), (5, "Spa"), (6, "Spa")],
    }
    assert_rows_equal(
        traffic.deal_dimension_audit(make_sources(spark, tables)),
        [
            ("a", 2, 1, 1, "ok"),
            ("A", 1, 0, 0, "unknown"),
            ("b", 1, 1, 0, "no_attributes"),
            ("c", 1, 2, 2, "several_names"),
            ("d", 1, 2, 1, "several_keys"),
        ],
    )


def test_spelling_variants_break_frequency_ties_by_code_point(spark):
    views = [
        (1, "sale"),
        (1, "sale"),
        (2, "sale"),
        (3, "Sale"),
        (4, "Sale"),
        (5, " SALE "),
    ]
    clicks = [
        (view_id, DAY, campaign, 0)
        for view_id, campaign in [*views, (6, "sale\t"), (7, None)]
    ]
    assert_rows_equal(
        traffic.campaign_spelling_variants(make_sources(spark, {CLICKS: clicks})),
        [
            ("sale", "sale", 2, "Sale"),
            ("Sale", "sale", 2, "Sale"),
            (" SALE ", "sale", 1, "Sale"),
        ],
    )


def test_view_with_any_human_click_is_classified_as_human(spark):
    click_flags = [
        (1, "A", 0),
        (1, "A", 1),
        (2, "A", 1),
        (2, "A", None),
        (3, "A", 2),
        (4, None, 0),
    ]
    tables = {
        CLICKS: [
            *(
                (view_id, DAY, campaign, flag)
                for view_id, campaign, flag in click_flags
            ),
            (5, None, "A", 0),
        ],
        RECENT_PAGES: [
            (view_id, DAY, "search", "query-search") for view_id in (1, 1, 2, 4)
        ],
    }
    assert_rows_equal(
        traffic.campaign_traffic_quality(make_sources(spark, tables)),
        [(JULY, "A", 1, 1, 1, 1), (JULY, None, 1, 0, 0, 0)],
    )


def test_reconciliation_reports_first_failed_check_per_order(spark):
    sale = (10, 4, 8, 3, 1)
    events = [
        (1, None, deal_key, order_id) for order_id in (3, 4, 5) for deal_key in (1, 2)
    ]
    sales = [(order_id, *sale) for order_id in (2, 3, 4, 5, 5)]
    tables = {
        ORDER_EVENTS: [(1, DAY, None, 1), *events],
        ORDER_MASTER: [*sales, (3, 1, None, 1, 1, 1), (4, *sale[:4], 2)],
    }
    assert_rows_equal(
        orders.order_master_reconciliation(make_sources(spark, tables)),
        [
            (1, 0, 0, None, None, "no_master"),
            (2, 0, 1, 10, 8, "no_event"),
            (3, 2, 2, 11, 9, "null_amount"),
            (4, 2, 2, 20, 16, "several_bookings"),
            (5, 2, 1, 10, 8, "ok"),
        ],
    )


def test_retaining_duplicates_inflates_amounts_but_not_order_counts(spark, tmp_path):
    orders_with_duplicates = [*ONE_DAY[ORDER_MASTER], *ONE_DAY[ORDER_MASTER][:1] * 2]
    input_dir = write_tables(
        tmp_path, {**ONE_DAY, ORDER_MASTER: orders_with_duplicates}
    )
    report_df = plans.report_repeats_kept(spark, input_dir).filter(
        "content_name = 'd1'"
    )
    assert_rows_equal(
        report_df.select(
            "page_campaign", "in_campaign_orders", "in_campaign_gb", "out_campaign_gb"
        ),
        [
            ("A", 1, 60, 85),
            ("B", 1, 60, 85),
            ("C", 0, None, 145),
            ("NO CAMPAIGN", 1, 20, 125),
            ("NO CAMPAIGN", 1, 5, 140),
        ],
    )
