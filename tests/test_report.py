"""Test the report's business rules on datasets small enough to verify by hand."""

from datetime import date
from itertools import product

import pytest

from dealprism.operators.rowsets import create_small_dataframe
from dealprism.plans import report
from dealprism.plans.columns import ROLLUP_SCHEMA
from dealprism.plans.rollup import (
    deal_rollup,
    rollup_with_duplicates,
)
from dealprism.scratch import materialize
from dealprism.sources.schemas import (
    CLICKS,
    DEALS,
    ORDER_EVENTS,
    ORDER_MASTER,
    RECENT_PAGES,
    WIDGETS,
)
from tests.compare import assert_rows_equal
from tests.tables import DAY, DAY_BEFORE, ONE_DAY, make_sources

AUGUST_DAY = date(2014, 8, 20)

ONE_SALE = {
    CLICKS: [(1, DAY, "A", 0)],
    RECENT_PAGES: [(1, DAY, "browse", "featured")],
    WIDGETS: [(DAY, 1, "d1", "deal")],
    DEALS: [(1, "d1")],
    ORDER_EVENTS: [(1, DAY, 1, 100)],
    ORDER_MASTER: [(100, 10, 4, 8, 3, 1)],
}

SAME_SALE_FROM_ANOTHER_VIEW = {
    CLICKS: [(2, DAY, "A", 0)],
    RECENT_PAGES: [(2, DAY, "browse", "featured")],
    WIDGETS: [(DAY, 2, "d1", "deal")],
    ORDER_EVENTS: [(2, DAY, 1, 100)],
}

# Each case pairs rows appended to ONE_SALE with the expected (bookings, impressions, orders).
ADDITIONS = {
    "every row again": (ONE_SALE, (10, 1, 1)),
    "a second page type": ({RECENT_PAGES: [(1, DAY, "home", "featured")]}, (20, 1, 1)),
    "a booking of other units": ({ORDER_MASTER: [(100, 10, 4, 8, 3, 2)]}, (20, 1, 1)),
    "a second order": ({ORDER_EVENTS: [(1, DAY, 1, 101)]}, (10, 1, 2)),
    "a second key": (
        {DEALS: [(2, "d1")], ORDER_EVENTS: [(1, DAY, 2, 100)]},
        (10, 1, 1),
    ),
    "a second view": (SAME_SALE_FROM_ANOTHER_VIEW, (20, 2, 1)),
}


def make_rollup_df(spark, *rows):
    """Build a single-deal rollup with null amounts from (day, header, campaign, impressions)."""
    full_rows = (
        (day, "d1", "Food", header, campaign, None, None, None, None, impressions, 0)
        for day, header, campaign, impressions in rows
    )
    return create_small_dataframe(spark, full_rows, ROLLUP_SCHEMA)


def test_single_day_report_end_to_end(spark):
    def make_food_row(campaign, header, *measures):
        return (campaign, "d1", "Food", DAY, header, 1, 4, 5, *measures)

    expected = [
        make_food_row(
            "A", "featured", 1, 3, 4, 10, 35, 45, 4, 12, 16, 8, 28, 36, 3, 10, 13
        ),
        make_food_row(
            "B", "featured", 1, 3, 4, 10, 35, 45, 4, 12, 16, 8, 28, 36, 3, 10, 13
        ),
        make_food_row(
            "C",
            "featured",
            0,
            4,
            4,
            None,
            45,
            45,
            None,
            16,
            16,
            None,
            36,
            36,
            None,
            13,
            13,
        ),
        make_food_row(
            "NO CAMPAIGN",
            "featured",
            1,
            3,
            4,
            20,
            25,
            45,
            8,
            8,
            16,
            16,
            20,
            36,
            6,
            7,
            13,
        ),
        make_food_row(
            "NO CAMPAIGN",
            "query-search",
            1,
            3,
            4,
            5,
            40,
            45,
            None,
            16,
            16,
            4,
            32,
            36,
            1,
            12,
            13,
        ),
        *(
            (name, "d3", "Spa", DAY, "featured", 1, 2, 3, 0, 0, 0, *[None] * 12)
            for name in "ABC"
        ),
    ]
    assert_rows_equal(report.build_report(make_sources(spark, ONE_DAY)), expected)


@pytest.mark.parametrize("more_rows, expected", ADDITIONS.values(), ids=ADDITIONS)
def test_join_fan_out_effect_on_bookings_and_counts(spark, more_rows, expected):
    tables = {name: rows + more_rows.get(name, []) for name, rows in ONE_SALE.items()}
    rollup_df = deal_rollup(make_sources(spark, tables))
    assert_rows_equal(rollup_df.select("gb", "deal_impressions", "orders"), [expected])


def test_rollup_with_duplicates_computes_fan_out_without_materializing_rows(spark):
    tables = {name: rows * 1000 for name, rows in ONE_SALE.items()}
    rollup_df = rollup_with_duplicates(make_sources(spark, tables))
    assert_rows_equal(
        rollup_df.select("gb", "deal_impressions", "orders", "detail_rows"),
        [(10**13, 1, 1, 10**12)],
    )


def test_anomaly_filter_drops_only_exact_search_header_with_campaign(spark):
    valid_rows = [
        (None, "A"),
        ("query-search", None),
        ("Query-Search", "A"),
        ("query-search ", "A"),
    ]
    anomalies = [("query-search", ""), ("query-search", "A")]
    rollup_df = make_rollup_df(
        spark, *((AUGUST_DAY, *row, 1) for row in valid_rows + anomalies)
    )
    assert_rows_equal(
        report.labelled_rollup(rollup_df).select("browse_header", "page_campaign"),
        valid_rows,
    )


def test_august_null_campaigns_are_not_labelled_or_counted(spark):
    february_day = date(2037, 2, 1)
    rollup_df = make_rollup_df(
        spark, (AUGUST_DAY, "h", None, 1), (february_day, "h", None, 1)
    )
    counts_df = report.campaign_counts(report.labelled_rollup(rollup_df))
    assert_rows_equal(
        counts_df.select("log_date", "campaign_count"),
        [(AUGUST_DAY, 0), (february_day, 1)],
    )


def test_null_and_literal_no_campaign_rows_deduplicate_only_if_identical(spark):
    rollup_df = make_rollup_df(
        spark,
        *product([DAY, DAY_BEFORE], ["same"], [None, "NO CAMPAIGN"], [1]),
        (DAY, "differs", None, 1),
        (DAY, "differs", "NO CAMPAIGN", 2),
        (DAY, "real", "", 1),
    )
    assert_rows_equal(
        report.exposed_deals(rollup_df).select(
            "log_date", "browse_header", "page_campaign_count"
        ),
        [(DAY, header, 2) for header in ("same", "differs", "differs", "real")],
    )
