"""Test that approximate results are within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from dealprism.estimates import distributions, queries, reach
from dealprism.estimates.sampling import ViewSample
from dealprism.insights.sql import ORDER_VALUES
from dealprism.plans.sql import (
    CAMPAIGN_IMPRESSIONS,
    DEAL_TAXONOMY,
    HUMAN_IMPRESSIONS,
    IMPRESSION_DETAILS,
)
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import CLICKS, WIDGETS
from tests.compare import assert_rows_equal, collect_sorted_rows, fetch_duckdb_rows
from tests.tables import DAY, ONE_DAY, make_df, make_sources

DEAL_SLOT_EXPRS = [f"DATE '{DAY}' AS log_date", "'deal' AS content_type"]


@pytest.fixture(params=["messy_dir", "medium_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_campaign_reach(spark, input_dir):
    exact_sql = f"""
    SELECT page_campaign, count(DISTINCT page_id), count(DISTINCT content_name),
           min(log_date), max(log_date)
    FROM ({CAMPAIGN_IMPRESSIONS}) WHERE page_campaign IS NOT NULL GROUP BY ALL
    """
    assert collect_sorted_rows(queries.approx_campaign_reach(spark, input_dir)) == [
        (campaign, approx_count(views), approx_count(deals), *date_bounds)
        for campaign, views, deals, *date_bounds in fetch_duckdb_rows(
            exact_sql, input_dir
        )
    ]


def test_taxonomy_reach(spark, input_dir):
    exact_sql = f"""
    SELECT ['month_name', 'month', 'name', 'all'][grouping(month, name) + 1], month, name,
           count(DISTINCT page_id)
    FROM (
        SELECT date_trunc('month', log_date)::DATE AS month, txnmy_pds_v3_name AS name, page_id
        FROM ({HUMAN_IMPRESSIONS}) JOIN ({DEAL_TAXONOMY}) USING (content_name)
    )
    WHERE name IS NOT NULL GROUP BY CUBE (month, name)
    """
    expected = [
        (*group, approx_count(views))
        for *group, views in fetch_duckdb_rows(exact_sql, input_dir)
    ]
    assert (
        collect_sorted_rows(queries.approx_taxonomy_reach(spark, input_dir)) == expected
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    views_df = spark.range(300_000)
    feeds = {
        WIDGETS: views_df.selectExpr(
            *DEAL_SLOT_EXPRS, "id AS page_id", "'d1' AS content_name"
        ),
        CLICKS: views_df.selectExpr(
            f"DATE '{DAY}' event_date", "id page_view_id", "0 bot_ind"
        ),
    }
    sketches_df = reach.build_daily_sketches(
        make_sources(spark, ONE_DAY).with_tables(feeds)
    )
    estimate, size_bytes = sketches_df.agg(
        reach.estimate_distinct_views(), F.max(length("views"))
    ).first()
    assert estimate == approx_count(300_000)
    assert size_bytes < 17_000


def test_order_value_quantiles(spark, input_dir):
    exact_sql = f"""
    SELECT page_campaign, list(value)
    FROM (SELECT DISTINCT page_campaign, order_id FROM ({IMPRESSION_DETAILS}))
    JOIN ({ORDER_VALUES}) USING (order_id)
    WHERE value IS NOT NULL GROUP BY ALL
    """
    order_values = dict(fetch_duckdb_rows(exact_sql, input_dir))
    actual = collect_sorted_rows(queries.approx_order_value_quantiles(spark, input_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in order_values.items()
    }
    for campaign, orders, *quantiles in actual:
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in order_values[campaign]
            assert (
                sum(value <= quantile for value in order_values[campaign])
                >= (prob - 0.005) * orders
            )
            assert (
                sum(value < quantile for value in order_values[campaign])
                <= (prob + 0.005) * orders
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    amounts = [
        Decimal("9234567890123456.78") + Decimal(cents) / 100 for cents in range(1000)
    ]
    rows = [*((None, amount) for amount in amounts), ("one", amounts[0])]
    order_values_df = make_df(spark, "page_campaign string, gb decimal(38,2)", *rows)
    assert_rows_equal(
        distributions.compute_campaign_quantiles(order_values_df),
        [
            (None, 1000, amounts[499], amounts[899], amounts[989]),
            ("one", 1, *[amounts[0]] * 3),
        ],
    )


def assert_heavy_hitters(actual_df, exact_counts):
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.004 * monthly_totals[key[0]]
    }
    estimates = {
        (month, name): (count, total)
        for month, name, count, total in collect_sorted_rows(actual_df)
    }
    assert heavy_hitters <= set(estimates)
    for key, (count, total) in estimates.items():
        assert total == monthly_totals[key[0]]
        assert exact_counts[key] >= 0.002 * total
        assert abs(count - exact_counts[key]) <= 0.001 * total


def test_heavy_hitter_deals(spark, input_dir):
    exact_sql = """
    SELECT date_trunc('month', log_date)::DATE, content_name, count(*) FROM widget_contents
    WHERE content_type = 'deal' AND log_date IS NOT NULL AND content_name IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        (month, name): count
        for month, name, count in fetch_duckdb_rows(exact_sql, input_dir)
    }
    assert_heavy_hitters(queries.approx_heavy_deals(spark, input_dir), exact_counts)


def test_heavy_hitter_deals_when_cardinality_exceeds_sketch_capacity(spark):
    """100 deals each fill exactly 0.4% of the slots, 100 each fill 0.1%, and the rest appear once."""
    deal_expr = "CASE WHEN id % 250 < 100 THEN id % 250 WHEN id % 250 < 125 THEN id % 1000 ELSE id END"
    slots_df = spark.range(0, 400_000, 1, 70)
    widgets_df = slots_df.selectExpr(
        *DEAL_SLOT_EXPRS, f"string({deal_expr}) AS content_name"
    )
    actual_df = distributions.find_heavy_hitter_deals(
        make_sources(spark, {}).with_tables({WIDGETS: widgets_df})
    )
    exact_counts = collect_sorted_rows(widgets_df.groupBy("content_name").count())
    assert_heavy_hitters(
        actual_df, {(date(2015, 7, 1), name): count for name, count in exact_counts}
    )


def test_sampling_is_deterministic_and_at_page_view_level(spark, input_dir, tmp_path):
    sources = Sources.from_folder(spark, input_dir)
    sample = ViewSample(spark, str(tmp_path))
    sample.draw(sources)
    first_sample = collect_sorted_rows(sample.view_ids.read())
    sample.draw(sources)
    assert_rows_equal(sample.view_ids.read(), first_sample)

    sampled_ids = {view_id for view_id, _ in first_sample}
    sampled = defaultdict(list)
    population = defaultdict(list)
    per_view_sql = f"SELECT page_campaign, page_id, count(*) FROM ({CAMPAIGN_IMPRESSIONS}) GROUP BY ALL"
    for campaign, view_id, impressions in fetch_duckdb_rows(per_view_sql, input_dir):
        population[campaign].append(impressions)
        if view_id in sampled_ids:
            sampled[campaign].append(impressions)
    assert_rows_equal(
        sample.campaign_impressions(sources),
        [
            (name, len(x), 10 * sum(x), 90**0.5 * math.hypot(*x))
            for name, x in sampled.items()
        ],
    )
    for campaign, impressions_per_view in population.items():
        standard_error = 3 * math.hypot(*impressions_per_view)
        if len(impressions_per_view) >= 200:
            assert (
                abs(10 * sum(sampled[campaign]) - sum(impressions_per_view))
                <= 4 * standard_error
            )
