"""Test query plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, spark_partition_id
from dealprism.insights import queries as insights
from dealprism.plans import queries as plans
from dealprism.plans.orders import bookings_for_visits
from dealprism.plans.report import build_report
from dealprism.plans.rollup import deal_rollup
from dealprism.plans.traffic import page_info
from dealprism.session import session_settings
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import (
    CLICKS,
    ORDER_EVENTS,
    RECENT_PAGES,
    SOURCE_SCHEMAS,
    WIDGETS,
)
from tests.compare import assert_rows_equal
from tests.plan_shapes import (
    LARGE_INPUT_CONFIG,
    get_executed_plan,
    get_physical_plan,
    get_plan_with_exchange_reuse,
)
from tests.tables import DAY, DAY_BEFORE, ONE_DAY, make_sources


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, {**LARGE_INPUT_CONFIG, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def report(spark, input_dir):
    return build_report(Sources.of_report_period(spark, input_dir))


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_dated_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_plan_with_exchange_reuse(report(spark, small_dir))
    dated_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "_date" in line
    ]
    assert (
        len(dated_scans) - len(find_file_scans(plan, ORDER_EVENTS)) == 4
        and len(dated_scans) == 7
    )
    for scan in dated_scans:
        pushed_filters = scan.partition("PushedFilters")[2]
        assert "2014-09-01" in pushed_filters and "2015-07-31" in pushed_filters
        assert "loaded_at" not in scan
    assert "EqualTo(content_type,deal)" in find_file_scans(plan, WIDGETS)[0]


def test_bookings_aggregate_only_orders_from_selected_days(spark):
    bookings_df = bookings_for_visits(
        make_sources(spark, ONE_DAY).on_days([DAY_BEFORE])
    )
    assert_rows_equal(bookings_df.select("order_id"), [(100,)])


def test_top_deals_are_limited_before_the_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        insights.campaign_top_deals(spark, small_dir)
    )


def test_rollup_uses_skew_join_for_skewed_page_view(spark):
    widgets = [(DAY, 1 if n % 3 == 0 else n, f"d{n}", "deal") for n in range(30_000)]
    sources = make_sources(spark, {**ONE_DAY, WIDGETS: widgets})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert "skew=true" in get_executed_plan(deal_rollup(sources))


def test_header_campaign_fan_out_is_distributed_across_partitions(spark):
    tables = {
        RECENT_PAGES: [(1, DAY, "browse", str(n)) for n in range(3000)],
        CLICKS: [(1, DAY, str(n), 0) for n in range(3000)],
    }
    page_info_df = page_info(make_sources(spark, tables)).withColumn(
        "task", spark_partition_id()
    )
    pair_id = col("browse_header").cast("long") * 3000 + col("page_campaign").cast(
        "long"
    )
    _, counts, sums = zip(
        *page_info_df.groupBy("task").agg(count("*"), F.sum(pair_id)).collect()
    )
    assert (sum(counts), sum(sums)) == (9_000_000, sum(range(9_000_000)))
    assert max(counts) < 9_000_000 / 6


def test_build_report_is_lazy(spark, messy_dir):
    sources = Sources.of_report_period(spark, messy_dir)
    fail_on_read = raise_error("a row was read").isNull()
    failing_tables = {
        name: sources.table(name).filter(fail_on_read) for name in SOURCE_SCHEMAS
    }
    assert build_report(sources.with_tables(failing_tables)).columns


def test_report_avoids_shuffling_impressions_by_deal_and_reshuffling_rollup(
    spark, small_dir
):
    plan = get_plan_with_exchange_reuse(report(spark, small_dir))
    exchange_above_scan = plan[
        : plan.index(find_file_scans(plan, WIDGETS)[0])
    ].rpartition("Exchange")[2]
    assert re.match(
        r" hashpartitioning\(page_id#\w+, log_date#\w+, 32\)", exchange_above_scan
    )
    assert not re.search(
        r"hashpartitioning\(content_name#\w+, log_date#\w+, 32\)", plan
    )
