"""Test that jobs minimize the number of large shuffles and the width of shuffled rows."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import length, lit

from dealprism.insights import dashboard
from dealprism.jobs import queries
from dealprism.jobs.warehouse import Warehouse
from dealprism.plans import report
from dealprism.plans.rollup import rollup_for_storage, taxonomy_rollup
from dealprism.plans.sql import TAXONOMY_ROLLUP
from dealprism.plans.traffic import page_info
from dealprism.rules import REPORT_DAYS
from dealprism.session import session_settings
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import CLICKS
from dealprism.streaming.queries import stream_deal_impressions
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.plan_shapes import get_executed_plan, get_physical_plan, capture_write_plans
from tests.tables import DAY, ONE_DAY, make_df, write_tables


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def raw_dir(tmp_path):
    return write_tables(tmp_path / "raw", ONE_DAY)


@pytest.fixture
def sources(spark, raw_dir):
    return Sources.from_folder(spark, raw_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def find_shuffles_by_columns(plan, *columns):
    partition_specs = re.findall(r"Exchange \w+partitioning(.*)", plan)
    return [
        spec
        for spec in partition_specs
        if all(f"{column}#" in spec for column in columns)
    ]


def hashes_content_name(plan):
    return re.search(r"xxhash64\(content_name#\d+, 42\) END AS content_name#", plan)


@pytest.mark.parametrize("codes_clash", [False, True])
def test_hash_encoded_rollup_is_exact_despite_collisions(
    messy, messy_dir, monkeypatch, codes_clash
):
    if codes_clash:
        monkeypatch.setattr("dealprism.plans.codes._hashed", length)
    assert_matches_sql(
        rollup_for_storage(messy.on_days(REPORT_DAYS)), TAXONOMY_ROLLUP, messy_dir
    )


def test_streamed_impressions_are_aggregated_by_hashed_keys(
    spark, raw_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    counts_df = stream_deal_impressions(spark, raw_dir)
    assert hashes_content_name(plans[-1]) and not find_shuffles_by_columns(
        plans[-1], "content_name", "page_campaign"
    )
    assert_rows_equal(counts_df.filter("content_name = 'd2'"), [(DAY, "d2", None, 1)])


def test_extract_write_reuses_aggregation_shuffle(spark, raw_dir, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert_rows_equal(
        queries.report_extract_export(spark, raw_dir).select("row_count"), [(8,)]
    )
    assert (
        hashes_content_name(plans[0])
        and "pmod(unix_date(" in find_shuffles_by_columns(plans[0])[0]
    )


def test_non_skewed_views_are_not_reshuffled_by_block(sources):
    assert not find_shuffles_by_columns(get_executed_plan(page_info(sources)), "_block")


def test_cube_counts_distinct_deals_without_expanding_them_per_grouping_set(spark):
    june = date(2015, 6, 1)
    rows = [(june, "A", "Spa", "x"), (DAY, "A", None, "x"), (DAY, "B", None, "x")]
    schema = "log_date date, page_campaign string, txnmy_pds_v3_name string, content_name string"
    measures = dict.fromkeys(
        ["deal_impressions", "orders", "gb", "gr", "nob", "nor"], lit(1)
    )
    exposed_df = make_df(spark, schema, *rows, (DAY, "A", None, "y")).withColumns(
        measures
    )
    cube_df = dashboard.campaign_taxonomy_cube(exposed_df)
    assert not find_shuffles_by_columns(
        get_physical_plan(cube_df), "spark_grouping_id", "content_name"
    )
    assert_rows_equal(
        cube_df.groupBy("rolled_up").sum("deals"), enumerate([4, 4, 3, 3, 4, 3, 3, 2])
    )


def test_scorecard_window_reuses_aggregation_shuffle(sources):
    plan = get_physical_plan(
        dashboard.campaign_scorecard(report.exposed_deals(taxonomy_rollup(sources)))
    )
    assert (
        "pmod(unix_date(" in find_shuffles_by_columns(plan[plan.index("Window") :])[0]
    )
