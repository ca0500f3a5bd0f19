"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

import os
import shutil
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pytest

from dealprism.plans.report import build_report
from dealprism.sources.schemas import CLICKS, ORDER_EVENTS, ORDER_MASTER, WIDGETS
from dealprism.streaming import orders
from dealprism.streaming.clicks import CampaignViews, FeedMonitor
from dealprism.streaming.impressions import DealImpressions, ReportUpkeep
from dealprism.streaming.orders import OrderAttribution, OrderTotals
from tests.compare import assert_rows_equal, assert_dataframes_equal, list_data_files
from tests.plan_shapes import capture_write_plans
from tests.tables import DAY, DAY_BEFORE, NOON, ONE_DAY, make_sources, write_rows


class StreamingJobHarness:
    """Writes input files for a job and restarts it on the same output directory for each run."""

    def __init__(self, job_type, sources, base_dir):
        self.job_type, self.sources = job_type, sources
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.job = job_type(sources, str(self.output))
        self.file_numbers = count(1)

    def deliver(self, tables):
        for feed in self.job.feeds:
            file_number = next(self.file_numbers)
            path = self.inbox / feed / f"{file_number}.parquet"
            write_rows(path, feed, tables.get(feed, []))
            os.utime(path, (file_number, file_number))

    def run(self, tables, files_per_batch=None):
        self.deliver(tables)
        self.job = self.job_type(self.sources, str(self.output))
        self.job.catch_up(str(self.inbox), files_per_batch)
        return self.job.result()

    def assert_replay_changes_nothing(self):
        """Assert that replaying the last batch is idempotent.

        Uses a copy of the job's output to simulate a crash after the batch was written but
        before it was committed to the checkpoint.
        """
        last_batch_id = max(
            int(path.name) for path in self.output.glob("_progress/*/commits/[0-9]")
        )

        def ignore_last_commit(directory, _names):
            return (
                [str(last_batch_id), f".{last_batch_id}.crc"]
                if directory.endswith("commits")
                else []
            )

        replay_dir = shutil.copytree(
            self.output, f"{self.output}-stopped", ignore=ignore_last_commit
        )
        restarted_job = self.job_type(self.sources, replay_dir)
        for query in restarted_job.start(str(self.inbox)):
            query.awaitTermination()
            assert query.recentProgress[0].batchId == last_batch_id
        assert_dataframes_equal(restarted_job.result(), self.job.result())
        if hasattr(self.job, "log"):
            assert_dataframes_equal(restarted_job.log.read(), self.job.log.read())


@pytest.fixture
def feeder_of(spark, tmp_path):
    return lambda job_type: StreamingJobHarness(
        job_type, make_sources(spark, ONE_DAY), tmp_path
    )


def test_deduplicates_views_and_quarantines_late_or_future_clicks(feeder_of):
    harness = feeder_of(CampaignViews)
    week_later = DAY + timedelta(days=7)
    before_cutoff = datetime(2015, 8, 7, 23, 59, 59)
    at_cutoff = datetime(2015, 8, 8)
    future_click = (3, date(2037, 1, 1), "A", 0, NOON)
    harness.run(
        {
            CLICKS: [
                (1, DAY, None, 0),
                (2, week_later, "A", 0, before_cutoff),
                future_click,
            ]
        }
    )
    harness.run({CLICKS: [(2, week_later, "A", 0, before_cutoff)]})
    late_clicks = [(5, DAY, "A", 0, at_cutoff)] * 2
    on_time_clicks = [
        (view_id, DAY, None, flag, before_cutoff)
        for view_id, flag in ((1, 0), (4, 0), (6, 1))
    ]
    views_df = harness.run({CLICKS: on_time_clicks + late_clicks})

    assert_rows_equal(views_df, [(DAY, 1, None), (week_later, 2, "A"), (DAY, 4, None)])
    assert_rows_equal(harness.job.untimely_clicks(), [future_click, *late_clicks])
    harness.assert_replay_changes_nothing()


def test_windows_aggregate_across_batches_and_dst_transition(feeder_of):
    harness = feeder_of(FeedMonitor)
    midnight = datetime(2015, 3, 8)
    harness.deliver(
        {CLICKS: [(1, date(2015, 3, 6), "", 1, midnight + timedelta(hours=2.5))]}
    )
    boundary_click = (2, None, None, 2, midnight + timedelta(hours=3))
    assert_rows_equal(
        harness.run({CLICKS: [boundary_click]}, files_per_batch=1),
        [
            (midnight - timedelta(hours=3), 1, 1, 0, 1, 1),
            (midnight, 2, 1, 1, 1, 1),
            (midnight + timedelta(hours=3), 1, 0, 1, 0, 0),
        ],
    )
    harness.assert_replay_changes_nothing()


@pytest.mark.parametrize(
    "order, files_per_batch",
    [((0, 1, 2), None), ((0, 1, 2), 1), ((2, 1, 0), 1), ((2, 0, 1), 2)],
)
@pytest.mark.parametrize("job_type", [CampaignViews, FeedMonitor])
def test_out_of_order_files_do_not_drop_clicks(
    feeder_of, job_type, order, files_per_batch
):
    timestamps = [datetime(1969, 7, 1, 12), NOON, datetime(2037, 1, 1, 12)]
    *earlier_inputs, last_input = (
        {CLICKS: [(i, timestamps[i].date(), None, 0, timestamps[i])] * 2} for i in order
    )
    harness = feeder_of(job_type)
    for tables in earlier_inputs:
        harness.deliver(tables)
    expected = {
        CampaignViews: [(ts.date(), i, None) for i, ts in enumerate(timestamps)],
        FeedMonitor: [
            (ts - timedelta(hours=h), 2, 0, 0, 0, 0)
            for ts in timestamps
            for h in (0, 3)
        ],
    }
    assert_rows_equal(harness.run(last_input, files_per_batch), expected[job_type])


@pytest.mark.parametrize(
    "job_type, name", [(DealImpressions, "counts"), (ReportUpkeep, "report")]
)
def test_single_row_rewrites_one_bucket_and_outlier_dates_share_partition(
    feeder_of, job_type, name
):
    harness = feeder_of(partial(job_type, buckets=16))
    outlier_date_rows = [
        (date(year, 1, 1), 1, "d1", "deal") for year in (1970, 1999, 2037)
    ]
    harness.run({WIDGETS: [*ONE_DAY[WIDGETS], *outlier_date_rows]})
    files_before = list_data_files(getattr(harness.job, name))
    harness.run({WIDGETS: [(DAY, 2, "d3", "deal")]})
    assert (
        len(files_before)
        > len(files_before - list_data_files(getattr(harness.job, name)))
        == 1
    )
    assert {day for day, _ in harness.job.log.partitions()} <= {DAY, None}


def test_late_impressions_are_counted_exactly_once(feeder_of):
    harness = feeder_of(DealImpressions)
    next_year = NOON + timedelta(days=365)
    harness.run({WIDGETS: [(DAY, 1, "d1", "deal"), (DAY_BEFORE, 6, "d1", "deal")]})
    previous_day_files = list_data_files(harness.job.counts, DAY_BEFORE)
    counts_df = harness.run(
        {WIDGETS: [(DAY, view_id, "d1", "deal", next_year) for view_id in (1, 3, 4)]}
    )

    assert_rows_equal(
        counts_df,
        [(DAY, "d1", "A", 2), (DAY, "d1", "B", 1), (DAY_BEFORE, "d1", "A", 1)],
    )
    assert list_data_files(harness.job.counts, DAY_BEFORE) == previous_day_files
    harness.assert_replay_changes_nothing()


def test_incremental_report_matches_full_recompute_after_each_batch(spark, feeder_of):
    orders_before_impressions = {
        ORDER_EVENTS: ONE_DAY[ORDER_EVENTS][:2],
        WIDGETS: [(DAY, 2, "d1", "deal"), (DAY_BEFORE, 6, "d1", "deal")],
    }
    same_day_events = [event for event in ONE_DAY[ORDER_EVENTS] if DAY in event]
    later_batches = [{WIDGETS: ONE_DAY[WIDGETS]}, {ORDER_EVENTS: same_day_events}]
    harness, received, previous_day_files = feeder_of(ReportUpkeep), {}, set()
    for batch in (orders_before_impressions, *later_batches):
        received = {
            feed: received.get(feed, []) + batch.get(feed, [])
            for feed in harness.job.feeds
        }
        assert_dataframes_equal(
            harness.run(batch),
            build_report(make_sources(spark, {**ONE_DAY, **received})),
        )
        previous_day_files |= list_data_files(harness.job.report, DAY_BEFORE)

    assert len(previous_day_files) == 1
    harness.assert_replay_changes_nothing()


def test_orders_match_impressions_up_to_48_hours_before_or_after(feeder_of):
    harness = feeder_of(OrderAttribution)
    at_cutoff = NOON + timedelta(hours=48)
    after_cutoff = NOON + timedelta(hours=48, microseconds=1)
    first_run_df = harness.run(
        {
            ORDER_EVENTS: [(1, DAY, 1, 100), (2, DAY, 1, 200)],
            WIDGETS: [(DAY, 3, "d1", "deal")],
        }
    )
    assert_rows_equal(first_run_df, [(DAY, 1, 1, 100, None), (DAY, 2, 1, 200, None)])

    duplicate_event = (1, DAY, 1, 100, NOON + timedelta(days=20))
    second_run_df = harness.run(
        {
            ORDER_EVENTS: [
                (3, DAY, 1, 300, at_cutoff),
                duplicate_event,
                (None, DAY, 1, 400),
            ],
            WIDGETS: [
                (DAY, 1, "d1", "deal", at_cutoff),
                (DAY, 2, "d1", "deal", after_cutoff),
            ],
        }
    )
    assert_rows_equal(
        second_run_df,
        [(DAY, 1, 1, 100, "d1"), (DAY, 2, 1, 200, None), (DAY, 3, 1, 300, "d1")],
    )
    harness.assert_replay_changes_nothing()


def test_order_totals_ignore_duplicates_and_file_order(feeder_of):
    harness = feeder_of(OrderTotals)
    sale = (1, 10, 4, 8, None, 1)
    refund = (1, 0, 0, -8, None, -1)
    june, july, august = (datetime(2015, month, 5) for month in (6, 7, 8))
    other_order_id = 100_000
    harness.run(
        {
            ORDER_MASTER: [
                (*sale, august),
                (other_order_id, None, None, None, None, None, july),
            ]
        }
    )
    other_partition_files = list_data_files(harness.job.totals, 1)
    totals_df = harness.run({ORDER_MASTER: [(*sale, june), (*refund, july)]})

    changed_on = july.date()
    assert_rows_equal(
        totals_df,
        [
            (1, 2, 10, 4, 0, None, 0, changed_on),
            (other_order_id, 1, *[None] * 5, changed_on),
        ],
    )
    assert (
        other_partition_files
        and list_data_files(harness.job.totals, 1) == other_partition_files
    )
    harness.assert_replay_changes_nothing()


@pytest.mark.parametrize(
    "job_type",
    [
        CampaignViews,
        FeedMonitor,
        DealImpressions,
        ReportUpkeep,
        OrderAttribution,
        OrderTotals,
    ],
)
def test_empty_batch_produces_empty_table(feeder_of, job_type):
    assert_rows_equal(feeder_of(job_type).run({}), [])


@pytest.mark.parametrize("job_type", [DealImpressions, ReportUpkeep])
def test_new_slots_are_deduplicated_and_logged_in_one_shuffle(
    feeder_of, monkeypatch, job_type
):
    harness = feeder_of(job_type)
    plans = capture_write_plans(monkeypatch)
    slot = (DAY, 1, "d1", "deal")
    harness.run({WIDGETS: [slot, slot]})
    _batch_plan, log_plan, *_ = plans
    assert log_plan.count("Exchange") == 1
    assert_rows_equal(harness.job.log.read(), [slot])


def test_attribution_prefilters_slots_to_views_with_orders(feeder_of, monkeypatch):
    original_matches = orders._matches
    view_ids = set()

    def spy_on_matches(sources):
        view_ids.update(row.page_id for row in sources.widgets.collect())
        return original_matches(sources)

    monkeypatch.setattr(orders, "_matches", spy_on_matches)
    tables = {WIDGETS: ONE_DAY[WIDGETS], ORDER_EVENTS: [(2, DAY, 1, 200)]}
    assert_rows_equal(feeder_of(OrderAttribution).run(tables), [(DAY, 2, 1, 200, "d1")])
    assert view_ids == {2}
