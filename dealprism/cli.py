"""Build and maintain the deal exposure report, or run one of the queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealprism.audits import queries as audits
from dealprism.estimates import queries as estimates
from dealprism.functions.dates import day_range
from dealprism.insights import dashboard
from dealprism.insights import queries as insights
from dealprism.jobs import delimited, landing, loads, reporting, restatement, routine
from dealprism.jobs import queries as jobs
from dealprism.jobs.warehouse import Warehouse
from dealprism.models import queries as models
from dealprism.plans import queries as plans
from dealprism.plans.report import exposed_deals
from dealprism.plans.rollup import taxonomy_rollup
from dealprism.rules import FIRST_REPORT_DAY, LAST_REPORT_DAY
from dealprism.session import build_session, local_session
from dealprism.sources.raw import PageSource, Sources
from dealprism.streaming import queries as streaming
from dealprism.streaming.clicks import CampaignViews, FeedMonitor
from dealprism.streaming.impressions import DEAL_BUCKETS, DealImpressions, ReportUpkeep
from dealprism.streaming.orders import OrderAttribution, OrderTotals
from dealprism.streaming.replay import replay

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (jobs, plans, audits, insights, estimates, models, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

DASHBOARDS = {
    "scorecard": dashboard.campaign_scorecard,
    "daily-trend": dashboard.campaign_daily_trend,
    "taxonomy-cube": dashboard.campaign_taxonomy_cube,
    "top-deals": dashboard.campaign_top_deals,
}

STREAMING_JOBS = {
    "campaign-views": CampaignViews,
    "feed-monitor": FeedMonitor,
    "deal-impressions": DealImpressions,
    "report-upkeep": ReportUpkeep,
    "order-attribution": OrderAttribution,
    "order-totals": OrderTotals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dealprism").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        local_session() if args.local else build_session()
    )
    args.run(spark, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the rollup, exposed deals and report tables for a date range."""
    reporting.build_report(
        _load_sources(spark, args),
        Warehouse(spark, args.warehouse),
        _get_date_range(args),
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute only the report table for a date range."""
    reporting.refresh_report(
        _load_sources(spark, args),
        Warehouse(spark, args.warehouse),
        _get_date_range(args),
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a date range into the detail and rollup tables, overwriting days that have changed."""
    sources = _load_sources(spark, args).with_pages_from(PageSource(args.pages))
    routine.load(sources, args.warehouse, args.cut_off, _get_date_range(args))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the rollup in chunks of days, skipping those completed by an earlier run."""
    rollup = Warehouse(spark, args.warehouse).rollup
    loaded_days = loads.backfill_rollup(
        _load_sources(spark, args),
        rollup,
        _get_date_range(args),
        args.days_per_chunk,
        args.max_chunks,
    )
    print(f"loaded {len(loaded_days)} days")


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving rows into the stored rollup."""
    rollup = Warehouse(spark, args.warehouse).rollup
    changes = restatement.restate_rollup(
        _load_sources(spark, args), rollup, _get_date_range(args), args.since
    )
    print(f"changed {changes.count()} rows")


def _finish(spark: SparkSession, args: Namespace) -> None:
    """Build the exposed deals table and the repaired report from the stored rollup."""
    routine.finish(spark, args.warehouse)


def _add_months(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the given calendar months of the report from the stored exposed deals."""
    warehouse = Warehouse(spark, args.warehouse)
    reporting.load_report_months(warehouse, args.months)
    reporting.repair_report(warehouse)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge newly arrived rows into the rollup, exposed deals and report tables."""
    routine.merge(
        _load_sources(spark, args), args.warehouse, args.cut_off, _get_date_range(args)
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the stored tables in the catalog for SQL users."""
    Warehouse(spark, args.warehouse).register(args.database)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored report as monthly CSV files."""
    totals = delimited.export_report(
        Warehouse(spark, args.warehouse).report.read(), args.output
    )
    totals.orderBy("month_start", ascending=False).show()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write the five dated feeds partitioned by day, so downstream jobs can prune partitions."""
    manifest = landing.land_feeds(_load_sources(spark, args), args.output)
    manifest.groupBy("source_name").sum("rows_read", "rows_stored").show(truncate=False)


def _import_widgets(spark: SparkSession, args: Namespace) -> None:
    """Import the widget log from CSV files, quarantining invalid records."""
    widget_log = delimited.import_widget_log(spark, args.files, args.output)
    widget_log.read().groupBy("status").count().show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on all available input, or indefinitely with a trigger interval."""
    job_class = STREAMING_JOBS[args.job]
    options = {
        DealImpressions: {"buckets": args.buckets},
        ReportUpkeep: {"buckets": args.buckets, "days": _get_date_range(args)},
    }
    job = job_class(
        _load_sources(spark, args), args.output, **options.get(job_class, {})
    )
    if args.replay:
        replay(job, args.inbox)
    if args.interval:
        job.start(args.inbox, args.interval, args.files_per_batch)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.inbox, args.files_per_batch)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query and write the result as Parquet or show its first rows."""
    _write_or_show(QUERIES[args.name](spark, args.input), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard table for a date range from the warehouse or the raw tables."""
    if args.warehouse:
        exposed = Warehouse(spark, args.warehouse).exposed.read(_get_date_range(args))
    else:
        exposed = exposed_deals(
            taxonomy_rollup(_load_sources(spark, args).on_days(_get_date_range(args)))
        )
    _write_or_show(DASHBOARDS[args.name](exposed), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    sources = Sources.from_folder(spark, args.input)
    return landing.with_landed_feeds(sources, args.landed) if args.landed else sources


def _get_date_range(args: Namespace) -> Sequence[date]:
    return day_range(args.first_day, args.last_day)


def _build_parser() -> ArgumentParser:
    sources, warehouse, output, days, cut_off = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    cut_off.add_argument(
        "--cut-off", type=datetime.fromisoformat, help="in UTC; later rows wait"
    )
    sources.add_argument("--input", required=True, help="folder of the raw tables")
    sources.add_argument(
        "--landed", help="folder of landed feeds to read in place of the raw ones"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    output.add_argument("--output", required=True, help="folder to write to")
    for bound, default in (("first", FIRST_REPORT_DAY), ("last", LAST_REPORT_DAY)):
        help_text = f"{bound} day to report on (default: {default})"
        days.add_argument(
            f"--{bound}-day", type=date.fromisoformat, default=default, help=help_text
        )

    parser = ArgumentParser(prog="dealprism", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use a session tuned for one machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("report", _report, sources, warehouse, days)
    add_command("refresh", _refresh, sources, warehouse, days)

    load_parser = add_command("load", _load, sources, warehouse, days, cut_off)
    load_parser.add_argument(
        "--pages", choices=[source.value for source in PageSource], default="by-day"
    )

    backfill_parser = add_command("backfill", _backfill, sources, warehouse, days)
    backfill_parser.add_argument(
        "--days-per-chunk", type=int, default=loads.DAYS_PER_CHUNK
    )
    backfill_parser.add_argument(
        "--max-chunks", type=int, help="stop after this many chunks"
    )

    restate_parser = add_command("restate", _restate, sources, warehouse, days)
    restate_parser.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="in UTC"
    )

    add_command("finish", _finish, warehouse)
    add_command("add-months", _add_months, warehouse).add_argument(
        "months", type=int, nargs="+"
    )
    add_command("merge", _merge, sources, warehouse, days, cut_off)

    add_command("register", _register, warehouse).add_argument(
        "--database", default="default"
    )
    add_command("export", _export, warehouse, output)
    add_command("land", _land, sources, output)
    add_command("import-widgets", _import_widgets, output).add_argument(
        "--files", required=True
    )

    stream_parser = add_command("stream", _stream, sources, output, days)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with one folder of files per feed"
    )
    stream_parser.add_argument(
        "--replay", action="store_true", help="first deliver the raw tables' rows"
    )
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '10 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--buckets", type=int, default=DEAL_BUCKETS, help="deal folders per day"
    )

    dashboard_parser = add_command("dashboard", _dashboard, days)
    dashboard_parser.add_argument("name", choices=DASHBOARDS)
    source_group = dashboard_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--warehouse", help="folder of the stored tables")
    source_group.add_argument("--input", help="folder of the raw tables")
    dashboard_parser.add_argument(
        "--landed", help="folder of landed feeds to read in place of the raw ones"
    )
    dashboard_parser.add_argument("--output", help="new folder to write the rows to")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("--input", required=True, help="folder of the raw tables")
    query_parser.add_argument("--output", help="new folder to write the rows to")
    return parser
