"""Commands that run batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import TABLES
from waybill.cli import options
from waybill.functions.times import DAY, WEEK
from waybill.jobs import dashboards, event_log, loads, reports
from waybill.jobs.rebuild import rebuild
from waybill.jobs.refresh import refresh
from waybill.operators.messages import encode_events
from waybill.operators.rows import union_by_name
from waybill.runtime.files import exists
from waybill.schemas import EVENT_LOG, SHIPMENT_EVENTS
from waybill.sources.feeds import Folder
from waybill.sources.folders import open_existing_store
from waybill.sources.store import Store

EVENTS_HELP = "Parquet tables of events, such as a log and its archive"
PANELS_HELP = "a folder or JDBC URL for the panel tables"

TABLES_BY_NAME = {spec.name: spec for spec in (*TABLES, EVENT_LOG)}


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "refresh", run_refresh)
    options.add_table_options(parser, seed=True)
    options.add_as_of_option(parser)
    parser.add_argument(
        "--look-back", type=options.duration, default=DAY, help="default: 24h"
    )

    parser = options.add_command(subparsers, "rebuild", run_rebuild)
    parser.add_argument("--events", required=True, nargs="+", help=EVENTS_HELP)
    options.add_table_options(parser)
    options.add_as_of_option(parser)

    parser = options.add_command(subparsers, "snapshot", run_snapshot)
    options.add_table_options(parser, seed=True)
    options.add_as_of_option(parser)

    parser = options.add_command(subparsers, "export-reports", run_export)
    options.add_table_options(parser)
    parser.add_argument("--out", required=True, help="a folder for the reports")
    options.add_as_of_option(parser)

    parser = options.add_command(
        subparsers, "operations-dashboard", run_operations_dashboard
    )
    options.add_table_options(parser)
    parser.add_argument("--out", required=True, help=PANELS_HELP)
    parser.add_argument(
        "--start", type=options.moment, help="default: a week before the end"
    )
    options.add_as_of_option(parser, "--end")

    parser = options.add_command(
        subparsers, "intelligence-dashboard", run_intelligence_dashboard
    )
    options.add_table_options(parser)
    parser.add_argument("--out", required=True, help=PANELS_HELP)
    options.add_as_of_option(parser)

    parser = options.add_command(subparsers, "publish", run_publish)
    parser.add_argument("--events", required=True, nargs="+", help=EVENTS_HELP)
    options.add_feed_options(parser, "--target")

    parser = options.add_command(subparsers, "load-events", run_load)
    parser.add_argument("--events", required=True, nargs="+", help=EVENTS_HELP)
    parser.add_argument("--out", required=True, help="the folder that holds the log")

    parser = options.add_command(subparsers, "archive", run_archive)
    options.add_table_options(parser)
    parser.add_argument("--archive", required=True, help="the archive's folder")
    options.add_as_of_option(parser)
    parser.add_argument(
        "--retention", type=options.duration, default=WEEK, help="default: 7d"
    )

    parser = options.add_command(subparsers, "paths", run_paths)
    parser.add_argument("table", choices=TABLES_BY_NAME)
    parser.add_argument("--tables", required=True, help="the tables' folder")

    parser = options.add_command(subparsers, "compact", run_compact)
    parser.add_argument("table", choices=TABLES_BY_NAME)
    parser.add_argument("--tables", required=True, help="the tables' folder")

    parser = options.add_command(subparsers, "superseded", run_superseded)
    parser.add_argument("--tables", required=True, help="the tables' folder")


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh warehouse health, regions, violations and alerts once."""
    return refresh(_open_existing_store(spark, args), args.as_of, args.look_back)


def run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute and overwrite all tables from the event history."""
    rebuild(
        _read_events(spark, args),
        options.open_store(spark, args.tables, args),
        args.as_of,
    )


def run_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the executive snapshot to its history."""
    return reports.record_snapshot(_open_existing_store(spark, args), args.as_of)


def run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the six management reports as CSV."""
    return reports.export_reports(
        _open_existing_store(spark, args), args.out, args.as_of
    )


def run_operations_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables behind the operations dashboard."""
    target = options.open_store(spark, args.out, args)
    start = args.start or args.end - WEEK
    return dashboards.refresh_operations(
        _open_existing_store(spark, args), target, start, args.end
    )


def run_intelligence_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables behind the intelligence dashboard."""
    target = options.open_store(spark, args.out, args)
    return dashboards.refresh_intelligence(
        _open_existing_store(spark, args), target, args.as_of
    )


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of events as keyed JSON messages."""
    target = options.open_feed(args.target, properties=args.topic_properties)
    target.publish(encode_events(_read_events(spark, args)))


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Add events to a log with a folder per event date. Repeating a load adds nothing."""
    loads.load_events(_read_events(spark, args), args.out)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Move completed shipments from the event log to an archive. Stop ingestion first."""
    event_log.archive_completed_shipments(
        _open_existing_store(spark, args), args.archive, args.as_of, args.retention
    )


def run_paths(spark: SparkSession, args: Namespace) -> None:
    """List the Parquet directories that currently make up a table."""
    for path in open_existing_store(spark, args.tables).paths(
        TABLES_BY_NAME[args.table]
    ):
        print(path)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into fewer files. Stop the job that writes to it first."""
    open_existing_store(spark, args.tables).compact(TABLES_BY_NAME[args.table])


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List directories no longer referenced by any table, for retention cleanup."""
    for path in open_existing_store(spark, args.tables).superseded():
        print(path)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    return options.open_store(spark, args.tables, args, must_exist=True)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return union_by_name(*(_read_event_table(spark, path) for path in args.events))


def _read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table, raising ``FileNotFoundError`` if the path has no event files.

    Treating a wrong path as an empty history would make a rebuild empty every table.
    """
    source = Folder(path, SHIPMENT_EVENTS)
    has_files = exists(spark, path) and source.read(spark).inputFiles()
    if not has_files or "ingest_seq" not in spark.read.parquet(path).columns:
        raise FileNotFoundError(f"No files of events in {path}")
    return source.read(spark).select(*SHIPMENT_EVENTS.columns)
