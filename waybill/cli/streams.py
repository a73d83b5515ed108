"""Commands that run streaming jobs."""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.cli import options
from waybill.schemas import SHIPMENT_EVENTS, SHIPMENT_MESSAGES, TableSpec
from waybill.sources.feeds import StreamSource, KafkaTopic
from waybill.streaming import consumers, firsts, ingest, overdue, trackers
from waybill.streaming.runner import BATCH_INTERVAL, Schedule

MESSAGE_JOBS = {
    "ingest": ingest.run_ingest,
    "ingest-and-query": ingest.run_ingest_and_query,
    "shipment-state": consumers.run_shipment_state,
    "intelligence": consumers.run_intelligence,
    "live-intelligence": consumers.run_live_intelligence,
}

EVENT_JOBS = {
    "route-performance": trackers.run_route_performance,
    "vehicle-positions": trackers.run_vehicle_positions,
    "warehouse-load": trackers.run_warehouse_load,
    "transit-times": trackers.run_transit_times,
    "overdue-shipments": overdue.run_overdue_watch,
    "delivery-metrics": firsts.run_delivery_metrics,
    "critical-risk": firsts.run_critical_risk_alerts,
    "clean-events": firsts.run_resend_filter,
}


def add_commands(subparsers) -> None:
    for name, job in MESSAGE_JOBS.items():
        _add_stream_command(subparsers, name, job, SHIPMENT_MESSAGES)
    track_parser = subparsers.add_parser(
        "track", help="Keep one table current from a stream of events."
    )
    track_subparsers = track_parser.add_subparsers(required=True, metavar="TABLE")
    for name, job in EVENT_JOBS.items():
        _add_stream_command(track_subparsers, name, job, SHIPMENT_EVENTS)


def _add_stream_command(subparsers, name: str, job: Callable, spec: TableSpec) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
        store = options.open_store(spark, args.tables, args)
        config = Schedule(args.checkpoints, None if args.once else args.interval)
        source = _open_feed(args, spec)
        run_job = partial(job, **options.get_keyword_args(args, job))
        if isinstance(source, KafkaTopic) and spec is SHIPMENT_EVENTS:
            run_job = partial(ingest.run_on_messages, name.replace("-", "_"), run_job)
        return run_job(source.stream(spark), store, config)

    parser = options.add_command(
        subparsers, name, run, options.get_docstring_summary(job)
    )
    options.add_feed_options(parser, "--source")
    options.add_table_options(parser, seed=True)
    parser.add_argument(
        "--checkpoints", required=True, help="a shared folder for the progress"
    )
    parser.add_argument(
        "--interval",
        type=options.duration,
        default=BATCH_INTERVAL,
        help="between batches (10s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="take what is waiting, then end"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files or topic messages in a batch"
    )
    parser.add_argument(
        "--starting-offsets", default="earliest", help="where a new job starts"
    )
    parser.add_argument(
        "--tolerate-lost-offsets",
        action="store_true",
        help="go on if the topic dropped messages",
    )
    options.add_keyword_options(parser, job)


def _open_feed(args: argparse.Namespace, spec: TableSpec) -> StreamSource:
    return options.open_feed(
        args.source,
        spec,
        args.batch_limit,
        starting_offsets=args.starting_offsets,
        fail_on_data_loss=not args.tolerate_lost_offsets,
        properties=args.topic_properties,
    )
