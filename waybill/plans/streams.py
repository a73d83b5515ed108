"""Queries that run a streaming job over a stored feed and return its output table.

The feed is split into as few micro-batches as its size allows, with a minimum of ``batches``.
Results do not depend on the number of batches.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import DAY
from waybill.jobs.event_log import derive_tables
from waybill.jobs.refresh import refresh
from waybill.operators.routes import SUM_COLUMNS
from waybill.plans.base import FEED_AS_OF, empty_store, named_query, working_store
from waybill.schemas import (
    DELIVERY_METRICS,
    EVENT_FIELDS,
    EVENT_LOG,
    SHIPMENT_EVENTS,
    SHIPMENT_MESSAGES,
    SHIPMENTS,
    TableSpec,
)
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.feeds import Folder
from waybill.sources.folders import FolderStore, open_existing_store, read_table
from waybill.streaming import consumers, firsts, ingest, overdue, trackers
from waybill.streaming.replay import StreamJob, replay_with_injected_failure, replay

# Raw messages


@named_query
def stream_ingest_job(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw messages into an event log, metrics and route windows, and return the log."""
    store = empty_store(spark, out_dir)
    _replay_messages(ingest.run_ingest, data_dir, store, batches)
    event_log_df = store.read(EVENT_LOG)
    return event_log_df.selectExpr(
        "ingest_seq AS message_seq", *EVENT_FIELDS, "is_delayed"
    )


@named_query
def ingest_and_query_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    batches: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest raw messages, then derive each shipment's map marker, window on-time rate and risk."""
    store = empty_store(spark, out_dir)
    _replay_messages(ingest.run_ingest, data_dir, store, batches)
    return derive_tables(store, as_of)


@named_query
def stream_ingest_restart(
    spark: SparkSession, data_dir: str, *, batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Fail the ingest job mid-batch, restart it, and reconcile its three tables by region."""
    store = empty_store(spark, out_dir)
    replay_with_injected_failure(
        _get_table_source(spark, data_dir, SHIPMENT_MESSAGES), store, batches
    )
    return ingest.reconcile(store)


@named_query
def shipment_state_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    batches: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert raw messages into the shipments table, backfill metrics, and return the table."""
    store = working_store(spark, data_dir, out_dir)
    _replay_messages(
        partial(consumers.run_shipment_state, as_of=as_of), data_dir, store, batches
    )
    return store.read(SHIPMENTS).drop("processed_at")


@named_query
def intelligence_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    batches: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Update shipments and risk from raw messages, then refresh once and return the findings."""
    store = working_store(spark, data_dir, out_dir)
    _replay_messages(
        partial(consumers.run_scoring, as_of=as_of), data_dir, store, batches
    )
    return refresh(store, as_of)


@named_query
def intelligence_live_job(
    spark: SparkSession,
    data_dir: str,
    *,
    period: timedelta = DAY,
    batches: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the live consumer on the feed's arrival times and return the findings of every refresh.

    The consumer refreshes at the end of each ``period`` of arrival time and scores later messages
    against the new snapshots.
    """
    store = working_store(spark, data_dir, out_dir)
    source = _get_table_source(spark, data_dir, SHIPMENT_MESSAGES)
    consume = partial(consumers.consume_backlog, period=period)
    replay(consume, source, store, "unix_micros(received_at)", batches)
    consumers.finalize_open_period(store, period)
    return store.read(consumers.REFRESH_FINDINGS)


# Decoded events


@named_query
def stream_route_performance(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Aggregate a stream into route windows, excluding events that arrive over ten minutes late."""
    store = empty_store(spark, out_dir)
    source = _get_table_source(spark, data_dir, SHIPMENT_EVENTS)
    replay(
        trackers.run_route_performance,
        source,
        store,
        "unix_micros(received_at)",
        batches,
    )
    return store.read(trackers.IN_TOLERANCE_ROUTE_PERFORMANCE).drop(*SUM_COLUMNS)


@named_query
def stream_delivery_metrics(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Add metrics on each shipment's first delivered or delayed event, and return the new rows."""
    store = working_store(spark, data_dir, out_dir)
    existing_df = read_table(spark, data_dir, DELIVERY_METRICS)
    _replay_events(firsts.run_delivery_metrics, data_dir, store, batches)
    inserted_df = store.read(DELIVERY_METRICS).join(
        existing_df, "shipment_id", "left_anti"
    )
    return inserted_df.drop("processed_at")


@named_query
def stream_critical_risk_alerts(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Score events as they arrive, and alert once for each shipment that reaches critical risk."""
    store = working_store(spark, data_dir, out_dir)
    _replay_events(firsts.run_critical_risk_alerts, data_dir, store, batches)
    return store.read(firsts.CRITICAL_RISK_ALERTS)


@named_query
def stream_drop_resends(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent and replayed events in a stream, keeping the first occurrence of each."""
    store = empty_store(spark, out_dir)
    _replay_events(firsts.run_resend_filter, data_dir, store, batches)
    log = DatePartitionedLog(
        spark, f"{store.root}/{firsts.CLEAN_EVENTS.name}", firsts.CLEAN_EVENTS
    )
    return log.read().drop("event_date")


@named_query
def stream_vehicle_positions(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Track each vehicle's last known position from a stream."""
    store = empty_store(spark, out_dir)
    _replay_events(trackers.run_vehicle_positions, data_dir, store, batches)
    return store.read(trackers.VEHICLE_POSITIONS)


@named_query
def stream_warehouse_load(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Track each warehouse's intake against its capacity in 24-hour windows that slide hourly."""
    store = working_store(spark, data_dir, out_dir)
    _replay_events(trackers.run_warehouse_load, data_dir, store, batches)
    return store.read(trackers.WAREHOUSE_LOAD)


@named_query
def stream_transit_times(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Match creation and delivery events to measure transit times and check the reported hours."""
    store = empty_store(spark, out_dir)
    _replay_events(trackers.run_transit_times, data_dir, store, batches)
    return store.read(trackers.TRANSIT_TIMES)


@named_query
def stream_overdue_shipments(
    spark: SparkSession, data_dir: str, *, batches: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Flag shipments not delivered by their deadline, even if they have no further events."""
    store = empty_store(spark, out_dir)
    _replay_events(overdue.run_overdue_watch, data_dir, store, batches)
    return overdue.overdue_shipments(store)


def _get_table_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> Folder:
    return Folder(open_existing_store(spark, data_dir).plain_path(spec), spec)


def _replay_messages(
    job: StreamJob, data_dir: str, store: FolderStore, batches: int
) -> None:
    source = _get_table_source(store.spark, data_dir, SHIPMENT_MESSAGES)
    replay(job, source, store, "message_seq", batches)


def _replay_events(
    job: StreamJob, data_dir: str, store: FolderStore, batches: int
) -> None:
    replay(
        job,
        _get_table_source(store.spark, data_dir, SHIPMENT_EVENTS),
        store,
        "ingest_seq",
        batches,
    )
