"""Ingest raw messages into the event log, delivery metrics and route window tables."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waybill.functions.delays import is_delayed_by_status_or_hours
from waybill.jobs.event_log import derive_tables
from waybill.operators.messages import (
    validate_payloads,
    drop_accepted_payloads,
    split_decodable,
)
from waybill.operators.metrics import first_outcome_metrics
from waybill.operators.routes import merge_windows, route_windows
from waybill.operators.rows import union_by_name, unseen
from waybill.runtime.concurrency import run_concurrently
from waybill.schemas import (
    DELIVERY_METRICS,
    EVENT_LOG,
    QUARANTINE,
    ROUTE_PERFORMANCE,
    TableSpec,
)
from waybill.sources.store import Store
from waybill.streaming.runner import (
    BatchWriter,
    Schedule,
    await_termination,
    start_stream,
)


def run_ingest(messages: DataFrame, store: Store, schedule: Schedule) -> None:
    """Validate a message stream, quarantine invalid messages and update the three ingest tables."""

    def log_events(events: DataFrame, batch_tag: str) -> None:
        sequenced = events.withColumnRenamed("message_seq", "ingest_seq")
        store.log_events(
            sequenced.withColumn("is_delayed", is_delayed_by_status_or_hours()),
            batch_tag,
        )

    def append_metrics(events: DataFrame, batch_tag: str) -> None:
        metrics = first_outcome_metrics(events, col("received_at"), "message_seq")
        new_metrics = unseen(
            metrics, store.read(DELIVERY_METRICS), DELIVERY_METRICS.key
        )
        store.append(DELIVERY_METRICS, new_metrics, batch_tag)

    validated = drop_accepted_payloads(validate_payloads(messages))
    write_batch = with_quarantine(
        store, log_events, append_metrics, window_writer(store, ROUTE_PERFORMANCE)
    )
    await_termination(start_stream("ingest", validated, write_batch, schedule))


def run_ingest_and_query(
    messages: DataFrame, store: Store, schedule: Schedule, as_of: datetime | None = None
) -> DataFrame:
    """Ingest available messages, then derive the map, windows, state and risk from the log."""
    run_ingest(messages, store, Schedule(schedule.checkpoints, interval=None))
    return derive_tables(store, as_of or datetime.now(UTC))


def run_on_messages(
    name: str, job: Callable, messages: DataFrame, store: Store, schedule: Schedule
) -> None:
    """Run an event job on raw messages, routing undecodable ones to ``<name>_quarantine``."""
    events, undecodable = split_decodable(messages)
    spec = TableSpec(f"{name}_quarantine", QUARANTINE.columns)
    quarantine_query = start_stream(
        spec.name, undecodable, partial(store.append, spec), schedule
    )
    try:
        job(events, store, schedule)
        if schedule.interval is None or not quarantine_query.isActive:
            await_termination(quarantine_query)
    finally:
        quarantine_query.stop()


def window_writer(store: Store, spec: TableSpec) -> BatchWriter:
    """Return a batch writer that merges events into a table of route windows.

    State is stored in the table and there is no watermark, so late events are always counted.
    """

    def upsert_windows(events: DataFrame, batch_tag: str) -> None:
        windows = route_windows(events)
        scoped_store = store.for_keys_of(spec, windows)
        scoped_store.upsert(
            spec,
            merge_windows(scoped_store.read_matching(spec, windows), windows),
            batch_tag,
        )

    return upsert_windows


def with_quarantine(store: Store, *writers: BatchWriter) -> BatchWriter:
    """Return a writer that quarantines rejected messages and passes the rest to ``writers``."""

    def write_quarantine(rejected: DataFrame, batch_tag: str) -> None:
        store.append(QUARANTINE, rejected, batch_tag)

    def write_batch(validated: DataFrame, batch_tag: str) -> None:
        has_accepted, has_rejected = validated.selectExpr(
            "any(accepted)", "any(NOT accepted)"
        ).first()
        tasks = (
            [partial(write_quarantine, validated.filter("NOT accepted"), batch_tag)]
            if has_rejected
            else []
        )
        if has_accepted:
            tasks += [
                partial(writer, validated.filter("accepted"), batch_tag)
                for writer in writers
            ]
        run_concurrently(store.spark, tasks)

    return write_batch


def reconcile(store: Store) -> DataFrame:
    """Return row and event counts per region for the three ingest tables."""
    counts = union_by_name(
        store.read(EVENT_LOG).selectExpr(
            "region", "1 AS log_rows", "int(is_delayed) AS log_delayed"
        ),
        store.read(DELIVERY_METRICS).selectExpr("region", "1 AS metric_rows"),
        store.read(ROUTE_PERFORMANCE).selectExpr(
            "region", "1 AS window_rows", "total_shipments AS window_events"
        ),
    )
    sum_exprs = [
        expr(f"zeroifnull(sum({name})) AS {name}") for name in counts.columns[1:]
    ]
    return counts.groupBy("region").agg(*sum_exprs)
