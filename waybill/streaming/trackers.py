"""Stateful streaming jobs for route windows, vehicle positions, warehouse load and transit times.

Window totals are accumulated in their output tables. All other state uses Spark's streaming
aggregations, which partially aggregate each batch before the shuffle. This prevents a stuck
tracking device from causing task skew.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from waybill.functions.times import HOUR, micros_to_hours, to_micros, micros_between
from waybill.operators.fleet import vehicle_positions
from waybill.operators.quality import ALLOWED_LATENESS, is_timely
from waybill.operators.rows import aggregate_by
from waybill.operators.shipments import filter_with_shipment_id
from waybill.operators.warehouses import rolling_intake, with_stress
from waybill.runtime.concurrency import run_concurrently
from waybill.schemas import (
    BY_WINDOW_DATE,
    ROUTE_PERFORMANCE,
    SHIPMENT_EVENTS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.store import Store
from waybill.streaming.ingest import window_writer
from waybill.streaming.runner import (
    Schedule,
    await_termination,
    is_new,
    start_stream,
    with_batch_time,
)

# Maximum allowed difference between reported and measured transit time.
REPORTING_TOLERANCE = timedelta(hours=2)

IN_TOLERANCE_ROUTE_PERFORMANCE = replace(
    ROUTE_PERFORMANCE, name="timely_route_performance"
)
OUT_OF_TOLERANCE_EVENTS = TableSpec("untimely_events", SHIPMENT_EVENTS.columns)

VEHICLE_POSITIONS = TableSpec(
    "vehicle_positions",
    {
        "vehicle_id": "string",
        "latitude": "double",
        "longitude": "double",
        "event_timestamp": "timestamp",
        "shipment_id": "string",
        "status": "string",
        "region": "string",
        "ingest_seq": "bigint",
    },
    key=("vehicle_id",),
)

WAREHOUSE_LOAD = TableSpec(
    "warehouse_load",
    {
        "warehouse_id": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "total_shipments": "bigint",
        "capacity": "int",
        "volume_ratio": "double",
        "stressed": "boolean",
    },
    key=("warehouse_id", "window_start"),
    dated_by=BY_WINDOW_DATE,
)

TRANSIT_TIMES = TableSpec(
    "transit_times",
    {
        "shipment_id": "string",
        "warehouse_id": "string",
        "started_at": "timestamp",
        "delivered_at": "timestamp",
        "transit_hours": "double",
        "reported_hours": "int",
        "mismatch": "boolean",
    },
    key=("shipment_id",),
)


def run_route_performance(
    events: DataFrame,
    store: Store,
    schedule: Schedule,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Aggregate events within the lateness tolerance into route windows; store the rest separately.

    Every event reaches one of the two tables, regardless of arrival order.
    """
    in_tolerance = is_timely(lateness)
    upsert_windows = window_writer(store, IN_TOLERANCE_ROUTE_PERFORMANCE)

    def write_batch(batch: DataFrame, batch_tag: str) -> None:
        tasks = [partial(upsert_windows, batch.filter(in_tolerance), batch_tag)]
        if not batch.filter(~in_tolerance).isEmpty():
            tasks.append(
                partial(
                    store.append,
                    OUT_OF_TOLERANCE_EVENTS,
                    batch.filter(~in_tolerance),
                    batch_tag,
                )
            )
        run_concurrently(store.spark, tasks)

    await_termination(start_stream("route_performance", events, write_batch, schedule))


def run_vehicle_positions(events: DataFrame, store: Store, schedule: Schedule) -> None:
    """Maintain each vehicle's last known position, regardless of event arrival order."""

    def write_batch(positions: DataFrame, batch_tag: str) -> None:
        store.upsert(VEHICLE_POSITIONS, positions, batch_tag)

    await_termination(
        start_stream(
            "vehicle_positions", vehicle_positions(events), write_batch, schedule
        )
    )


def run_warehouse_load(events: DataFrame, store: Store, schedule: Schedule) -> None:
    """Maintain each warehouse's rolling 24-hour intake, counting a shipment at its first event."""

    def write_batch(intake: DataFrame, batch_tag: str) -> None:
        stored = store.read(WAREHOUSE_LOAD).join(
            intake, list(WAREHOUSE_LOAD.key), "left_semi"
        )
        totals = (
            stored.select(*intake.columns)
            .unionByName(intake)
            .groupBy("warehouse_id", "window_start", "window_end")
            .agg(F.sum("total_shipments").alias("total_shipments"))
        )
        store.upsert(
            WAREHOUSE_LOAD, with_stress(totals, store.read(WAREHOUSE_HEALTH)), batch_tag
        )

    first_event = _first_matching_event("true", "warehouse_id", "received_at").alias(
        "first"
    )
    new_shipments = (
        aggregate_by(
            with_batch_time(filter_with_shipment_id(events)),
            ["shipment_id"],
            first_event,
        )
        .filter(is_new("first"))
        .select("first.warehouse_id", "first.received_at")
    )
    await_termination(
        start_stream(
            "warehouse_load",
            new_shipments,
            write_batch,
            schedule,
            prepare=rolling_intake,
        )
    )


def run_transit_times(
    events: DataFrame,
    store: Store,
    schedule: Schedule,
    tolerance: timedelta = REPORTING_TOLERANCE,
) -> None:
    """Compute each shipment's transit time once both its created and delivered events arrive.

    The two events may arrive in either order, with no limit on the time between them.
    """

    def write_batch(transit_times: DataFrame, batch_tag: str) -> None:
        store.append(TRANSIT_TIMES, transit_times, batch_tag)

    lifecycle_events = with_batch_time(filter_with_shipment_id(events)).filter(
        "event_timestamp IS NOT NULL AND status IN ('created', 'delivered')"
    )
    created = _first_matching_event(
        "status = 'created'", "event_timestamp", "warehouse_id"
    )
    delivered = _first_matching_event(
        "status = 'delivered'", "event_timestamp", "actual_delivery_hours"
    )
    completed = (
        aggregate_by(
            lifecycle_events,
            ["shipment_id"],
            created.alias("start"),
            delivered.alias("finish"),
        )
        .filter("start IS NOT NULL AND finish IS NOT NULL")
        .filter(is_new("start") | is_new("finish"))
        .selectExpr(
            "shipment_id",
            "start.warehouse_id",
            "start.event_timestamp AS started_at",
            "finish.event_timestamp AS delivered_at",
            "finish.actual_delivery_hours AS reported_hours",
        )
    )
    measured_micros = micros_between("started_at", "delivered_at")
    reported_micros = col("reported_hours").cast("bigint") * to_micros(HOUR)
    transit_times = completed.withColumns(
        {
            "transit_hours": micros_to_hours(measured_micros),
            "mismatch": F.abs(measured_micros - reported_micros) > to_micros(tolerance),
        }
    )
    await_termination(
        start_stream("transit_times", transit_times, write_batch, schedule)
    )


def _first_matching_event(condition: str, *columns: str) -> Column:
    """Return an aggregate selecting ``columns`` and ``batch_time`` from the first matching event."""
    event_struct = struct(*columns, "batch_time")
    return min_by(event_struct, expr(f"CASE WHEN {condition} THEN ingest_seq END"))
