"""Derive the current state of each shipment from its events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, min_by

from waybill.functions.delays import (
    is_delayed_by_hours,
    is_delayed_by_status_or_hours,
    overrun_hours,
)
from waybill.functions.times import timestamp_literal
from waybill.operators.rows import merge_first_and_last, first_per_key
from waybill.schemas import EVENT_FIELDS, REQUIRED_FIELDS, SEQUENCE_COLUMNS, SHIPMENTS

STATE_COLUMNS = (*EVENT_FIELDS, "is_delayed")


def has_required_fields() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def filter_with_shipment_id(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``shipment_id``."""
    return events.filter("shipment_id IS NOT NULL")


def apply_filters(
    df: DataFrame,
    status: str | None = None,
    region: str | None = None,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Apply an equality filter for each given value, ignoring None and empty strings."""
    for name, value in {
        "status": status,
        "region": region,
        "warehouse_id": warehouse_id,
    }.items():
        if value:
            df = df.filter(col(name) == value)
    return df


def with_delays(events: DataFrame) -> DataFrame:
    """Add ``delay_hours``, ``is_delayed`` and ``on_time``. In-progress shipments are on time."""
    is_delayed = is_delayed_by_status_or_hours()
    return events.withColumns(
        {
            "delay_hours": overrun_hours().cast("double"),
            "is_delayed": is_delayed,
            "on_time": ~is_delayed,
        }
    )


def get_last_arrived_events(
    events: DataFrame, order_by: str = "ingest_seq"
) -> DataFrame:
    """Return the latest event for each shipment by arrival order."""
    return first_per_key(filter_with_shipment_id(events), SHIPMENTS.key, desc(order_by))


def shipment_state(
    events: DataFrame,
    order_by: str = "ingest_seq",
    columns: Sequence[str] = STATE_COLUMNS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Merge events in arrival order into one current-state row per shipment.

    The status, actual hours and delayed flag come from the last event; all other fields come from
    the first. Selecting fewer ``columns`` reduces the data read and shuffled. Columns that are not
    in the shipments table come from the last event. ``also_by`` lists additional grouping
    columns.
    """
    flagged = filter_with_shipment_id(events).withColumn(
        "is_delayed", is_delayed_by_hours()
    )
    first_columns = [
        name for name in (*SHIPMENTS.fixed, "first_seq") if name in columns
    ]
    key = [*SHIPMENTS.key, *also_by]
    return merge_first_and_last(
        flagged.select(order_by, *columns, *also_by), key, order_by, first_columns
    )


def shipment_updates(
    events: DataFrame,
    as_of: datetime | Column,
    order_by: str = "ingest_seq",
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Build the rows to upsert into the shipments table from a batch of events."""
    sequenced = events.withColumns(dict.fromkeys(SEQUENCE_COLUMNS, col(order_by)))
    state = shipment_state(
        sequenced, order_by, (*STATE_COLUMNS, *SEQUENCE_COLUMNS), also_by
    )
    return state.withColumn("processed_at", timestamp_literal(as_of))


def first_copies(events: DataFrame) -> DataFrame:
    """Deduplicate events on all event fields, keeping the first to arrive."""
    deduplicated = events.groupBy(*EVENT_FIELDS).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        min_by("received_at", "ingest_seq").alias("received_at"),
    )
    return deduplicated.select("ingest_seq", *EVENT_FIELDS, "received_at")
