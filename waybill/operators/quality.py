"""Data quality metrics for the event feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lag

from waybill.functions.positions import has_valid_coordinates
from waybill.functions.times import to_micros, micros_between, utc_date
from waybill.operators.hot_keys import (
    chunk_window,
    chunk_hot_keys,
    find_hot_keys,
    with_cross_chunk_aggregates,
)
from waybill.operators.shipments import has_required_fields, filter_with_shipment_id
from waybill.schemas import STATUSES

ALLOWED_LATENESS = timedelta(minutes=10)

# Hot key threshold: a shipment with at least 1/N of all events indicates a stuck tracker.
HOT_SHIPMENT_ONE_IN = 500


def is_timely(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check that an event arrived within ``allowed_lateness`` after its event time. Never null."""
    arrival_lag = micros_between("event_timestamp", "received_at")
    return arrival_lag.between(0, to_micros(allowed_lateness)).eqNullSafe(True)


def daily_quality_counts(
    events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count distinct events, replayed duplicates and failures of each check per arrival date."""
    arrival_lag = micros_between("event_timestamp", "received_at")
    failure_conditions = {
        "missing_required": ~has_required_fields(),
        "odd_status": ~col("status").isin(*STATUSES),
        "bad_position": ~has_valid_coordinates().eqNullSafe(True),
        "no_event_time": isnull("event_timestamp"),
        "late_events": arrival_lag > to_micros(allowed_lateness),
        "future_events": arrival_lag < 0,
    }
    flagged = events.withColumns(
        {**failure_conditions, "received_date": utc_date("received_at")}
    ).select(
        "shipment_id",
        "ingest_seq",
        "event_timestamp",
        "received_date",
        *failure_conditions,
    )
    failure_counts = [
        expr(f"count_if(is_original AND {name}) AS {name}")
        for name in (*failure_conditions, "out_of_order")
    ]
    return (
        _with_arrival_order(flagged)
        .groupBy("received_date")
        .agg(
            expr("count_if(is_original) AS event_count"),
            expr("sum(copies) - count_if(is_original) AS replayed_rows"),
            *failure_counts,
        )
    )


def _with_arrival_order(events: DataFrame) -> DataFrame:
    """Add ``copies``, ``is_original`` and ``out_of_order``.

    Replayed duplicates are adjacent in a shipment's arrival order, so a single sort detects both
    duplicates and out-of-order events.
    """
    key = ["shipment_id"]
    chunks = with_cross_chunk_aggregates(
        chunk_hot_keys(events, key, ["ingest_seq"]), key, F.max, "event_timestamp"
    )
    arrival_window = chunk_window(key).orderBy("ingest_seq")
    running_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return chunks.withColumns(
        {
            "seq_before": lag("ingest_seq").over(arrival_window),
            "newest": greatest(
                F.max("event_timestamp").over(running_window), "earlier"
            ),
        }
    ).selectExpr(
        "*",
        "NOT ingest_seq <=> seq_before AS is_original",
        "shipment_id IS NOT NULL AND event_timestamp < newest AS out_of_order",
    )


def find_hot_shipments(
    events: DataFrame, one_in: int = HOT_SHIPMENT_ONE_IN
) -> DataFrame:
    """Return shipments that account for at least ``1 / one_in`` of events with a shipment ID."""
    return find_hot_keys(filter_with_shipment_id(events), ["shipment_id"], one_in).toDF(
        "shipment_id", "event_count", "total_events"
    )
