"""Shipment dwell time per status."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, row_number

from waybill.functions.times import micros_to_hours, micros_between
from waybill.operators.hot_keys import chunk_window, chunk_hot_keys, order_statistics
from waybill.runtime.scratch import materialize

EVENT_ORDER = ("event_timestamp", "ingest_seq")


def status_transitions(events: DataFrame) -> DataFrame:
    """Return one row per status transition: warehouse, both statuses and dwell time in ``hours``.

    A stay is a run of a shipment's consecutive events with the same status, ordered by event time.
    Hot keys (stuck trackers) are split into chunks. Interior stays are resolved within their chunk;
    only boundary stays, which may extend into an adjacent chunk, are reprocessed per shipment.
    """
    valid_events = events.dropna(subset=["shipment_id", "status", "event_timestamp"])
    status_events = valid_events.select(
        "shipment_id", "warehouse_id", "status", *EVENT_ORDER
    )
    per_chunk_window = chunk_window(["shipment_id"]).orderBy(*EVENT_ORDER)
    stay_starts = (
        chunk_hot_keys(status_events, ["shipment_id"], EVENT_ORDER)
        .withColumn("status_before", lag("status").over(per_chunk_window))
        .filter("NOT status <=> status_before")
        .withColumn("place", row_number().over(per_chunk_window))
    )
    stays = _with_next_stay(stay_starts, per_chunk_window).selectExpr(
        "*", "to_status IS NOT NULL AND (chunk IS NULL OR place > 1) AS settled"
    )

    # Include each chunk's second stay because it marks the end of the first.
    per_shipment_window = Window.partitionBy("shipment_id").orderBy(*EVENT_ORDER)
    boundary_starts = (
        stays.filter("chunk IS NOT NULL AND (place <= 2 OR to_status IS NULL)")
        .withColumn("status_before", lag("status").over(per_shipment_window))
        .filter("place > 1 OR NOT status <=> status_before")
    )
    boundary_stays = _with_next_stay(boundary_starts, per_shipment_window)
    transitions = stays.filter("settled").union(
        boundary_stays.filter("to_status IS NOT NULL AND NOT settled")
    )
    return transitions.select(
        "warehouse_id",
        col("status").alias("from_status"),
        "to_status",
        micros_to_hours(micros_between("event_timestamp", "ended_at")).alias("hours"),
    )


def _with_next_stay(stay_starts: DataFrame, window: WindowSpec) -> DataFrame:
    return stay_starts.withColumns(
        {
            "to_status": lead("status").over(window),
            "ended_at": lead("event_timestamp").over(window),
        }
    )


def transition_times(events: DataFrame) -> DataFrame:
    """Compute transition count, exact median and max dwell time per warehouse and status pair."""
    key = ["warehouse_id", "from_status", "to_status"]
    return order_statistics(
        materialize(status_transitions(events)), key, "hours"
    ).selectExpr(
        *key, "size AS transitions", "median AS median_hours", "maximum AS max_hours"
    )
