"""Latest shipment and vehicle positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from waybill.functions.delays import is_delayed_by_hours
from waybill.functions.grades import RISK_LEVELS
from waybill.functions.positions import grid_cell, has_valid_coordinates
from waybill.operators.rows import aggregate_by, first_per_key
from waybill.operators.shipments import filter_with_shipment_id

MARKER_COLUMNS = (
    "shipment_id",
    "latitude",
    "longitude",
    "status",
    "region",
    "warehouse_id",
    "distance_km",
    "is_delayed",
)

TILES_PER_DEGREE = (1, 4, 16)


def get_latest_reports(events: DataFrame) -> DataFrame:
    """Return each shipment's latest event by event time. A null timestamp counts as latest."""
    latest = _latest_per_shipment(
        events.withColumn("is_delayed", is_delayed_by_hours())
    )
    return latest.select(*MARKER_COLUMNS, "event_timestamp")


def logged_markers(event_log: DataFrame) -> DataFrame:
    """Return each shipment's latest event (flags as logged), event count and last arrival time."""
    event_stats = event_log.groupBy("shipment_id").agg(
        expr("count(*) AS event_count"), expr("max(received_at) AS last_received_at")
    )
    latest = _latest_per_shipment(event_log).select(*MARKER_COLUMNS, "event_timestamp")
    return latest.join(event_stats, "shipment_id")


def map_markers(events: DataFrame, risk: DataFrame) -> DataFrame:
    """Join each shipment's latest event to its stored risk level, using Low if unassessed."""
    levels = risk.selectExpr("shipment_id", "risk_level", "true AS assessed")
    level = when(col("assessed"), col("risk_level")).otherwise(RISK_LEVELS.lowest)
    markers = get_latest_reports(events).join(levels, "shipment_id", "left")
    return markers.select(*MARKER_COLUMNS, level.alias("risk_level"))


def map_tiles(
    events: DataFrame, zoom_levels: Sequence[int] = TILES_PER_DEGREE
) -> DataFrame:
    """Count shipments per map tile and zoom level, using each shipment's latest valid position."""
    valid_events = events.filter(has_valid_coordinates()).filter(
        "event_timestamp IS NOT NULL"
    )
    zoom_level = col("tiles_per_degree")
    return (
        get_latest_reports(valid_events)
        .withColumn("tiles_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom_level,
            grid_cell("latitude", zoom_level).alias("tile_y"),
            grid_cell("longitude", zoom_level).alias("tile_x"),
        )
        .agg(
            expr("count(*) AS shipment_count"),
            expr("count_if(status = 'in_transit') AS in_transit"),
            expr("count_if(status = 'delayed') AS delayed"),
            expr("count_if(status = 'delivered') AS delivered"),
        )
    )


def vehicle_positions(events: DataFrame) -> DataFrame:
    """Return each vehicle's last known position from batch or streaming events.

    Events timestamped after their arrival are ignored, as they would block updates until that time.
    """
    valid_events = events.filter(has_valid_coordinates()).filter(
        "vehicle_id IS NOT NULL AND event_timestamp <= received_at"
    )
    position = struct(
        "latitude",
        "longitude",
        "event_timestamp",
        "shipment_id",
        "status",
        "region",
        "ingest_seq",
    )
    latest = max_by(position, struct("event_timestamp", "ingest_seq")).alias("newest")
    return aggregate_by(valid_events, ["vehicle_id"], latest).select(
        "vehicle_id", "newest.*"
    )


def _latest_per_shipment(events: DataFrame) -> DataFrame:
    latest_first = (desc_nulls_first("event_timestamp"), desc("ingest_seq"))
    return first_per_key(
        filter_with_shipment_id(events), ["shipment_id"], *latest_first
    )
