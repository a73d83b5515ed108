"""Clustering of related delays by location or shared vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    explode,
    expr,
    lit,
    struct,
    unix_date,
)

from waybill.functions.delays import is_delayed_by_status_or_hours
from waybill.functions.numbers import percent_exceeds
from waybill.functions.positions import grid_cell, has_valid_coordinates
from waybill.functions.times import utc_date
from waybill.operators.components import connected_components
from waybill.operators.hot_keys import hot_key_hashes, salted_lookup
from waybill.operators.shipments import filter_with_shipment_id
from waybill.runtime.scratch import materialize

CELLS_PER_DEGREE = 8
HOT_CELL_PERCENT = 20


def hot_cells(
    events: DataFrame, cells_per_degree: int, min_percent: float
) -> DataFrame:
    """Return grid cells where more than ``min_percent`` of distinct events have delayed status."""
    cell_events = events.filter(has_valid_coordinates()).select(
        "ingest_seq",
        grid_cell("latitude", cells_per_degree).alias("cell_y"),
        grid_cell("longitude", cells_per_degree).alias("cell_x"),
        expr("status = 'delayed' AS delayed"),
    )
    return (
        cell_events.distinct()
        .groupBy("cell_y", "cell_x")
        .agg(
            expr("count(*) AS event_count"), expr("count_if(delayed) AS delayed_count")
        )
        .filter(percent_exceeds("delayed_count", "event_count", min_percent))
    )


def hotspots(
    events: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_percent: float = HOT_CELL_PERCENT,
) -> DataFrame:
    """Cluster hot cells that share a side or a corner into hotspots.

    A hotspot is identified by its southernmost cell, with ties broken by the westernmost.
    """
    # Number cells in row-major order. Padding columns keep the grid from wrapping around.
    row_length = 360 * cells_per_degree + 3
    numbered = hot_cells(events, cells_per_degree, min_percent).selectExpr(
        "*", f"bigint(cell_y) * {row_length} + cell_x AS node"
    )
    cells = materialize(numbered)
    neighbour_offsets = lit([1, row_length - 1, row_length, row_length + 1])
    edges = (
        cells.select("node", explode(neighbour_offsets).alias("step"))
        .selectExpr("node + step AS node", "node AS neighbour")
        .join(cells, "node", "left_semi")
    )
    members = cells.join(connected_components(edges), "node", "left")

    # Window partitions are bounded by the grid size, regardless of event volume.
    hotspot_window = Window.partitionBy(coalesce("component", "node"))
    anchor_cell = F.min(struct("cell_y", "cell_x")).over(hotspot_window)
    return members.select(
        "cell_y",
        "cell_x",
        "event_count",
        "delayed_count",
        anchor_cell["cell_y"].alias("hotspot_y"),
        anchor_cell["cell_x"].alias("hotspot_x"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("delayed_count").over(hotspot_window).alias("hotspot_delayed"),
    )


def group_linked_delays(events: DataFrame) -> DataFrame:
    """Group delayed shipments that are transitively linked by sharing a vehicle on the same day.

    Edges connect shipments to trips (a vehicle on a day) rather than to each other, so a busy
    vehicle adds one edge per shipment instead of one per pair. A shipment without a trip gets a
    self-loop.
    """
    trip = concat(
        lit("t"), unix_date(utc_date("event_timestamp")), lit(":"), "vehicle_id"
    )
    valid_events = filter_with_shipment_id(events)
    shipment_node = "concat('s', shipment_id) AS node"
    delayed = (
        valid_events.filter(is_delayed_by_status_or_hours())
        .select("shipment_id")
        .distinct()
    )
    edges = (
        valid_events.select("shipment_id", trip.alias("trip"))
        .distinct()
        .selectExpr(shipment_node, "trip")
        .join(delayed.selectExpr(shipment_node), "node", "left_semi")
        .selectExpr("node", "coalesce(trip, node)")
    )
    members = materialize(
        connected_components(edges)
        .filter("startswith(node, 's')")
        .selectExpr("substr(node, 2) AS shipment_id", "component")
    )
    groups = members.groupBy("component").agg(
        expr("min(shipment_id) AS group_id"), expr("count(*) AS group_size")
    )
    hot_hashes = hot_key_hashes(members, ["component"])
    return salted_lookup(members, groups, ["component"], hot_hashes).drop("component")
