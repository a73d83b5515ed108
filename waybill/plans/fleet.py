"""Queries on shipment positions, vehicle utilization and delay clusters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import fleet, incidents, utilization
from waybill.operators.shipments import apply_filters
from waybill.plans.base import FEED_AS_OF, STORED_AS_OF, named_query
from waybill.schemas import SHIPMENT_EVENTS, SHIPMENT_RISK
from waybill.sources.folders import read_table, read_tables


@named_query
def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's latest position and status by event time."""
    return fleet.get_latest_reports(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def fleet_map(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "in_transit",
    region: str | None = None,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Build map markers from each shipment's latest matching event and its stored risk level.

    Filters apply before the latest event is selected, so a shipment that has since been delivered
    still appears at its last in-transit position.
    """
    events, risk = read_tables(spark, data_dir, SHIPMENT_EVENTS, SHIPMENT_RISK)
    return fleet.map_markers(apply_filters(events, status, region, warehouse_id), risk)


@named_query
def fleet_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per map tile at three zoom levels, for fleets too large for point markers."""
    return fleet.map_tiles(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def vehicle_utilization(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = STORED_AS_OF,
    end: datetime = FEED_AS_OF,
) -> DataFrame:
    """Compute daily utilization per vehicle: shipment count, busy hours and peak load."""
    events = read_table(spark, data_dir, SHIPMENT_EVENTS)
    return utilization.daily_utilization(utilization.timed_hauls(events, start, end))


@named_query
def delay_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = incidents.CELLS_PER_DEGREE,
    min_percent: float = incidents.HOT_CELL_PERCENT,
) -> DataFrame:
    """Find clusters of adjacent grid cells with a high share of delayed events."""
    events = read_table(spark, data_dir, SHIPMENT_EVENTS)
    return incidents.hotspots(events, cells_per_degree, min_percent)


@named_query
def linked_delay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group delayed shipments connected by shared vehicles into incidents."""
    return incidents.group_linked_delays(read_table(spark, data_dir, SHIPMENT_EVENTS))
