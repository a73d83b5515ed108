"""Queries for SLA violations and alerts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import register_view
from waybill.functions.delays import GRACE_PERIOD_HOURS
from waybill.functions.times import in_lookback_window
from waybill.operators import alerts, sla
from waybill.operators.regions import RateChange, daily_rates, performance_updates
from waybill.operators.shipments import shipment_state
from waybill.plans.base import STORED_AS_OF, named_query
from waybill.schemas import (
    ALERTS,
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.folders import open_existing_store, read_table, read_tables


@named_query
def detect_sla_violations(
    spark: SparkSession, data_dir: str, *, grace_hours: int = GRACE_PERIOD_HOURS
) -> DataFrame:
    """Detect all SLA violations in the event history using each shipment's merged state."""
    events_df = read_table(spark, data_dir, SHIPMENT_EVENTS)
    return sla.find_violations(
        shipment_state(events_df, columns=sla.VIOLATION_INPUTS), grace_hours
    )


@named_query
def sla_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Compute the 24-hour violation count, rate, average hours and worst warehouse and region."""
    recent_df = read_table(spark, data_dir, SHIPMENTS).filter(
        in_lookback_window("created_at", as_of)
    )
    return sla.violation_kpis(recent_df)


@named_query
def sla_breakdown(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Count violations by warehouse and by region for shipments created in the last 24 hours."""
    recent_df = read_table(spark, data_dir, SHIPMENTS).filter(
        in_lookback_window("created_at", as_of)
    )
    counts_df = sla.violations_by_dimension(sla.find_violations(recent_df))
    return counts_df.select("dimension", "member", "violations")


@named_query
def sla_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Register and return ``v_sla_summary``, covering violations detected in the last 24 hours."""
    return register_view(open_existing_store(spark, data_dir), "v_sla_summary", as_of)


@named_query
def top_sla_warehouses(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    limit: int = 10
) -> DataFrame:
    """Return the warehouses with the most violations detected in the last 24 hours."""
    return sla.worst_warehouses(
        read_table(spark, data_dir, SLA_VIOLATIONS), as_of, limit=limit
    )


@named_query
def sla_grace_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    graces: Sequence[int] = sla.COMPARED_GRACE_HOURS
) -> DataFrame:
    """Compare each warehouse's SLA violations across different grace periods."""
    return sla.grace_sensitivity(read_table(spark, data_dir, SHIPMENTS), graces)


@named_query
def alert_feed(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return all triggered alerts of the four types, including those that are already open."""
    shipments_df, health_df, risk_df, regions_df = read_tables(
        spark, data_dir, SHIPMENTS, WAREHOUSE_HEALTH, SHIPMENT_RISK, REGION_PERFORMANCE
    )
    region_updates_df = performance_updates(shipments_df, regions_df, as_of)
    return alerts.current_alerts(shipments_df, health_df, risk_df, region_updates_df)


@named_query
def region_drop_alerts(
    spark: SparkSession, data_dir: str, *, points: float = alerts.MAX_REGION_DROP_POINTS
) -> DataFrame:
    """Return an alert for each day a region's delivery rate dropped by more than ``points``."""
    rates_df = daily_rates(read_table(spark, data_dir, SHIPMENTS))
    return alerts.rate_drop_alerts(
        rates_df, RateChange.since_counts("previous"), points
    ).select(
        "region",
        "created_date",
        "alert_type",
        "severity",
        "previous_rate",
        "on_time_rate",
        "message",
    )


@named_query
def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open alerts by type and severity and register the ``v_active_alerts`` view."""
    return register_view(
        open_existing_store(spark, data_dir), "v_active_alerts", STORED_AS_OF
    )


@named_query
def open_alerts_brief(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the latest open alerts."""
    return alerts.get_latest_open_alerts(read_table(spark, data_dir, ALERTS), limit)


@named_query
def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution times and the oldest open alert's timestamp by type and severity."""
    return alerts.resolution_times(read_table(spark, data_dir, ALERTS))
