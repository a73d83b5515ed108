"""Queries for the dashboards and management reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import WEEK
from waybill.jobs import dashboards, reports
from waybill.operators import executive, kpis, listings, summaries
from waybill.operators.rows import cross_join_all
from waybill.operators.shipments import apply_filters
from waybill.plans.base import (
    FEED_AS_OF,
    STORED_AS_OF,
    empty_store,
    named_query,
    output_folder,
    working_store,
)
from waybill.schemas import (
    ALERTS,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.exports import export_csv, export_json, read_csv, read_json
from waybill.sources.folders import open_existing_store, read_table, read_tables

# Dashboards


@named_query
def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time shipment and delay counts, on-time rate and average delivery hours."""
    return kpis.shipment_totals(read_table(spark, data_dir, SHIPMENTS))


@named_query
def kpi_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the KPI tiles for both dashboards, each with its colour band."""
    metrics_df = cross_join_all(
        kpis.shipment_totals(read_table(spark, data_dir, SHIPMENTS)),
        kpis.critical_risk_count(read_table(spark, data_dir, SHIPMENT_RISK)),
        kpis.bottleneck_count(read_table(spark, data_dir, WAREHOUSE_HEALTH)),
        kpis.active_alert_count(read_table(spark, data_dir, ALERTS)),
        kpis.recent_violation_count(read_table(spark, data_dir, SLA_VIOLATIONS), as_of),
    )
    return kpis.unpivot_to_panels(metrics_df)


@named_query
def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by status."""
    return kpis.count_by_status(read_table(spark, data_dir, SHIPMENTS))


@named_query
def region_delay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and delayed shipments by region."""
    return kpis.delay_split_by_region(read_table(spark, data_dir, SHIPMENTS))


@named_query
def delivery_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average actual and estimated hours for delivered shipments by region."""
    return kpis.hours_by_region(read_table(spark, data_dir, SHIPMENTS))


@named_query
def hourly_volume(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Count shipments from the last 24 hours by hour of day."""
    return kpis.volume_by_hour_of_day(read_table(spark, data_dir, SHIPMENTS), as_of)


@named_query
def minute_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = STORED_AS_OF - WEEK,
    end: datetime = STORED_AS_OF,
) -> DataFrame:
    """Compute per-minute volume, delay count and average delivery hours over a time range."""
    return kpis.minute_series(read_table(spark, data_dir, SHIPMENTS), start, end)


@named_query
def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipment, risk, violation and alert counts by region, warehouse and day."""
    tables = read_tables(
        spark, data_dir, SHIPMENTS, SHIPMENT_RISK, SLA_VIOLATIONS, ALERTS
    )
    return summaries.drill_down(*tables)


@named_query
def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery hours per warehouse and overall, as averages hide skew."""
    return summaries.delivery_percentiles(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def operations_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = STORED_AS_OF - WEEK,
    end: datetime = STORED_AS_OF,
    routes_as_of: datetime = FEED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the operations dashboard tables; return the tiles and each chart's row count."""
    store = open_existing_store(spark, data_dir)
    target = empty_store(spark, out_dir)
    return dashboards.refresh_operations(store, target, start, end, routes_as_of)


@named_query
def intelligence_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the intelligence dashboard tables.

    Return the tiles, the most delayed warehouses and per-minute counts for the last hour.
    """
    store = open_existing_store(spark, data_dir)
    target = empty_store(spark, out_dir)
    return dashboards.refresh_intelligence(store, target, as_of)


# Executive KPIs


@named_query
def executive_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Compute shipment and delay counts, on-time rate and the 24-hour SLA violation count."""
    return executive.portal_kpis(
        *read_tables(spark, data_dir, SHIPMENTS, SLA_VIOLATIONS), as_of
    )


@named_query
def executive_kpis(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return six KPIs from four tables, both as columns and as a single JSON object."""
    return executive.with_summary_json(
        reports.compute_kpis(open_existing_store(spark, data_dir), as_of)
    )


@named_query
def executive_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the executive snapshot to its history table and return the latest snapshot."""
    return reports.record_snapshot(working_store(spark, data_dir, out_dir), as_of)


@named_query
def executive_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Build the executive report lines: labelled KPIs followed by five open alerts."""
    store = open_existing_store(spark, data_dir)
    return executive.report_lines(
        reports.build_current_snapshot(store, as_of), store.read(ALERTS)
    )


# Listings and exports


@named_query
def recent_shipments(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "delivered",
    region: str | None = "north",
    limit: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the latest shipments for a status and region to JSON and read them back."""
    latest_df = listings.newest(
        apply_filters(read_table(spark, data_dir, SHIPMENTS), status, region), limit
    )
    path = export_json(latest_df, f"{output_folder(spark, out_dir)}/recent_shipments")
    return read_json(spark, path, latest_df.schema)


@named_query
def daily_brief(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the 50 latest shipments from the last 24 hours for the printed daily report."""
    return listings.preview_recent_shipments(
        read_table(spark, data_dir, SHIPMENTS), as_of
    )


@named_query
def daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all shipments with an event in the last 24 hours to CSV and read them back."""
    recent_df = listings.recently_reported(
        read_table(spark, data_dir, SHIPMENTS), as_of
    )
    return _round_trip_csv(recent_df, f"{output_folder(spark, out_dir)}/daily")


@named_query
def delay_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Export delayed shipments from the last 7 days to CSV and read them back."""
    delayed_df = listings.recently_delayed(
        read_table(spark, data_dir, SHIPMENTS), as_of
    )
    return _round_trip_csv(delayed_df, f"{output_folder(spark, out_dir)}/delays")


@named_query
def warehouse_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the stored warehouse snapshot to CSV and read it back."""
    health_df = read_table(spark, data_dir, WAREHOUSE_HEALTH)
    return _round_trip_csv(health_df, f"{output_folder(spark, out_dir)}/warehouse")


@named_query
def report_export_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the six management reports to CSV and return each one's row count and key range."""
    store = open_existing_store(spark, data_dir)
    return reports.export_reports(store, output_folder(spark, out_dir), as_of)


def _round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    return read_csv(df.sparkSession, export_csv(df, path), df.schema)
