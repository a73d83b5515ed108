"""Queries on warehouses, regions and routes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import register_view
from waybill.functions.times import DAY
from waybill.operators import history, regions, routes, stays, warehouses
from waybill.plans.base import FEED_AS_OF, STORED_AS_OF, named_query, output_folder
from waybill.runtime.scratch import materialize
from waybill.schemas import (
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENTS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.exports import export_csv
from waybill.sources.folders import open_existing_store, read_table, read_tables


@named_query
def warehouse_bottlenecks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    look_back: timedelta = DAY,
    limits: warehouses.BottleneckLimits = warehouses.DEFAULT_LIMITS,
    out_dir: str | None = None,
) -> DataFrame:
    """Report bottlenecks and their reasons using per-warehouse capacities, and export to CSV."""
    shipments, capacities = read_tables(spark, data_dir, SHIPMENTS, WAREHOUSE_HEALTH)
    health = warehouses.health_updates(shipments, as_of, look_back, limits, capacities)
    report = materialize(health.drop("last_checked"))
    export_csv(report, f"{output_folder(spark, out_dir)}/warehouse_bottlenecks")
    return report


@named_query
def warehouse_ranking(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Rank warehouses by 24-hour delay rate and register the ``v_warehouse_ranking`` view."""
    return register_view(
        open_existing_store(spark, data_dir), "v_warehouse_ranking", as_of
    )


@named_query
def warehouse_snapshot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by stored delay rate and register ``v_warehouse_snapshot_ranking``."""
    store = open_existing_store(spark, data_dir)
    return register_view(store, "v_warehouse_snapshot_ranking", STORED_AS_OF)


@named_query
def top_delayed_warehouses(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the warehouses with the highest stored delay rates."""
    return warehouses.most_delayed(read_table(spark, data_dir, WAREHOUSE_HEALTH), limit)


@named_query
def warehouse_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by all-time volume, with delay count, mean distance and on-time rate."""
    return warehouses.scorecards(read_table(spark, data_dir, SHIPMENTS))


@named_query
def warehouse_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time warehouse health as of the end of each day."""
    return history.daily_warehouse_health(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def bottleneck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a warehouse's delay rate was critical."""
    return warehouses.critical_episodes(read_table(spark, data_dir, SHIPMENTS))


@named_query
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment dwell time in each status before the next transition, per warehouse."""
    return stays.transition_times(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def regional_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Rank regions by 24-hour on-time rate, worst first, with trends against the stored snapshot."""
    tables = read_tables(spark, data_dir, SHIPMENTS, REGION_PERFORMANCE)
    return regions.rank_by_on_time_rate(regions.performance_updates(*tables, as_of))


@named_query
def best_worst_regions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = STORED_AS_OF
) -> DataFrame:
    """Return the regions with the highest and lowest delivery rates over the last 24 hours."""
    shipments = read_table(spark, data_dir, SHIPMENTS)
    return regions.best_and_worst_regions(
        regions.recent_region_metrics(shipments, as_of)
    )


@named_query
def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each region's day-over-day delivery rate as improving, declining or stable."""
    return regions.daily_trends(read_table(spark, data_dir, SHIPMENTS))


@named_query
def daily_status_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = STORED_AS_OF.date(),
    last_date: date = FEED_AS_OF.date() - DAY,
) -> DataFrame:
    """Count shipments per status and region at the end of each day."""
    events = read_table(spark, data_dir, SHIPMENT_EVENTS)
    return history.status_backlog(events, first_date, last_date)


@named_query
def route_performance(
    spark: SparkSession, data_dir: str, *, window: timedelta = routes.ROUTE_WINDOW
) -> DataFrame:
    """Aggregate volume, delays, means and on-time rate per region and window over all events."""
    events = read_table(spark, data_dir, SHIPMENT_EVENTS)
    return routes.route_windows(events, window).drop(*routes.SUM_COLUMNS)


@named_query
def latest_route_performance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Return each region's on-time rate for its latest window."""
    return routes.get_latest_windows(
        read_table(spark, data_dir, SHIPMENT_EVENTS), as_of
    )
