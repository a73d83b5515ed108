"""Route performance: volume, delays and averages per region and event-time window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, window

from waybill.functions.delays import is_delayed_by_status_or_hours
from waybill.functions.numbers import rounded_percent, rounded_ratio
from waybill.functions.times import to_interval_string, timestamp_literal
from waybill.operators.rows import first_per_key

ROUTE_WINDOW = timedelta(minutes=5)

WINDOW_COLUMNS = ("region", "window_start", "window_end")
COUNT_COLUMNS = ("total_shipments", "delayed_shipments", "delivered_shipments")
SUM_COLUMNS = ("hours_sum", "hours_count", "distance_sum", "distance_count")


def route_windows(
    events: DataFrame, window_duration: timedelta = ROUTE_WINDOW
) -> DataFrame:
    """Aggregate batch or streaming events into route performance rows using tumbling windows.

    Counts are of events, not distinct shipments. Events with a null event time are excluded.
    """
    totals = events.groupBy(
        "region", window("event_timestamp", to_interval_string(window_duration))
    ).agg(
        expr("count(*) AS total_shipments"),
        count_if(is_delayed_by_status_or_hours()).alias("delayed_shipments"),
        expr("count_if(status = 'delivered') AS delivered_shipments"),
        expr("sum(actual_delivery_hours) AS hours_sum"),
        expr("count(actual_delivery_hours) AS hours_count"),
        expr("sum(CAST(distance_km AS decimal(10,2))) AS distance_sum"),
        expr("count(distance_km) AS distance_count"),
    )
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return _with_rates(
        totals.selectExpr("region", *bounds, *COUNT_COLUMNS, *SUM_COLUMNS)
    )


def merge_windows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of partial window aggregates and recompute the averages and rates."""
    sums = [expr(f"sum({name}) AS {name}") for name in (*COUNT_COLUMNS, *SUM_COLUMNS)]
    return _with_rates(left.unionByName(right).groupBy(*WINDOW_COLUMNS).agg(*sums))


def get_latest_windows(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each region's on-time rate in its latest window before ``as_of``, however old."""
    return latest_per_region(
        route_windows(events.filter(col("event_timestamp") < timestamp_literal(as_of)))
    )


def latest_per_region(windows: DataFrame) -> DataFrame:
    rates = windows.select("region", "window_start", "total_shipments", "on_time_rate")
    return first_per_key(rates, ["region"], desc("window_start"))


def _with_rates(totals: DataFrame) -> DataFrame:
    on_time_count = expr("total_shipments - delayed_shipments")
    return totals.withColumns(
        {
            "avg_delivery_hours": rounded_ratio("hours_sum", "hours_count"),
            "avg_distance_km": rounded_ratio("distance_sum", "distance_count"),
            "on_time_rate": rounded_percent(on_time_count, "total_shipments"),
        }
    )
