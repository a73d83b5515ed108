"""Headline KPIs, their colour bands, and aggregations for the shipment charts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from waybill.functions.grades import CRITICAL_RISK_SCORE, ThresholdScale
from waybill.functions.numbers import rounded_mean, rounded_percent
from waybill.functions.times import (
    DAY,
    MINUTE,
    format_minute_of_day,
    floor_timestamp,
    minute_of_day,
    in_time_range,
    in_lookback_window,
)
from waybill.operators.alerts import open_alerts
from waybill.operators.rows import with_row_rank


def _warning_bands(yellow: float, red: float) -> ThresholdScale:
    return ThresholdScale(((red, "red"), (yellow, "yellow")), "green", inclusive=True)


# Colour thresholds for the dashboard panels. KPIs not listed here have no colour band.
BANDS = {
    "on_time_rate": ThresholdScale(
        ((90, "green"), (70, "yellow")), "red", inclusive=True
    ),
    "avg_delivery_hours": _warning_bands(12, 24),
    "critical_risk": _warning_bands(5, 10),
    "bottlenecks": _warning_bands(1, 3),
    "active_alerts": _warning_bands(5, 10),
    "sla_violations": _warning_bands(10, 20),
}


def shipment_totals(shipments: DataFrame) -> DataFrame:
    """Return one row of all-time KPIs. A null delay flag counts as neither delayed nor on time."""
    return shipments.agg(
        expr("count(*) AS total_shipments"),
        expr("count_if(is_delayed) AS delayed"),
        rounded_percent(expr("count_if(NOT is_delayed)"), count("*")).alias(
            "on_time_rate"
        ),
        rounded_mean("actual_delivery_hours").alias("avg_delivery_hours"),
    )


def critical_risk_count(risk: DataFrame) -> DataFrame:
    critical = risk.filter(col("risk_score") >= CRITICAL_RISK_SCORE)
    return critical.selectExpr("count(*) AS critical_risk")


def bottleneck_count(warehouse_health: DataFrame) -> DataFrame:
    return warehouse_health.filter("bottleneck").selectExpr("count(*) AS bottlenecks")


def active_alert_count(alerts: DataFrame) -> DataFrame:
    return open_alerts(alerts).selectExpr("count(*) AS active_alerts")


def recent_violation_count(violations: DataFrame, as_of: datetime) -> DataFrame:
    return violations.filter(in_lookback_window("created_at", as_of)).selectExpr(
        "count(*) AS sla_violations"
    )


def unpivot_to_panels(kpi_df: DataFrame) -> DataFrame:
    """Unpivot a KPI row into one row per KPI, with ``panel``, ``amount`` and colour ``band``."""

    def build_panel(name: str) -> Column:
        amount = col(name).cast("double")
        band = when(
            amount.isNotNull(), BANDS[name].grade(name) if name in BANDS else None
        )
        return struct(lit(name), amount, band.cast("string"))

    kpi_df = kpi_df.withColumnRenamed("delayed", "total_delayed")
    panels = kpi_df.select(inline(array(*map(build_panel, kpi_df.columns))))
    return panels.toDF("panel", "amount", "band")


def count_by_status(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("status").agg(expr("count(*) AS shipment_count"))


def delay_split_by_region(shipments: DataFrame) -> DataFrame:
    """Count on-time and delayed shipments per region. A null delay flag counts as neither."""
    counts = shipments.groupBy("region").agg(
        expr("count_if(NOT is_delayed) AS on_time"),
        expr("count_if(is_delayed) AS delayed"),
    )
    return with_row_rank(counts, asc_nulls_last("region"))


def hours_by_region(shipments: DataFrame) -> DataFrame:
    """Compute the mean actual and estimated hours of delivered shipments per region."""
    return (
        shipments.filter("status = 'delivered'")
        .groupBy("region")
        .agg(
            expr("avg(actual_delivery_hours) AS avg_hours"),
            expr("avg(estimated_delivery_hours) AS est_hours"),
        )
    )


def volume_by_hour_of_day(
    shipments: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count recent shipments by hour of day, combining the same hour across days."""
    hour = floor(minute_of_day("event_timestamp") / 60).alias("hour")
    counts = (
        shipments.filter(in_lookback_window("event_timestamp", as_of, lookback))
        .groupBy(hour)
        .count()
    )
    label = format_minute_of_day(col("hour") * 60).alias("hour_label")
    return counts.select(label, col("count").alias("shipment_count")).orderBy(
        "hour_label"
    )


def minute_series(shipments: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Aggregate volume, delays and mean hours per minute in the range, omitting empty minutes."""
    return (
        shipments.filter(in_time_range("event_timestamp", start, end))
        .groupBy(floor_timestamp("event_timestamp", MINUTE).alias("minute_start"))
        .agg(
            expr("count(*) AS total_shipments"),
            expr("count_if(is_delayed) AS delayed"),
            rounded_mean("actual_delivery_hours").alias("avg_delivery_hours"),
        )
        .orderBy("minute_start")
    )
