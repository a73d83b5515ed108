"""Warehouse metrics, bottleneck rules and rankings."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    when,
)

from waybill.functions.columns import (
    ColumnOrName,
    fill_template,
    join_reasons,
    fill_unknown,
)
from waybill.functions.grades import ThresholdScale
from waybill.functions.numbers import (
    percent_exceeds,
    ratio_exceeds,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from waybill.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    timestamp_literal,
    to_micros,
    in_lookback_window,
    utc_date,
)
from waybill.operators.rows import with_row_rank, top_n
from waybill.schemas import WAREHOUSE_HEALTH

# Shipments per day, assumed when a warehouse's capacity is unknown.
DEFAULT_CAPACITY = 100

PERFORMANCE_TIERS = ThresholdScale(
    ((20, "Critical"), (15, "High"), (10, "Medium")), "Good"
)


@dataclass(frozen=True)
class BottleneckLimits:
    """Thresholds that flag a bottleneck when any unrounded metric strictly exceeds its limit."""

    processing_hours: float = 4
    delay_rate: float = 15
    volume_ratio: float = 0.85

    def too_slow(self) -> Column:
        return ratio_exceeds("estimate_sum", "estimate_count", self.processing_hours)

    def too_often_delayed(self) -> Column:
        return percent_exceeds("delayed_shipments", "total_shipments", self.delay_rate)

    def too_full(self) -> Column:
        has_capacity = col("capacity") > 0
        return has_capacity & ratio_exceeds(
            "total_shipments", "capacity", self.volume_ratio
        )


DEFAULT_LIMITS = BottleneckLimits()


def warehouse_metrics(shipments: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Aggregate volume, delay rate, processing time and the underlying counts per warehouse.

    Processing time is the mean of the estimated delivery hours, or 0 if there are no estimates.
    """
    totals = shipments.groupBy(fill_unknown("warehouse_id"), *extra_keys).agg(
        expr("count(*) AS total_shipments"),
        expr("count_if(is_delayed) AS delayed_shipments"),
        expr("zeroifnull(sum(estimated_delivery_hours)) AS estimate_sum"),
        expr("greatest(count(estimated_delivery_hours), 1) AS estimate_count"),
    )
    return totals.withColumns(
        {
            "delay_rate": rounded_percent("delayed_shipments", "total_shipments"),
            "avg_processing_hours": rounded_ratio("estimate_sum", "estimate_count"),
        }
    )


def recent_warehouse_metrics(
    shipments: DataFrame, as_of: datetime, look_back: timedelta = DAY
) -> DataFrame:
    return warehouse_metrics(
        shipments.filter(in_lookback_window("created_at", as_of, look_back))
    )


def with_capacity(df: DataFrame, capacities: DataFrame | None = None) -> DataFrame:
    """Add each warehouse's ``capacity`` from ``capacities``, falling back to the default."""
    if capacities is None:
        return df.withColumn("capacity", lit(DEFAULT_CAPACITY))
    joined = df.join(
        capacities.select("warehouse_id", "capacity"), "warehouse_id", "left"
    )
    return joined.withColumn("capacity", coalesce("capacity", lit(DEFAULT_CAPACITY)))


def classify_bottlenecks(
    metrics: DataFrame, limits: BottleneckLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``bottleneck``, ``severity``, ``reason`` and ``volume_ratio``. Requires ``capacity``."""
    slow = limits.too_slow()
    delayed = limits.too_often_delayed()
    full = limits.too_full()
    max_hours = limits.processing_hours
    max_rate = limits.delay_rate
    rules = (
        (slow, f"Avg processing time {{avg_processing_hours}}h exceeds {max_hours:g}h"),
        (delayed, f"Delay rate {{delay_rate}}% exceeds {max_rate:g}%"),
        (full, "Volume {total_shipments} at {_percent_full}% capacity"),
    )
    reasons = [
        when(condition, fill_template(template)) for condition, template in rules
    ]
    severity = (
        when(delayed, "Critical")
        .when(slow, "High")
        .when(full, "Medium")
        .otherwise("Low")
    )
    ratio = when(col("capacity") > 0, rounded_ratio("total_shipments", "capacity"))
    bottleneck_columns = {
        "bottleneck": slow | delayed | full,
        "severity": severity,
        "reason": join_reasons(*reasons, otherwise="Operating normally"),
        "volume_ratio": ratio.otherwise(0),
    }
    return (
        metrics.selectExpr(
            "*", "100 * total_shipments DIV nullifzero(capacity) AS _percent_full"
        )
        .withColumns(bottleneck_columns)
        .drop("_percent_full")
    )


def health_updates(
    shipments: DataFrame,
    as_of: datetime,
    look_back: timedelta = DAY,
    limits: BottleneckLimits = DEFAULT_LIMITS,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Build health snapshot rows for warehouses with shipments in the lookback window."""
    metrics = with_capacity(
        recent_warehouse_metrics(shipments, as_of, look_back), capacities
    )
    health = classify_bottlenecks(metrics, limits).withColumn(
        "last_checked", timestamp_literal(as_of)
    )
    return WAREHOUSE_HEALTH.conform(health)


def rank_by_delay_rate(metrics: DataFrame) -> DataFrame:
    """Add a performance tier to computed or stored metrics and rank by descending delay rate."""
    tier = PERFORMANCE_TIERS.grade("delay_rate").alias("performance_tier")
    tiered = metrics.select("warehouse_id", "total_shipments", "delay_rate", tier)
    return with_row_rank(tiered, desc_nulls_first("delay_rate"), "warehouse_id")


def most_delayed(warehouse_health: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest stored delay rates. Nulls sort first because they need investigation."""
    rates = warehouse_health.select("warehouse_id", "delay_rate")
    return top_n(rates, limit, desc_nulls_first("delay_rate"), "warehouse_id")


def scorecards(shipments: DataFrame) -> DataFrame:
    """Rank warehouses by all-time volume, with delay count, mean distance and on-time rate."""
    metrics = shipments.groupBy("warehouse_id").agg(
        expr("count(*) AS total_shipments"),
        expr("count_if(is_delayed) AS delayed"),
        rounded_mean("distance_km").alias("avg_distance_km"),
        rounded_percent(expr("count_if(NOT is_delayed)"), count("*")).alias(
            "on_time_pct"
        ),
    )
    return with_row_rank(
        metrics, desc("total_shipments"), asc_nulls_last("warehouse_id")
    )


def critical_episodes(
    shipments: DataFrame, limits: BottleneckLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs of consecutive days on which a warehouse's delay rate exceeded the limit."""
    dated = shipments.filter("created_at IS NOT NULL")
    daily_metrics = warehouse_metrics(dated, utc_date("created_at").alias("day"))
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(Window.partitionBy("warehouse_id").orderBy("day"))
    return (
        daily_metrics.filter(limits.too_often_delayed())
        .withColumn("run", date_sub("day", row_number))
        .groupBy("warehouse_id", "run")
        .agg(
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("int(count(*)) AS day_count"),
            expr("sum(total_shipments) AS total_shipments"),
            expr("sum(delayed_shipments) AS delayed_shipments"),
            expr("max(delay_rate) AS peak_delay_rate"),
        )
        .drop("run")
    )


def rolling_intake(
    arrivals: DataFrame, span: timedelta = DAY, step: timedelta = HOUR
) -> DataFrame:
    """Count shipments by ``received_at`` per warehouse and sliding window.

    ``span`` must be a multiple of ``step``. Shipments are pre-aggregated per step, so only the
    partial counts are exploded into overlapping windows.
    """
    step_counts = arrivals.groupBy(
        fill_unknown("warehouse_id"), floor_timestamp("received_at", step).alias("step")
    ).count()
    last_start = unix_micros("step")
    starts = sequence(
        last_start - to_micros(span - step), last_start, lit(to_micros(step))
    )
    return (
        step_counts.withColumn("start", explode(starts))
        .groupBy("warehouse_id", "start")
        .agg(F.sum("count").alias("total_shipments"))
        .selectExpr(
            "warehouse_id",
            "timestamp_micros(start) AS window_start",
            f"timestamp_micros(start + {to_micros(span)}) AS window_end",
            "total_shipments",
        )
    )


def with_stress(
    shipment_counts: DataFrame,
    capacities: DataFrame,
    limits: BottleneckLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add ``capacity``, the unrounded ``volume_ratio`` and ``stressed`` to shipment counts."""
    ratio = expr("if(capacity > 0, total_shipments / capacity, 0)")
    return with_capacity(shipment_counts, capacities).withColumns(
        {"volume_ratio": ratio, "stressed": limits.too_full()}
    )
