"""SLA violations: deliveries that exceeded their estimated time plus a grace period."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from waybill.functions.columns import fill_unknown
from waybill.functions.delays import (
    GRACE_PERIOD_HOURS,
    overrun_hours,
    exceeds_grace_period,
)
from waybill.functions.grades import ThresholdScale
from waybill.functions.numbers import percent, rounded_mean
from waybill.functions.times import DAY, timestamp_literal, in_lookback_window
from waybill.operators.rows import aggregate_by, cross_join_all, top_n, with_new_ids
from waybill.schemas import HOURS_TYPE, SLA_VIOLATIONS

VIOLATION_SEVERITY = ThresholdScale(
    ((24, "Critical"), (12, "High"), (6, "Medium")), "Low"
)

# Shipment columns required by `find_violations`.
VIOLATION_INPUTS = (
    "shipment_id",
    "warehouse_id",
    "region",
    "estimated_delivery_hours",
    "actual_delivery_hours",
)

COMPARED_GRACE_HOURS = (0, 1, 2, 4, 6, 12, 24)


def find_violations(
    shipments: DataFrame, grace_hours: int = GRACE_PERIOD_HOURS
) -> DataFrame:
    """Return one row per violating shipment with its severity, regardless of status."""
    violation_hours = overrun_hours() - grace_hours
    return shipments.filter(exceeds_grace_period(grace_hours)).select(
        "shipment_id",
        fill_unknown("warehouse_id"),
        fill_unknown("region"),
        expr("estimated_delivery_hours AS estimated_hours"),
        expr("actual_delivery_hours AS actual_hours"),
        violation_hours.cast(HOURS_TYPE).alias("violation_hours"),
        VIOLATION_SEVERITY.grade(violation_hours).alias("severity"),
    )


def unlogged_violations(
    shipments: DataFrame,
    log: DataFrame,
    as_of: datetime,
    look_back: timedelta | None = DAY,
) -> DataFrame:
    """Return violations not yet logged for shipments created within ``look_back`` (all if None)."""
    if look_back is not None:
        shipments = shipments.filter(in_lookback_window("created_at", as_of, look_back))
    violations = find_violations(shipments)
    # Prefilter with a semi join to avoid aggregating or broadcasting all of a large log.
    logged_ids = (
        log.select("shipment_id")
        .join(violations, "shipment_id", "left_semi")
        .distinct()
    )
    new_violations = violations.join(logged_ids, "shipment_id", "left_anti")
    with_ids = with_new_ids(new_violations, log, "violation_id", ["shipment_id"])
    return SLA_VIOLATIONS.conform(
        with_ids.withColumn("created_at", timestamp_literal(as_of))
    )


def violations_by_dimension(violations: DataFrame) -> DataFrame:
    """Count violations per warehouse and per region, with each group's minimum shipment ID."""
    unpivoted = violations.selectExpr(
        "stack(2, 'warehouse', warehouse_id, 'region', region) AS (dimension, member)",
        "shipment_id",
    )
    return unpivoted.groupBy("member", "dimension").agg(
        expr("count(*) AS violations"), expr("min(shipment_id) AS first_shipment")
    )


def violation_kpis(
    shipments: DataFrame, grace_hours: int = GRACE_PERIOD_HOURS
) -> DataFrame:
    """Return one KPI row for shipments with actual hours, with the worst warehouse and region."""
    violation_hours = when(
        exceeds_grace_period(grace_hours), overrun_hours() - grace_hours
    )
    totals = shipments.filter("actual_delivery_hours IS NOT NULL").agg(
        count(violation_hours).alias("total_violations"),
        zeroifnull(percent(count(violation_hours), count("*"))).alias("violation_rate"),
        zeroifnull(rounded_mean(violation_hours)).alias("avg_violation_hours"),
    )
    worst_member_expr = "min_by(member, (-violations, first_shipment))"
    worst_members = violations_by_dimension(
        find_violations(shipments, grace_hours)
    ).selectExpr(
        f"{worst_member_expr} FILTER (WHERE dimension = 'warehouse') AS worst_warehouse",
        f"{worst_member_expr} FILTER (WHERE dimension = 'region') AS worst_region",
    )
    return cross_join_all(totals, worst_members).select(
        "total_violations",
        "violation_rate",
        *worst_members.columns,
        "avg_violation_hours",
    )


def recent_summary(
    log: DataFrame, as_of: datetime, look_back: timedelta = DAY
) -> DataFrame:
    """Summarize violations logged within ``look_back`` in one row: count, mean and max hours."""
    return log.filter(in_lookback_window("created_at", as_of, look_back)).selectExpr(
        "count(*) AS total_violations",
        "try_divide(double(sum(violation_hours)), count(violation_hours)) AS avg_violation_hours",
        "max(violation_hours) AS max_violation_hours",
    )


def worst_warehouses(
    log: DataFrame, as_of: datetime, look_back: timedelta = DAY, limit: int = 10
) -> DataFrame:
    """Return the warehouses with the most violations logged within ``look_back``."""
    recent_violations = log.filter(in_lookback_window("created_at", as_of, look_back))
    counts = recent_violations.groupBy("warehouse_id").agg(
        count("*").alias("violations")
    )
    return top_n(counts, limit, desc("violations"), asc_nulls_last("warehouse_id"))


def first_detections(log: DataFrame) -> DataFrame:
    """Return each shipment's earliest log entry, with its entry count and last logged time."""
    value_columns = [name for name in SLA_VIOLATIONS.columns if name != "shipment_id"]
    sort_key = expr("(created_at IS NULL, created_at, violation_id)")
    deduplicated = aggregate_by(
        log,
        ["shipment_id"],
        min_by(struct(*value_columns), sort_key).alias("first"),
        expr("count(*) AS times_logged"),
        expr("max(created_at) AS last_logged_at"),
    )
    history_columns = ("times_logged", "last_logged_at")
    return deduplicated.select("*", "first.*").select(
        *SLA_VIOLATIONS.columns, *history_columns
    )


def grace_sensitivity(
    shipments: DataFrame, grace_periods: Sequence[int] = COMPARED_GRACE_HOURS
) -> DataFrame:
    """Compute violation metrics per warehouse and grace period in a single pass."""
    overrun_counts = (
        shipments.select(fill_unknown("warehouse_id"), overrun_hours().alias("overrun"))
        .filter("overrun IS NOT NULL")
        .groupBy("warehouse_id", "overrun")
        .agg(count("*").alias("shipments"))
    )
    return (
        overrun_counts.withColumn(
            "grace_hours", explode(lit(sorted(set(grace_periods))))
        )
        .groupBy("warehouse_id", "grace_hours")
        .agg(
            expr("sum(shipments) AS shipment_count"),
            expr("sum(if(overrun > grace_hours, shipments, 0)) AS violations"),
            expr(
                "sum(greatest(overrun - grace_hours, 0) * shipments) AS total_violation_hours"
            ),
        )
        .withColumn("violation_rate", percent("violations", "shipment_count"))
    )
