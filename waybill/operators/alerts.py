"""Raise, resolve and summarise alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_first, expr, lit, when

from waybill.functions.columns import fill_template
from waybill.functions.grades import CRITICAL_RISK_SCORE, ThresholdScale, severity_rank
from waybill.functions.numbers import percent_exceeds
from waybill.functions.times import micros_to_hours, timestamp_literal, micros_between
from waybill.operators.hot_keys import order_statistics
from waybill.operators.regions import RateChange
from waybill.operators.rows import null_safe_join, union_by_name, top_n, with_new_ids
from waybill.schemas import ALERTS

MAX_DELAYED_SHIPMENTS = 10
MAX_REGION_DROP_POINTS = 15
DELAYED_SHARE_SEVERITY = ThresholdScale(((20, "Critical"), (10, "High")), "Medium")

# Message template for each alert type.
MESSAGES = {
    "delayed_shipment": "Delayed shipments ({delayed}) exceed threshold ({threshold})",
    "warehouse_bottleneck": "Warehouse {warehouse_id} has bottleneck: {severity} severity",
    "critical_risk": "Shipment {shipment_id} has critical risk score: {risk_score}",
    "region_performance": (
        "Region {region} on-time rate dropped from {previous_rate}% to {on_time_rate}%"
    ),
}

# Deduplication key: alerts with the same subject, type and severity are duplicates.
SUBJECT_COLUMNS = ("shipment_id", "warehouse_id", "region")
ALERT_KEY_COLUMNS = (*SUBJECT_COLUMNS, "alert_type", "severity")


def _as_alerts(df: DataFrame, alert_type: str, severity: Column | str) -> DataFrame:
    alerts = df.withColumns({"alert_type": lit(alert_type), "severity": lit(severity)})
    return alerts.withColumn("message", fill_template(MESSAGES[alert_type]))


def delay_volume_alert(
    shipments: DataFrame, threshold: int = MAX_DELAYED_SHIPMENTS
) -> DataFrame:
    """Return one alert if delayed shipments exceed ``threshold``, with severity by delay rate."""
    counts = shipments.selectExpr(
        "count(*) AS total", "count_if(is_delayed) AS delayed"
    )
    over_threshold = counts.withColumn("threshold", lit(threshold)).filter(
        "delayed > threshold"
    )
    severity = DELAYED_SHARE_SEVERITY.grade_by(
        lambda limit: percent_exceeds("delayed", "total", limit)
    )
    return _as_alerts(over_threshold, "delayed_shipment", severity)


def bottleneck_alerts(warehouse_health: DataFrame) -> DataFrame:
    """Return an alert for each High or Critical bottleneck, with the same severity."""
    severe_bottlenecks = warehouse_health.filter(
        "bottleneck AND severity IN ('High', 'Critical')"
    )
    warehouses = severe_bottlenecks.select("warehouse_id", "severity")
    return _as_alerts(warehouses, "warehouse_bottleneck", col("severity"))


def critical_risk_alerts(
    scores: DataFrame, min_score: int = CRITICAL_RISK_SCORE
) -> DataFrame:
    """Return an alert for each critical risk score, with the shipment as its only subject."""
    critical_scores = scores.filter(col("risk_score") >= min_score).drop(
        "warehouse_id", "region"
    )
    return _as_alerts(critical_scores, "critical_risk", "Critical")


def rate_drop_alerts(
    rates: DataFrame,
    change: RateChange,
    max_drop_points: float = MAX_REGION_DROP_POINTS,
) -> DataFrame:
    """Return an alert for each region row more than ``max_drop_points`` below ``previous_rate``."""
    return _as_alerts(
        rates.filter(change.fell_by_over(max_drop_points)), "region_performance", "High"
    )


def current_alerts(
    shipments: DataFrame,
    warehouse_health: DataFrame,
    risk: DataFrame,
    region_metrics: DataFrame | None = None,
) -> DataFrame:
    """Return all alerts triggered by the input tables, including those that are already open."""
    alert_dfs = [
        ALERTS.empty(shipments.sparkSession).select(*SUBJECT_COLUMNS),
        delay_volume_alert(shipments),
        bottleneck_alerts(warehouse_health),
        critical_risk_alerts(risk.select("shipment_id", "risk_score")),
    ]
    if region_metrics is not None:
        alert_dfs.append(
            rate_drop_alerts(region_metrics, RateChange.since_rate("previous_rate"))
        )
    return union_by_name(*alert_dfs).select(
        "alert_type", "severity", "message", *SUBJECT_COLUMNS
    )


def open_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the unresolved alerts, excluding rows where ``resolved`` is null."""
    return alert_log.filter("resolved = false")


def find_new_alerts(
    triggered_alerts: DataFrame, alert_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return new alert log rows for the triggered alerts that are not already open."""
    new_alerts = null_safe_join(
        triggered_alerts,
        open_alerts(alert_log).select(*ALERT_KEY_COLUMNS).distinct(),
        ALERT_KEY_COLUMNS,
        "left_anti",
    )
    initial_state = {
        "created_at": timestamp_literal(as_of),
        "resolved": lit(False),
        "resolved_at": lit(None),
    }
    return ALERTS.conform(
        with_new_ids(new_alerts, alert_log, "alert_id", ALERT_KEY_COLUMNS).withColumns(
            initial_state
        )
    )


def resolve_cleared(
    alert_log: DataFrame, risk: DataFrame, warehouse_health: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the full log, marking open alerts that no longer apply as resolved and ``cleared``.

    Missing data does not clear an alert: it requires a risk score below critical, or a warehouse
    explicitly marked as not a bottleneck.
    """
    healthy_subjects = {
        "critical_risk": risk.filter(f"risk_score < {CRITICAL_RISK_SCORE}").select(
            "shipment_id"
        ),
        "warehouse_bottleneck": warehouse_health.filter("NOT bottleneck").select(
            "warehouse_id"
        ),
    }
    # Join each alert type separately, so a busy warehouse's alerts join only the small snapshot.
    evaluated_dfs = [
        open_alerts(alert_log)
        .filter(col("alert_type") == alert_type)
        .join(subjects.withColumn("cleared", lit(True)), subjects.columns, "left")
        for alert_type, subjects in healthy_subjects.items()
    ]
    # Most logged alerts are already resolved. Those rows bypass the joins.
    is_evaluated = col("resolved").eqNullSafe(False) & col("alert_type").isin(
        *healthy_subjects
    )
    all_alerts = union_by_name(
        alert_log.filter(~is_evaluated.eqNullSafe(True)), *evaluated_dfs
    )
    cleared = col("cleared")
    updates = {
        "resolved": coalesce(cleared, "resolved"),
        "resolved_at": when(cleared, timestamp_literal(as_of)).otherwise(
            col("resolved_at")
        ),
        "cleared": cleared.isNotNull(),
    }
    return all_alerts.withColumns(updates).drop("subject")


def count_open_alerts(alert_log: DataFrame) -> DataFrame:
    """Count open alerts per type and severity, most severe first, with the latest creation time."""
    counts = (
        open_alerts(alert_log)
        .groupBy("alert_type", "severity")
        .agg(expr("count(*) AS alert_count"), expr("max(created_at) AS latest"))
    )
    ranked = counts.withColumn("severity_rank", severity_rank("severity"))
    return ranked.orderBy("severity_rank", "alert_type", "severity")


def get_latest_open_alerts(alert_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest open alerts. A null ``created_at`` sorts first."""
    latest_alerts = top_n(
        open_alerts(alert_log), limit, desc_nulls_first("created_at"), "alert_id"
    )
    return latest_alerts.select(
        "alert_type", "severity", "message", "created_at", "row_rank"
    )


def resolution_times(alert_log: DataFrame) -> DataFrame:
    """Summarise alert resolution per type and severity.

    Returns counts, mean and median hours to resolve, and the oldest open alert's creation time.
    """
    group_keys = ["alert_type", "severity"]
    hours = micros_to_hours(micros_between("created_at", "resolved_at"))
    with_hours = alert_log.withColumn(
        "hours", when(col("resolved") & (hours >= 0), hours)
    )
    summary = with_hours.groupBy(*group_keys).agg(
        expr("count(*) AS alert_count"),
        expr("count_if(resolved) AS resolved_count"),
        expr("count_if(NOT resolved) AS open_count"),
        expr("avg(hours) AS avg_hours"),
        expr("min(created_at) FILTER (WHERE NOT resolved) AS oldest_open"),
    )
    return null_safe_join(
        summary, order_statistics(with_hours, group_keys, "hours"), group_keys, "left"
    ).selectExpr(*summary.columns[:-1], "median AS median_hours", "oldest_open")
