"""DuckDB reference SQL for the queries in ``service``."""

from waybill.plans.base_sql import (
    FIRST_EVENTS,
    LAST_EVENTS,
    OVERRUN,
    STORED_AS_OF,
    count_where,
    within_last_day,
    mean_of,
    rank_by,
    severity_rank,
)
from waybill.plans.network_sql import DAILY_REGION_METRICS, recent_region_metrics

RATE_DROP_MESSAGE = """printf('Region %s on-time rate dropped from %.2f%% to %.2f%%',
    region, previous_rate, on_time_rate)"""


def violations(shipments: str, where: str = "true") -> str:
    return f"""
        SELECT shipment_id, coalesce(warehouse_id, 'Unknown') AS warehouse_id,
            coalesce(region, 'Unknown') AS region, estimated_delivery_hours AS estimated_hours,
            actual_delivery_hours AS actual_hours, ({OVERRUN} - 2)::DOUBLE AS violation_hours,
            CASE WHEN violation_hours > 24 THEN 'Critical' WHEN violation_hours > 12 THEN 'High'
                WHEN violation_hours > 6 THEN 'Medium' ELSE 'Low' END AS severity
        FROM {shipments} WHERE {OVERRUN} > 2 AND {where}"""


def recent_violations(shipments: str = "shipments", as_of: str = STORED_AS_OF) -> str:
    return f"({violations(shipments, within_last_day('created_at', as_of))})"


def threshold_alerts(
    shipments: str = "shipments",
    warehouses: str = "warehouse_health",
    risk: str = "shipment_risk",
) -> str:
    return f"""
        SELECT 'delayed_shipment' AS alert_type,
            CASE WHEN 5 * n > total THEN 'Critical' WHEN 10 * n > total THEN 'High'
                ELSE 'Medium' END AS severity,
            printf('Delayed shipments (%d) exceed threshold (10)', n) AS message,
            NULL::VARCHAR AS shipment_id, NULL::VARCHAR AS warehouse_id, NULL::VARCHAR AS region
        FROM (SELECT count(*) AS total, {count_where("is_delayed")} AS n FROM {shipments}) WHERE n > 10
        UNION ALL
        SELECT 'warehouse_bottleneck', severity,
            printf('Warehouse %s has bottleneck: %s severity', warehouse_id, severity),
            NULL, warehouse_id, NULL
        FROM {warehouses} WHERE bottleneck AND severity IN ('High', 'Critical')
        UNION ALL
        SELECT 'critical_risk', 'Critical',
            printf('Shipment %s has critical risk score: %d', shipment_id, risk_score),
            shipment_id, NULL, NULL
        FROM {risk} WHERE risk_score >= 80"""


def rate_drop_alerts(regions: str) -> str:
    return f"""
        SELECT 'region_performance', 'High', {RATE_DROP_MESSAGE}, NULL, NULL, region
        FROM {regions} WHERE gain < -15 * total_shipments"""


_MERGED_STATE = f"""(
    SELECT f.* REPLACE (l.actual_delivery_hours AS actual_delivery_hours)
    FROM {FIRST_EVENTS} f JOIN {LAST_EVENTS} l USING (shipment_id)
)"""

DETECT_SLA_VIOLATIONS = violations(_MERGED_STATE)

SLA_METRICS = f"""
    WITH found AS {recent_violations()}
    SELECT count(*) AS total_violations,
        100 * count(*) / (
            SELECT greatest(count(actual_delivery_hours), 1)
            FROM shipments WHERE {within_last_day("created_at")}
        ) AS violation_rate,
        (SELECT warehouse_id FROM found GROUP BY 1 ORDER BY count(*) DESC, min(shipment_id) LIMIT 1)
            AS worst_warehouse,
        (SELECT region FROM found GROUP BY 1 ORDER BY count(*) DESC, min(shipment_id) LIMIT 1)
            AS worst_region,
        coalesce({mean_of("violation_hours::BIGINT")}, 0) AS avg_violation_hours
    FROM found"""

SLA_BREAKDOWN = f"""
    WITH found AS {recent_violations()}
    SELECT 'warehouse' AS dimension, warehouse_id AS member, count(*) AS violations
    FROM found GROUP BY 2
    UNION ALL SELECT 'region', region, count(*) FROM found GROUP BY 2"""

SLA_SUMMARY = f"""
    SELECT count(*) AS total_violations, avg(violation_hours) AS avg_violation_hours,
        max(violation_hours)::DOUBLE AS max_violation_hours
    FROM sla_violations WHERE {within_last_day("created_at")}"""

TOP_SLA_WAREHOUSES = f"""
    SELECT warehouse_id, count(*) AS violations, {rank_by("count(*) DESC, warehouse_id NULLS LAST")}
    FROM sla_violations WHERE {within_last_day("created_at")} GROUP BY 1 QUALIFY row_rank <= 10"""

SLA_GRACE_SENSITIVITY = f"""
    SELECT coalesce(warehouse_id, 'Unknown') AS warehouse_id, grace_hours,
        count(*) AS shipment_count, {count_where("overrun > grace_hours")} AS violations,
        sum(greatest(overrun - grace_hours, 0))::BIGINT AS total_violation_hours,
        100 * violations / count(*) AS violation_rate
    FROM (
        SELECT warehouse_id, {OVERRUN} AS overrun, unnest([0, 1, 2, 4, 6, 12, 24]) AS grace_hours
        FROM shipments
    ) WHERE overrun IS NOT NULL GROUP BY 1, 2"""

ALERT_FEED = (
    f"{threshold_alerts()} UNION ALL {rate_drop_alerts(recent_region_metrics())}"
)

REGION_DROP_ALERTS = f"""
    SELECT region, created_date, 'region_performance' AS alert_type, 'High' AS severity,
        previous_rate, on_time_rate, {RATE_DROP_MESSAGE} AS message
    FROM {DAILY_REGION_METRICS}
    WHERE 100 * (previous_delivered * total_shipments - delivered * previous_total)
        > 15 * total_shipments * previous_total"""

ACTIVE_ALERTS = f"""
    SELECT alert_type, severity, count(*) AS alert_count, max(created_at) AS latest,
        {severity_rank("severity")}
    FROM alerts WHERE NOT resolved GROUP BY 1, 2"""

OPEN_ALERTS_BRIEF = f"""
    SELECT alert_type, severity, message, created_at,
        {rank_by("created_at DESC NULLS FIRST, alert_id")}
    FROM alerts WHERE NOT resolved QUALIFY row_rank <= 5"""

ALERT_RESOLUTION_TIMES = f"""
    SELECT alert_type, severity, count(*) AS alert_count, {count_where("resolved")} AS resolved_count,
        {count_where("NOT resolved")} AS open_count, avg(hours) AS avg_hours,
        median(hours) AS median_hours, min(created_at) FILTER (NOT resolved) AS oldest_open
    FROM (
        SELECT *, CASE WHEN resolved AND resolved_at >= created_at
            THEN (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 END AS hours
        FROM alerts
    ) GROUP BY 1, 2"""
