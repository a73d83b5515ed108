"""DuckDB reference SQL for the queries in ``reports``."""

from waybill.plans.base_sql import (
    EVENT_COLUMNS,
    STORED_AS_OF,
    count_where,
    within_last_day,
    mean_of,
    percent_where,
    rank_by,
    utc_date,
)
from waybill.plans.network_sql import (
    LATEST_ROUTE_PERFORMANCE,
    TOP_DELAYED_WAREHOUSES,
    WAREHOUSE_ANALYTICS,
)
from waybill.plans.service_sql import OPEN_ALERTS_BRIEF

_CRITICAL_RISK_COUNT = "(SELECT count(*) FROM shipment_risk WHERE risk_score >= 80)"
_BOTTLENECK_COUNT = "(SELECT count(*) FROM warehouse_health WHERE bottleneck)"
_ACTIVE_ALERT_COUNT = "(SELECT count(*) FROM alerts WHERE NOT resolved)"
_RECENT_VIOLATION_COUNT = (
    f"(SELECT count(*) FROM sla_violations v WHERE {within_last_day('v.created_at')})"
)
_WEEK_AGO = f"{STORED_AS_OF} - INTERVAL 168 HOUR"
_UTC_EVENT_TIME = "make_timestamp(epoch_us(event_timestamp))"


def _threshold_tile(
    panel: str, value_expr: str, yellow_threshold: int, red_threshold: int
) -> str:
    return f"""SELECT '{panel}' AS panel, {value_expr}::DOUBLE AS amount,
        CASE WHEN {value_expr} < {yellow_threshold} THEN 'green' WHEN {value_expr} < {red_threshold} THEN 'yellow'
            WHEN {value_expr} >= {red_threshold} THEN 'red' END AS band"""


def _round_trip_csv(query: str, *text_columns: str) -> str:
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in text_columns)
    return f"SELECT * REPLACE ({nullif_exprs}) FROM ({query})"


def _shipment_report(where: str) -> str:
    query = (
        f"SELECT {EVENT_COLUMNS}, is_delayed, processed_at FROM shipments WHERE {where}"
    )
    return _round_trip_csv(
        query, "shipment_id", "vehicle_id", "warehouse_id", "region", "status"
    )


def _export_summary(report_name: str, key_column: str, query: str) -> str:
    return f"""SELECT '{report_name}' AS report, count(*) AS row_count,
        min(nullif({key_column}, '')) AS min_key, max(nullif({key_column}, '')) AS max_key FROM ({query})"""


SHIPMENT_KPIS = f"""
    SELECT count(*) AS total_shipments, {count_where("is_delayed")} AS delayed,
        {percent_where("NOT is_delayed")} AS on_time_rate,
        {mean_of("actual_delivery_hours")} AS avg_delivery_hours
    FROM shipments"""

_SHIPMENT_TILES = f"""(
    WITH totals AS ({SHIPMENT_KPIS})
    {_threshold_tile("avg_delivery_hours", "avg_delivery_hours", 12, 24)} FROM totals
    UNION ALL SELECT 'total_shipments', total_shipments, NULL FROM totals
    UNION ALL SELECT 'total_delayed', delayed, NULL FROM totals
    UNION ALL SELECT 'on_time_rate', on_time_rate, CASE WHEN on_time_rate < 70 THEN 'red'
        WHEN on_time_rate < 90 THEN 'yellow' WHEN on_time_rate >= 90 THEN 'green' END FROM totals
)"""

_FINDING_TILES = f"""(
    {_threshold_tile("critical_risk", _CRITICAL_RISK_COUNT, 5, 10)}
    UNION ALL {_threshold_tile("bottlenecks", _BOTTLENECK_COUNT, 1, 3)}
    UNION ALL {_threshold_tile("active_alerts", _ACTIVE_ALERT_COUNT, 5, 10)}
    UNION ALL {_threshold_tile("sla_violations", _RECENT_VIOLATION_COUNT, 10, 20)}
)"""

KPI_STATUS = f"SELECT * FROM {_SHIPMENT_TILES} UNION ALL SELECT * FROM {_FINDING_TILES}"

STATUS_COUNTS = "SELECT status, count(*) AS shipment_count FROM shipments GROUP BY 1"

REGION_DELAY_SPLIT = f"""
    SELECT region, {count_where("NOT is_delayed")} AS on_time, {count_where("is_delayed")} AS delayed,
        {rank_by("region NULLS LAST")}
    FROM shipments GROUP BY 1"""

DELIVERY_TRENDS = """
    SELECT region, avg(actual_delivery_hours) AS avg_hours,
        avg(estimated_delivery_hours) AS est_hours
    FROM shipments WHERE status = 'delivered' GROUP BY 1"""

HOURLY_VOLUME = f"""
    SELECT strftime({_UTC_EVENT_TIME}, '%H:00') AS hour_label, count(*) AS shipment_count
    FROM shipments WHERE {within_last_day("event_timestamp")} GROUP BY 1"""

MINUTE_TRENDS = f"""
    SELECT date_trunc('minute', event_timestamp) AS minute_start, count(*) AS total_shipments,
        {count_where("is_delayed")} AS delayed,
        {mean_of("actual_delivery_hours")} AS avg_delivery_hours
    FROM shipments WHERE event_timestamp BETWEEN {_WEEK_AGO} AND {STORED_AS_OF} GROUP BY 1"""

KPI_ROLLUP = f"""
    SELECT CASE grouping(region, warehouse_id, created_date)
            WHEN 0 THEN 'day' WHEN 1 THEN 'warehouse' WHEN 3 THEN 'region' ELSE 'total'
        END AS grain,
        region, warehouse_id, created_date, count(*) AS total_shipments,
        {count_where("is_delayed")} AS delayed, {percent_where("NOT is_delayed")} AS on_time_rate,
        {count_where("is_critical")} AS critical_risk, {count_where("has_violated")} AS violating,
        {count_where("has_alert")} AS alerted
    FROM (
        SELECT *, {utc_date("created_at")} AS created_date,
            shipment_id IN (SELECT shipment_id FROM shipment_risk WHERE risk_score >= 80)
                AS is_critical,
            shipment_id IN (SELECT shipment_id FROM sla_violations) AS has_violated,
            shipment_id IN (SELECT shipment_id FROM alerts WHERE NOT resolved) AS has_alert
        FROM shipments
    ) GROUP BY ROLLUP (region, warehouse_id, created_date)"""

OPERATIONS_DASHBOARD_JOB = f"""
    SELECT * FROM {_SHIPMENT_TILES}
    UNION ALL SELECT 'status_counts', count(*), NULL FROM ({STATUS_COUNTS})
    UNION ALL SELECT 'region_delay_split', count(*), NULL FROM ({REGION_DELAY_SPLIT})
    UNION ALL SELECT 'warehouse_analytics', count(*), NULL FROM ({WAREHOUSE_ANALYTICS})
    UNION ALL SELECT 'minute_trends', count(*), NULL FROM ({MINUTE_TRENDS})
    UNION ALL SELECT 'latest_route_performance', count(*), NULL FROM ({LATEST_ROUTE_PERFORMANCE})"""

INTELLIGENCE_DASHBOARD_JOB = f"""
    WITH last_hour AS (
        SELECT strftime({_UTC_EVENT_TIME}, '%H:%M') AS label, is_delayed FROM shipments
        WHERE event_timestamp BETWEEN {STORED_AS_OF} - INTERVAL 1 HOUR AND {STORED_AS_OF}
    )
    SELECT panel, 'all' AS label, amount, band FROM {_FINDING_TILES}
    UNION ALL
    SELECT 'top_delayed_warehouses', warehouse_id, delay_rate, NULL FROM ({TOP_DELAYED_WAREHOUSES})
    UNION ALL SELECT 'minute_total', label, count(*), NULL FROM last_hour GROUP BY 2
    UNION ALL
    SELECT 'minute_delayed', label, {count_where("is_delayed")}, NULL FROM last_hour GROUP BY 2"""

EXECUTIVE_SUMMARY = f"""
    SELECT count(*) AS total_shipments, sum(if(is_delayed, 1, 0))::BIGINT AS delayed_shipments,
        {percent_where("NOT is_delayed")} AS on_time_rate, {_RECENT_VIOLATION_COUNT} AS sla_violations_24h
    FROM shipments"""

EXECUTIVE_KPIS = f"""
    SELECT *, to_json(figures)::VARCHAR AS summary_json FROM (
        SELECT total_shipments, delayed, coalesce(on_time_rate, 0) AS on_time_rate,
            {_CRITICAL_RISK_COUNT} AS critical_risk, {_BOTTLENECK_COUNT} AS bottlenecks,
            {_RECENT_VIOLATION_COUNT} AS sla_violations
        FROM ({SHIPMENT_KPIS})
    ) figures"""

EXECUTIVE_SNAPSHOT = f"""
    SELECT total_shipments, delayed AS delayed_shipments, coalesce(on_time_rate, 0) AS on_time_rate,
        {_CRITICAL_RISK_COUNT} AS critical_risk_shipments, {_BOTTLENECK_COUNT} AS bottleneck_warehouses,
        (SELECT region FROM region_performance r WHERE r.on_time_rate IS NOT NULL
            ORDER BY r.on_time_rate, region LIMIT 1) AS worst_region,
        (SELECT warehouse_id FROM warehouse_health WHERE delay_rate IS NOT NULL
            ORDER BY delay_rate, warehouse_id LIMIT 1) AS top_warehouse,
        {_RECENT_VIOLATION_COUNT} AS sla_violations, {_ACTIVE_ALERT_COUNT} AS active_alerts,
        {STORED_AS_OF} AS calculated_at
    FROM ({SHIPMENT_KPIS})"""

EXECUTIVE_REPORT = f"""
    SELECT 'summary' AS section, unnest(range(1, 10))::INTEGER AS line_no,
        unnest(['Total Shipments', 'Delayed Shipments', 'On Time Rate', 'Critical Risk Shipments',
            'Bottleneck Warehouses', 'Worst Region', 'Top Warehouse', 'Sla Violations',
            'Active Alerts']) AS label,
        unnest([total_shipments::VARCHAR, delayed_shipments::VARCHAR, printf('%.2f', on_time_rate),
            critical_risk_shipments::VARCHAR, bottleneck_warehouses::VARCHAR, worst_region,
            top_warehouse, sla_violations::VARCHAR, active_alerts::VARCHAR]) AS content,
        NULL::VARCHAR AS severity, NULL::TIMESTAMPTZ AS created_at
    FROM ({EXECUTIVE_SNAPSHOT})
    UNION ALL
    SELECT 'alerts', row_rank, alert_type, message, severity, created_at
    FROM ({OPEN_ALERTS_BRIEF})"""

RECENT_SHIPMENTS = f"""
    SELECT {EVENT_COLUMNS}, is_delayed, processed_at,
        {rank_by("event_timestamp DESC NULLS FIRST, shipment_id")}
    FROM shipments WHERE status = 'delivered' AND region = 'north' QUALIFY row_rank <= 100"""

DAILY_BRIEF = f"""
    SELECT shipment_id, status, region, distance_km::DOUBLE AS distance_km, event_timestamp,
        {rank_by("event_timestamp DESC, shipment_id")}
    FROM shipments WHERE {within_last_day("event_timestamp")} QUALIFY row_rank <= 50"""

DAILY_REPORT = _shipment_report(within_last_day("event_timestamp"))

DELAY_REPORT = _shipment_report(f"is_delayed AND event_timestamp > {_WEEK_AGO}")

WAREHOUSE_REPORT = _round_trip_csv(
    """SELECT * REPLACE (
        avg_processing_hours::DOUBLE AS avg_processing_hours, delay_rate::DOUBLE AS delay_rate,
        total_shipments::BIGINT AS total_shipments, volume_ratio::DOUBLE AS volume_ratio
    ) FROM warehouse_health""",
    "warehouse_id",
    "severity",
    "reason",
)

REPORT_EXPORT_JOB = " UNION ALL ".join(
    [
        _export_summary("daily", "shipment_id", DAILY_REPORT),
        _export_summary("daily_brief", "shipment_id", DAILY_BRIEF),
        _export_summary("delays", "shipment_id", DELAY_REPORT),
        _export_summary("warehouse", "warehouse_id", WAREHOUSE_REPORT),
        _export_summary("regional", "region", "SELECT * FROM region_performance"),
        _export_summary("executive", "alert_type", OPEN_ALERTS_BRIEF),
    ]
)
