"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from waybill.plans.base_sql import (
    HAS_REQUIRED_FIELDS,
    DELAYED_BY_HOURS,
    EVENT_COLUMNS,
    FEED_AS_OF,
    FIRST_EVENTS,
    LAST_EVENTS,
    OVERRUN,
    STORED_AS_OF,
    within_last_day,
    first_per_shipment,
    percent_where,
)
from waybill.plans.network_sql import (
    bottleneck_severity,
    recent_region_metrics,
    recent_warehouse_metrics,
)
from waybill.plans.risk_sql import RISK_LEVEL, score_events_sql
from waybill.plans.service_sql import (
    rate_drop_alerts,
    recent_violations,
    threshold_alerts,
)


def merged_shipments(events: str) -> str:
    """Return SQL for the shipments table after upserting ``events``."""
    return f"""
        SELECT s.* REPLACE (
            if(l.shipment_id IS NULL, s.status, l.status) AS status,
            if(l.shipment_id IS NULL, s.actual_delivery_hours, l.actual_delivery_hours)
                AS actual_delivery_hours,
            if(l.shipment_id IS NULL, s.is_delayed, l.late) AS is_delayed,
            if(l.shipment_id IS NULL, s.processed_at, {FEED_AS_OF}) AS processed_at
        )
        FROM (
            SELECT {EVENT_COLUMNS}, is_delayed, processed_at FROM shipments
            UNION ALL
            SELECT {EVENT_COLUMNS}, NULL, NULL
            FROM {first_per_shipment("ingest_seq", source=events)}
            ANTI JOIN shipments USING (shipment_id)
        ) s
        LEFT JOIN (
            SELECT *, {DELAYED_BY_HOURS} AS late
            FROM {first_per_shipment("ingest_seq DESC", source=events)}
        ) l ON l.shipment_id = s.shipment_id"""


def merged_health(shipments: str, as_of: str) -> str:
    severity = bottleneck_severity("f.total_shipments > 85")
    return f"""
        SELECT f.warehouse_id, {severity} != 'Low' AS bottleneck, {severity} AS severity,
            f.avg_processing_hours, f.delay_rate, f.total_shipments,
            if(s.warehouse_id IS NULL, 100, s.capacity) AS capacity,
            f.total_shipments / 100 AS volume_ratio, {as_of} AS last_checked
        FROM {recent_warehouse_metrics(shipments, as_of)} f
        LEFT JOIN warehouse_health s ON s.warehouse_id = f.warehouse_id
        UNION ALL
        SELECT * EXCLUDE (reason)
        FROM warehouse_health
        ANTI JOIN {recent_warehouse_metrics(shipments, as_of)} USING (warehouse_id)"""


def exclude_open_alerts(alerts: str) -> str:
    dedup_key = "(a.alert_type, a.severity, a.shipment_id, a.warehouse_id, a.region)"
    return f"""(
        SELECT * FROM ({alerts}) c WHERE NOT EXISTS (
            SELECT 1 FROM alerts a
            WHERE NOT a.resolved AND {dedup_key} IS NOT DISTINCT FROM {dedup_key.replace("a.", "c.")}
        )
    )"""


def refresh_findings(shipments: str, risk: str, as_of: str) -> str:
    health = f"({merged_health(shipments, as_of)})"
    regions = recent_region_metrics(shipments, as_of)
    alerts = f"{threshold_alerts(shipments, health, risk)} UNION ALL {rate_drop_alerts(regions)}"
    return f"""
        SELECT 'warehouse' AS finding, warehouse_id AS subject, severity AS label,
            delay_rate AS amount
        FROM {health} SEMI JOIN {recent_warehouse_metrics(shipments, as_of)} USING (warehouse_id)
        UNION ALL SELECT 'region', region, trend, on_time_rate FROM {regions}
        UNION ALL SELECT 'violation', shipment_id, severity, violation_hours
        FROM {recent_violations(shipments, as_of)} ANTI JOIN sla_violations USING (shipment_id)
        UNION ALL
        SELECT alert_type, coalesce(shipment_id, warehouse_id, region, 'all'), severity, NULL
        FROM {exclude_open_alerts(alerts)}"""


UPSERT_SHIPMENTS = merged_shipments(
    f"(SELECT * FROM shipment_events WHERE {HAS_REQUIRED_FIELDS})"
)

UPSERT_RISK = f"""
    SELECT n.shipment_id, n.risk_score, n.risk_level, n.reason,
        if(s.shipment_id IS NULL, {FEED_AS_OF}, s.created_at) AS created_at,
        {FEED_AS_OF} AS updated_at
    FROM {score_events_sql(LAST_EVENTS)} n LEFT JOIN shipment_risk s ON s.shipment_id = n.shipment_id
    UNION ALL
    SELECT * EXCLUDE (rules_triggered)
    FROM shipment_risk ANTI JOIN shipment_events USING (shipment_id)"""

UPSERT_WAREHOUSE_HEALTH = merged_health("shipments", STORED_AS_OF)

UPSERT_REGION_PERFORMANCE = f"""
    SELECT * EXCLUDE (previous_rate, gain), {STORED_AS_OF} AS calculated_at FROM {recent_region_metrics()}
    UNION ALL SELECT * FROM region_performance ANTI JOIN {recent_region_metrics()} USING (region)"""

APPEND_SLA_VIOLATIONS = f"""
    SELECT *, {STORED_AS_OF} AS created_at
    FROM {recent_violations()} ANTI JOIN sla_violations USING (shipment_id)"""

APPEND_ALERTS = f"""
    SELECT *, {STORED_AS_OF} AS created_at, false AS resolved FROM {exclude_open_alerts(threshold_alerts())}"""

_RECOMPUTED_METRICS = f"""(
    SELECT shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours,
        {OVERRUN}::DOUBLE AS delay_hours, is_delayed, NOT is_delayed AS on_time
    FROM shipments
)"""

NEW_DELIVERY_METRICS = f"""
    SELECT *, {STORED_AS_OF} AS processed_at
    FROM {_RECOMPUTED_METRICS} ANTI JOIN delivery_metrics USING (shipment_id)"""

REFRESH_STALE_METRICS = f"""
    SELECT *, 'inserted' AS outcome
    FROM {_RECOMPUTED_METRICS} ANTI JOIN delivery_metrics USING (shipment_id)
    UNION ALL
    SELECT * EXCLUDE (processed_at), 'unchanged'
    FROM delivery_metrics ANTI JOIN shipments USING (shipment_id)
    UNION ALL
    SELECT f.* REPLACE (m.region AS region, m.estimated_delivery_hours AS estimated_delivery_hours),
        if((f.status, f.actual_delivery_hours, f.delay_hours, f.is_delayed, f.on_time)
            IS DISTINCT FROM
            (m.status, m.actual_delivery_hours, m.delay_hours::DOUBLE, m.is_delayed, m.on_time),
            'updated', 'unchanged')
    FROM {_RECOMPUTED_METRICS} f JOIN delivery_metrics m USING (shipment_id)"""

COMPACT_VIOLATION_LOG = """
    SELECT * REPLACE (violation_hours::DOUBLE AS violation_hours),
        count(*) OVER shipment AS times_logged, max(created_at) OVER shipment AS last_logged_at
    FROM sla_violations WINDOW shipment AS (PARTITION BY shipment_id)
    QUALIFY row_number() OVER (shipment ORDER BY created_at NULLS LAST, violation_id) = 1"""

RESOLVE_CLEARED_ALERTS = f"""
    SELECT alert_id, alert_type, if(cleared, true, resolved) AS resolved,
        if(cleared, {STORED_AS_OF}, resolved_at) AS resolved_at, cleared
    FROM (
        SELECT a.*, coalesce(NOT resolved AND (
            alert_type = 'critical_risk' AND risk_score < 80
            OR alert_type = 'warehouse_bottleneck' AND NOT bottleneck
        ), false) AS cleared
        FROM alerts a
        LEFT JOIN shipment_risk USING (shipment_id) LEFT JOIN warehouse_health USING (warehouse_id)
    )"""

INTELLIGENCE_REFRESH_JOB = refresh_findings("shipments", "shipment_risk", STORED_AS_OF)

INTELLIGENCE_REBUILD_JOB = f"""
    WITH recent AS (
        SELECT f.warehouse_id, f.region, l.is_delayed
        FROM {FIRST_EVENTS} f
        JOIN (SELECT *, {DELAYED_BY_HOURS} AS is_delayed FROM {LAST_EVENTS}) l USING (shipment_id)
        WHERE {within_last_day("f.created_at", FEED_AS_OF)}
    ),
    fresh_rates AS (
        SELECT warehouse_id, {percent_where("is_delayed")} AS delay_rate FROM recent GROUP BY 1
    ),
    fresh_volumes AS (SELECT region, count(*) AS total_shipments FROM recent GROUP BY 1)
    SELECT shipment_id, risk_score, risk_level, reason
    FROM {score_events_sql(LAST_EVENTS, "fresh_rates", "fresh_volumes")}"""

ARCHIVE_FINISHED_SHIPMENTS_JOB = f"""
    SELECT ingest_seq,
        if(if(
            shipment_id IS NULL,
            is_old,
            bool_and(is_old) OVER shipment AND bool_or(status = 'delivered') OVER shipment
        ), 'archive', 'live') AS kept_in,
        {EVENT_COLUMNS}, received_at
    FROM (
        SELECT *, received_at < {FEED_AS_OF} - INTERVAL 168 HOUR AS is_old FROM shipment_events
        QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1
    )
    WINDOW shipment AS (PARTITION BY shipment_id)"""


def _check(name: str, source: str, condition: str) -> str:
    failure_condition = f"({condition}) IS NOT TRUE"
    return f"""SELECT '{name}' AS check_name, count(*) AS checked,
        count(*) FILTER (fails) AS failed, {percent_where("fails")} AS failure_rate
        FROM (SELECT {failure_condition} AS fails FROM {source})"""


def _shipment_id_in(source: str) -> str:
    return f"shipment_id IN (SELECT shipment_id FROM {source})"


_VIOLATING_SHIPMENTS = f"shipments WHERE {OVERRUN} > 2"
_LOGGED_VIOLATION_COUNTS = (
    "(SELECT shipment_id, count(*) AS times FROM sla_violations GROUP BY 1)"
)
_CRITICAL_RISK_SHIPMENTS = "shipment_risk WHERE risk_score >= 80"
_ALERTED_SHIPMENTS = """(
    SELECT DISTINCT shipment_id FROM alerts
    WHERE NOT resolved AND alert_type = 'critical_risk' AND shipment_id IS NOT NULL
)"""

TABLE_CONSISTENCY_AUDIT = " UNION ALL ".join(
    [
        _check("flag_matches_hours", "shipments", f"is_delayed = {DELAYED_BY_HOURS}"),
        _check(
            "shipment_has_metrics", "shipments", _shipment_id_in("delivery_metrics")
        ),
        _check(
            "metrics_have_shipment", "delivery_metrics", _shipment_id_in("shipments")
        ),
        _check(
            "metrics_are_current",
            "shipments s JOIN delivery_metrics m USING (shipment_id)",
            """(s.status, s.actual_delivery_hours, s.is_delayed)
                IS NOT DISTINCT FROM (m.status, m.actual_delivery_hours, m.is_delayed)""",
        ),
        _check("shipment_has_risk", "shipments", _shipment_id_in("shipment_risk")),
        _check("risk_has_shipment", "shipment_risk", _shipment_id_in("shipments")),
        _check(
            "level_matches_score",
            f"(SELECT r.risk_level AS stored_level, {RISK_LEVEL} FROM shipment_risk r)",
            "stored_level = risk_level",
        ),
        _check(
            "violation_is_logged",
            _VIOLATING_SHIPMENTS,
            _shipment_id_in("sla_violations"),
        ),
        _check(
            "logged_violation_holds",
            _LOGGED_VIOLATION_COUNTS,
            _shipment_id_in(_VIOLATING_SHIPMENTS),
        ),
        _check("violation_is_logged_once", _LOGGED_VIOLATION_COUNTS, "times = 1"),
        _check(
            "critical_risk_has_alert",
            _CRITICAL_RISK_SHIPMENTS,
            _shipment_id_in(_ALERTED_SHIPMENTS),
        ),
        _check(
            "risk_alert_still_holds",
            _ALERTED_SHIPMENTS,
            _shipment_id_in(_CRITICAL_RISK_SHIPMENTS),
        ),
    ]
)
