"""DuckDB SQL equivalents of the final results of the queries in ``streams``."""

from waybill.plans.base_sql import (
    DELAYED_BY_STATUS_OR_HOURS,
    EVENT_COLUMNS,
    FEED_AS_OF,
    FIRST_EVENTS,
    HAS_VALID_COORDINATES,
    count_where,
    first_per_shipment,
)
from waybill.plans.feeds_sql import CHECKED, DELIVERY_METRICS, NORMALIZED
from waybill.plans.fleet_sql import LATEST_FIRST
from waybill.plans.network_sql import route_windows
from waybill.plans.risk_sql import score_events_sql
from waybill.plans.upkeep_sql import (
    INTELLIGENCE_REBUILD_JOB,
    merged_shipments,
    refresh_findings,
)

_WITH_ACCEPTED = (
    f"WITH kept AS MATERIALIZED (SELECT * FROM {NORMALIZED} WHERE accepted)"
)
_HAS_EVENT_TIMESTAMP = "event_timestamp IS NOT NULL"

STREAM_INGEST_JOB = f"""
    SELECT message_seq, {EVENT_COLUMNS}, {DELAYED_BY_STATUS_OR_HOURS} AS is_delayed
    FROM {CHECKED} WHERE accepted"""

INGEST_AND_QUERY_JOB = f"""
    WITH shipment_events AS MATERIALIZED (
        SELECT message_seq AS ingest_seq, {EVENT_COLUMNS}, m.received_at
        FROM ({STREAM_INGEST_JOB}) JOIN shipment_messages m USING (message_seq)
    ),
    heard AS (
        SELECT shipment_id, count(*) AS event_count, max(received_at) AS last_received_at
        FROM shipment_events GROUP BY 1
    )
    SELECT shipment_id, latitude, longitude, status, e.region, warehouse_id, event_timestamp,
        {DELAYED_BY_STATUS_OR_HOURS} AS is_delayed, on_time_rate AS window_on_time_rate,
        risk_score, risk_level, event_count, last_received_at
    FROM {first_per_shipment(LATEST_FIRST)} e
    JOIN heard USING (shipment_id)
    JOIN ({INTELLIGENCE_REBUILD_JOB}) USING (shipment_id)
    LEFT JOIN ({route_windows("true")}) w ON w.region IS NOT DISTINCT FROM e.region
        AND window_start <= event_timestamp AND event_timestamp < window_end"""

STREAM_INGEST_RESTART = f"""
    WITH log AS MATERIALIZED ({STREAM_INGEST_JOB}),
    metrics AS {first_per_shipment("message_seq", "status IN ('delivered', 'delayed')", "log")}
    SELECT region, count(*) AS log_rows, {count_where("is_delayed")} AS log_delayed,
        {count_where("message_seq IN (SELECT message_seq FROM metrics)")} AS metric_rows,
        count(DISTINCT floor(epoch_us(event_timestamp) / 3e8)) AS window_rows,
        count(event_timestamp) AS window_events
    FROM log GROUP BY 1"""

SHIPMENT_STATE_JOB = f"""
    {_WITH_ACCEPTED} SELECT * EXCLUDE (processed_at) FROM ({merged_shipments("kept")})"""

INTELLIGENCE_JOB = f"""
    {_WITH_ACCEPTED},
    state AS MATERIALIZED ({merged_shipments("kept")}),
    assessments AS (
        SELECT shipment_id, risk_score
        FROM {score_events_sql(first_per_shipment("ingest_seq DESC", source="kept"))}
        UNION ALL
        SELECT shipment_id, risk_score FROM shipment_risk ANTI JOIN kept USING (shipment_id)
    )
    {refresh_findings("state", "assessments", FEED_AS_OF)}"""

STREAM_ROUTE_PERFORMANCE = route_windows(
    "received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 10 MINUTE"
)

STREAM_DELIVERY_METRICS = f"""
    SELECT * EXCLUDE (processed_at)
    FROM ({DELIVERY_METRICS}) ANTI JOIN delivery_metrics USING (shipment_id)"""

STREAM_CRITICAL_RISK_ALERTS = f"""
    SELECT shipment_id, ingest_seq, risk_score, 'critical_risk' AS alert_type,
        'Critical' AS severity,
        printf('Shipment %s has critical risk score: %d', shipment_id, risk_score) AS message,
        received_at AS created_at
    FROM {first_per_shipment("ingest_seq", "risk_score >= 80", score_events_sql("shipment_events"))}"""

STREAM_DROP_RESENDS = f"""
    SELECT ingest_seq, {EVENT_COLUMNS}, received_at FROM shipment_events
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status,
            weight_kg, distance_km, created_at, estimated_delivery_hours, actual_delivery_hours,
            event_timestamp
        ORDER BY ingest_seq
    ) = 1"""

STREAM_VEHICLE_POSITIONS = f"""
    SELECT vehicle_id, latitude, longitude, event_timestamp, shipment_id, status, region, ingest_seq
    FROM shipment_events
    WHERE vehicle_id IS NOT NULL AND {HAS_VALID_COORDINATES} AND event_timestamp <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY event_timestamp DESC, ingest_seq DESC
    ) = 1"""

STREAM_WAREHOUSE_LOAD = f"""
    SELECT warehouse_id, to_timestamp(hour * 3600) AS window_start,
        to_timestamp((hour + 24) * 3600) AS window_end, count(*) AS total_shipments, capacity,
        if(capacity > 0, count(*) / greatest(capacity, 1), 0) AS volume_ratio,
        capacity > 0 AND 100 * count(*) > 85 * capacity::BIGINT AS stressed
    FROM (
        SELECT coalesce(f.warehouse_id, 'Unknown') AS warehouse_id,
            coalesce(w.capacity, 100) AS capacity,
            floor(epoch_us(received_at) / 3.6e9) - unnest(range(24)) AS hour
        FROM {FIRST_EVENTS} f
        LEFT JOIN warehouse_health w ON w.warehouse_id = coalesce(f.warehouse_id, 'Unknown')
    ) GROUP BY warehouse_id, hour, capacity"""

STREAM_TRANSIT_TIMES = f"""
    SELECT shipment_id, s.warehouse_id, s.event_timestamp AS started_at,
        e.event_timestamp AS delivered_at,
        (epoch_us(delivered_at) - epoch_us(started_at)) / 3.6e9 AS transit_hours,
        e.actual_delivery_hours AS reported_hours,
        abs(transit_hours - reported_hours) > 2 AS mismatch
    FROM {first_per_shipment("ingest_seq", f"status = 'created' AND {_HAS_EVENT_TIMESTAMP}")} s
    JOIN {first_per_shipment("ingest_seq", f"status = 'delivered' AND {_HAS_EVENT_TIMESTAMP}")} e
        USING (shipment_id)"""

STREAM_OVERDUE_SHIPMENTS = f"""
    SELECT shipment_id, warehouse_id,
        created_at + to_hours(estimated_delivery_hours::BIGINT + 2) AS deadline,
        delivery_received_at
    FROM {FIRST_EVENTS} LEFT JOIN (
        SELECT shipment_id, min(received_at) AS delivery_received_at
        FROM shipment_events WHERE status = 'delivered' GROUP BY 1
    ) USING (shipment_id)
    WHERE deadline < (SELECT max(received_at) FROM shipment_events)
        AND (delivery_received_at <= deadline) IS NOT TRUE"""
