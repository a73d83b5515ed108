"""DuckDB reference queries for ``feeds``."""

from waybill.plans.base_sql import (
    HAS_REQUIRED_FIELDS,
    DELAYED_BY_HOURS,
    DELAYED_BY_STATUS_OR_HOURS,
    EVENT_COLUMNS,
    FEED_AS_OF,
    HAS_VALID_COORDINATES,
    OVERRUN,
    count_where,
    first_per_shipment,
    utc_date,
)


def _json_string(field: str) -> str:
    return f"(body ->> '{field}') AS {field}"


def _json_double(field: str) -> str:
    return f"""CASE WHEN json_type(body, '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '{field}' AS DOUBLE) END AS {field}"""


def _json_integer(field: str) -> str:
    return f"""CASE WHEN json_type(body, '{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '{field}' AS INTEGER) END AS {field}"""


def _json_timestamp(field: str) -> str:
    raw_value = f"(body ->> '{field}')"
    naive_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE
        WHEN regexp_full_match({raw_value}, '{naive_pattern}') THEN {raw_value} || 'Z'
        WHEN regexp_full_match({raw_value}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {raw_value}
    END AS TIMESTAMPTZ)"""


def _rounded(field: str) -> str:
    return f"coalesce(round(try_cast({field}::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, {field})"


def _failed_field(field: str, condition: str) -> str:
    return f"CASE WHEN {condition} THEN '{field}' END"


DECODED = f"""(
    SELECT message_seq, body, body IS NOT NULL AS well_formed,
        {_json_string("shipment_id")}, {_json_string("vehicle_id")}, {_json_string("warehouse_id")}, {_json_string("region")},
        {_json_double("latitude")}, {_json_double("longitude")}, {_json_string("status")},
        {_json_double("weight_kg")}, {_json_double("distance_km")}, {_json_timestamp("created_at")} AS created_at,
        {_json_integer("estimated_delivery_hours")}, {_json_integer("actual_delivery_hours")},
        {_json_timestamp("timestamp")} AS event_timestamp
    FROM (
        SELECT message_seq, try_cast(payload AS JSON) AS document,
            CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body
        FROM shipment_messages
    )
)"""

CHECKED = f"""(
    SELECT *, CASE WHEN NOT well_formed THEN 'payload' ELSE concat_ws(',',
        {_failed_field("shipment_id", "shipment_id IS NULL OR length(shipment_id) > 20")},
        {_failed_field("vehicle_id", "vehicle_id IS NULL OR length(vehicle_id) > 20")},
        {_failed_field("warehouse_id", "length(warehouse_id) > 20")},
        {_failed_field("region", "length(region) > 50")},
        {_failed_field("status", "status IS NULL OR length(status) > 20")},
        {_failed_field("weight_kg", "abs(weight_kg) >= 1e8")},
        {_failed_field("distance_km", "abs(distance_km) >= 1e8")}
    ) END AS failed_fields, failed_fields = '' AS accepted
    FROM (
        SELECT * REPLACE (
            {_rounded("weight_kg")} AS weight_kg, {_rounded("distance_km")} AS distance_km
        ) FROM {DECODED}
    )
)"""

NORMALIZED = f"""(
    SELECT * REPLACE (
        if(json_exists(body, 'estimated_delivery_hours'), estimated_delivery_hours, 0)
            AS estimated_delivery_hours,
        coalesce(event_timestamp, {FEED_AS_OF}) AS event_timestamp,
        if((body ->> 'created_at') != '', coalesce(created_at, {FEED_AS_OF}), NULL) AS created_at
    ), message_seq AS ingest_seq
    FROM {CHECKED} WHERE well_formed
)"""

PARSE_MESSAGES = f"SELECT message_seq, well_formed, {EVENT_COLUMNS} FROM {DECODED}"

VALIDATE_MESSAGES = f"SELECT message_seq, accepted, failed_fields FROM {CHECKED}"

NORMALIZE_MESSAGES = f"""
    SELECT message_seq, {EVENT_COLUMNS}, {DELAYED_BY_HOURS} AS is_delayed FROM {NORMALIZED}"""

ENRICH_DELAYS = f"""
    SELECT ingest_seq, shipment_id, status, {OVERRUN}::DOUBLE AS delay_hours,
        {DELAYED_BY_STATUS_OR_HOURS} AS is_delayed, NOT is_delayed AS on_time
    FROM shipment_events"""

DELIVERY_METRICS = f"""
    SELECT shipment_id, region, status, estimated_delivery_hours, actual_delivery_hours,
        {OVERRUN}::DOUBLE AS delay_hours, {DELAYED_BY_STATUS_OR_HOURS} AS is_delayed,
        NOT is_delayed AS on_time, received_at AS processed_at
    FROM {first_per_shipment("ingest_seq", "status IN ('delivered', 'delayed')")}"""

APPEND_EVENT_LOG = f"""
    SELECT {utc_date("event_timestamp")} AS event_date, count(*) AS event_count,
        {count_where(DELAYED_BY_STATUS_OR_HOURS)} AS delayed_count,
        count(DISTINCT shipment_id) AS shipment_count,
        min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
    FROM (SELECT DISTINCT * FROM shipment_events WHERE {HAS_REQUIRED_FIELDS})
    GROUP BY 1"""

FEED_QUALITY_PROFILE = f"""
    WITH distinct_events AS (SELECT *, count(*) AS copies FROM shipment_events GROUP BY ALL),
    compared AS (
        SELECT *, max(event_timestamp) OVER (
            PARTITION BY shipment_id ORDER BY ingest_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
        FROM distinct_events
    )
    SELECT {utc_date("received_at")} AS received_date, count(*) AS event_count,
        sum(copies - 1)::BIGINT AS replayed_rows,
        {count_where(f"NOT {HAS_REQUIRED_FIELDS}")} AS missing_required,
        {count_where("status NOT IN ('created', 'in_transit', 'delayed', 'delivered')")} AS odd_status,
        {count_where(f"{HAS_VALID_COORDINATES} IS NOT TRUE")} AS bad_position,
        {count_where("event_timestamp IS NULL")} AS no_event_time,
        {count_where("received_at > event_timestamp + INTERVAL 10 MINUTE")} AS late_events,
        {count_where("received_at < event_timestamp")} AS future_events,
        {count_where("shipment_id IS NOT NULL AND event_timestamp < newest_before")} AS out_of_order
    FROM compared GROUP BY 1"""

APPROX_CHATTY_SHIPMENTS = """
    SELECT shipment_id, count(*) AS event_count,
        (SELECT count(shipment_id) FROM shipment_events) AS total_events
    FROM shipment_events WHERE shipment_id IS NOT NULL
    GROUP BY 1 HAVING count(*) * 500 >= (SELECT count(shipment_id) FROM shipment_events)"""
