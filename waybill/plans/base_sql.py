"""SQL fragments shared by the DuckDB reference queries used to test the named queries.

The reference queries favour readability over performance and share no code with the operators.
"""

STORED_AS_OF = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
FEED_AS_OF = "TIMESTAMPTZ '2025-03-29 00:00:00+00'"

OVERRUN = "(actual_delivery_hours::BIGINT - estimated_delivery_hours)"
DELAYED_BY_STATUS_OR_HOURS = f"coalesce(status = 'delayed' OR {OVERRUN} > 2, false)"
DELAYED_BY_HOURS = f"coalesce(estimated_delivery_hours != 0 AND {OVERRUN} > 2, false)"
HAS_REQUIRED_FIELDS = (
    "(shipment_id IS NOT NULL AND vehicle_id IS NOT NULL AND status IS NOT NULL)"
)
HAS_VALID_COORDINATES = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)

EVENT_COLUMNS = """shipment_id, vehicle_id, warehouse_id, region, latitude, longitude, status,
    weight_kg::DOUBLE AS weight_kg, distance_km::DOUBLE AS distance_km, created_at,
    estimated_delivery_hours, actual_delivery_hours, event_timestamp"""


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to two decimals (half away from zero) in integer arithmetic."""
    scaled = f"(abs({numerator}) * 100)::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return (
        f"(sign({numerator}) * ((2 * {scaled} + {divisor}) // (2 * {divisor})) / 100)"
    )


def percent_where(condition: str) -> str:
    return ratio(f"100 * {count_where(condition)}", "count(*)")


def mean_of(expr: str) -> str:
    return ratio(f"sum({expr})", f"count({expr})")


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def within_last_day(timestamp: str, as_of: str = STORED_AS_OF) -> str:
    return f"{timestamp} > {as_of} - INTERVAL 24 HOUR"


def rank_by(order_by: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_by}))::INTEGER AS row_rank"


def severity_rank(severity: str) -> str:
    return f"""CASE {severity} WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
        ELSE 4 END AS severity_rank"""


def first_per_shipment(
    order_by: str, where: str = "true", source: str = "shipment_events"
) -> str:
    """Build a subquery that selects each shipment's first matching row in the given order."""
    return f"""(SELECT * FROM {source} WHERE shipment_id IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {order_by}) = 1)"""


FIRST_EVENTS = first_per_shipment("ingest_seq")
LAST_EVENTS = first_per_shipment("ingest_seq DESC")
