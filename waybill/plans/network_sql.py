"""DuckDB reference SQL for the queries in ``network``."""

from waybill.plans.base_sql import (
    DELAYED_BY_HOURS,
    DELAYED_BY_STATUS_OR_HOURS,
    FEED_AS_OF,
    FIRST_EVENTS,
    STORED_AS_OF,
    count_where,
    within_last_day,
    mean_of,
    percent_where,
    rank_by,
    ratio,
    utc_date,
)

# Shipment aggregates, plus the two bottleneck flags that do not depend on capacity.
WAREHOUSE_AGGREGATES = f"""count(*) AS total_shipments, {percent_where("is_delayed")} AS delay_rate,
    coalesce({mean_of("estimated_delivery_hours")}, 0) AS avg_processing_hours,
    100 * {count_where("is_delayed")} > 15 * count(*) AS often_late,
    coalesce(sum(estimated_delivery_hours) > 4 * count(estimated_delivery_hours), false) AS slow"""


def bottleneck_severity(capacity_condition: str) -> str:
    return f"""CASE WHEN often_late THEN 'Critical' WHEN slow THEN 'High'
        WHEN {capacity_condition} THEN 'Medium' ELSE 'Low' END"""


def recent_warehouse_metrics(
    shipments: str = "shipments", as_of: str = STORED_AS_OF
) -> str:
    return f"""(
        SELECT coalesce(warehouse_id, 'Unknown') AS warehouse_id, {WAREHOUSE_AGGREGATES}
        FROM {shipments} WHERE {within_last_day("created_at", as_of)} GROUP BY 1
    )"""


def recent_region_metrics(
    shipments: str = "shipments", as_of: str = STORED_AS_OF
) -> str:
    """Build a subquery of 24-hour metrics by region. ``gain`` is rate change * shipment count."""
    return f"""(
        SELECT f.*, s.on_time_rate AS previous_rate,
            100 * f.delivered - s.on_time_rate * f.total_shipments AS gain,
            CASE WHEN gain > 5 * f.total_shipments THEN 'improving'
                WHEN gain < -5 * f.total_shipments THEN 'declining' ELSE 'stable' END AS trend
        FROM (
            SELECT coalesce(region, 'unknown') AS region, count(*) AS total_shipments,
                {count_where("status = 'delivered'")} AS delivered,
                {count_where("status = 'delayed'")} AS delayed,
                {count_where("status = 'in_transit'")} AS in_transit,
                {percent_where("status = 'delivered'")} AS on_time_rate,
                coalesce({mean_of("nullif(actual_delivery_hours, 0)")}, 0) AS avg_delivery_hours
            FROM {shipments} WHERE {within_last_day("created_at", as_of)} GROUP BY 1
        ) f LEFT JOIN region_performance s USING (region)
    )"""


def route_windows(where: str, events: str = "shipment_events") -> str:
    return f"""
        SELECT region, to_timestamp(floor(epoch_us(event_timestamp) / 3e8) * 300) AS window_start,
            window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS total_shipments,
            {count_where(DELAYED_BY_STATUS_OR_HOURS)} AS delayed_shipments,
            {count_where("status = 'delivered'")} AS delivered_shipments,
            {mean_of("actual_delivery_hours")} AS avg_delivery_hours,
            {mean_of("distance_km::DECIMAL(10, 2)")} AS avg_distance_km,
            {percent_where(f"NOT {DELAYED_BY_STATUS_OR_HOURS}")} AS on_time_rate
        FROM {events} WHERE event_timestamp IS NOT NULL AND {where} GROUP BY 1, 2"""


def _trend(baseline_delivered: str, baseline_total: str) -> str:
    scaled_delta = (
        f"100 * (delivered * {baseline_total} - {baseline_delivered} * total_shipments)"
    )
    return f"""CASE WHEN {scaled_delta} > 5 * total_shipments * {baseline_total} THEN 'improving'
        WHEN {scaled_delta} < -5 * total_shipments * {baseline_total} THEN 'declining' ELSE 'stable' END"""


WAREHOUSE_BOTTLENECKS = f"""
    SELECT warehouse_id, slow OR often_late OR stressed AS bottleneck,
        {bottleneck_severity("stressed")} AS severity,
        if(NOT bottleneck, 'Operating normally', concat_ws('; ',
            if(slow, printf('Avg processing time %.2fh exceeds 4h', avg_processing_hours), NULL),
            if(often_late, printf('Delay rate %.2f%% exceeds 15%%', delay_rate), NULL),
            if(stressed, printf('Volume %d at %d%% capacity',
                total_shipments, 100 * total_shipments // greatest(room, 1)), NULL)
        )) AS reason,
        avg_processing_hours, delay_rate, total_shipments, room AS capacity,
        if(room > 0, {ratio("total_shipments", "room")}, 0) AS volume_ratio
    FROM (
        SELECT f.*, coalesce(capacity, 100) AS room,
            room > 0 AND 100 * f.total_shipments > 85 * room::BIGINT AS stressed
        FROM {recent_warehouse_metrics()} f LEFT JOIN warehouse_health USING (warehouse_id)
    )"""

_RANKED_WAREHOUSES = f"""
    SELECT warehouse_id, total_shipments::BIGINT AS total_shipments,
        delay_rate::DOUBLE AS delay_rate,
        CASE WHEN delay_rate > 20 THEN 'Critical' WHEN delay_rate > 15 THEN 'High'
            WHEN delay_rate > 10 THEN 'Medium' ELSE 'Good' END AS performance_tier,
        {rank_by("delay_rate DESC NULLS FIRST, warehouse_id")}"""

WAREHOUSE_RANKING = f"{_RANKED_WAREHOUSES} FROM {recent_warehouse_metrics()}"

WAREHOUSE_SNAPSHOT_RANKING = f"{_RANKED_WAREHOUSES} FROM warehouse_health"

TOP_DELAYED_WAREHOUSES = f"""
    SELECT warehouse_id, delay_rate::DOUBLE AS delay_rate,
        {rank_by("delay_rate DESC NULLS FIRST, warehouse_id")}
    FROM warehouse_health QUALIFY row_rank <= 10"""

WAREHOUSE_ANALYTICS = f"""
    SELECT warehouse_id, count(*) AS total_shipments, {count_where("is_delayed")} AS delayed,
        {mean_of("distance_km")} AS avg_distance_km, {percent_where("NOT is_delayed")} AS on_time_pct,
        {rank_by("count(*) DESC, warehouse_id NULLS LAST")}
    FROM shipments GROUP BY 1"""

WAREHOUSE_HEALTH_HISTORY = f"""
    SELECT warehouse_id, snapshot_date, total_shipments, delay_rate, avg_processing_hours,
        {bottleneck_severity("total_shipments > 85")} AS severity
    FROM (
        SELECT coalesce(warehouse_id, 'Unknown') AS warehouse_id,
            {utc_date("created_at")} AS snapshot_date, {WAREHOUSE_AGGREGATES}
        FROM (
            SELECT f.*, e.is_delayed
            FROM {FIRST_EVENTS} f
            JOIN (SELECT *, {DELAYED_BY_HOURS} AS is_delayed FROM shipment_events) e
                ON e.shipment_id = f.shipment_id
                AND {utc_date("e.received_at")} <= {utc_date("f.created_at")}
            QUALIFY row_number() OVER (PARTITION BY f.shipment_id ORDER BY e.ingest_seq DESC) = 1
        ) GROUP BY 1, 2
    )"""

BOTTLENECK_EPISODES = f"""
    WITH critical AS (
        SELECT coalesce(warehouse_id, 'Unknown') AS warehouse_id, {utc_date("created_at")} AS day,
            count(*) AS total, {count_where("is_delayed")} AS delayed,
            {percent_where("is_delayed")} AS rate
        FROM shipments WHERE created_at IS NOT NULL GROUP BY 1, 2 HAVING 100 * delayed > 15 * total
    ),
    marked AS (
        SELECT *, lag(day) OVER (PARTITION BY warehouse_id ORDER BY day) IS DISTINCT FROM day - 1
            AS begins
        FROM critical
    ),
    runs AS (
        SELECT *,
            max(day) FILTER (begins) OVER (PARTITION BY warehouse_id ORDER BY day) AS first_date
        FROM marked
    )
    SELECT warehouse_id, first_date, max(day) AS last_date, count(*)::INTEGER AS day_count,
        sum(total)::BIGINT AS total_shipments, sum(delayed)::BIGINT AS delayed_shipments,
        max(rate) AS peak_delay_rate
    FROM runs GROUP BY 1, 2"""

STATUS_TRANSITIONS = """
    WITH starts AS (
        SELECT * FROM (SELECT DISTINCT * FROM shipment_events)
        WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND event_timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY shipment_id ORDER BY event_timestamp, ingest_seq)
        QUALIFY status IS DISTINCT FROM lag(status) OVER w
    ),
    stays AS (
        SELECT warehouse_id, status AS from_status, lead(status) OVER w AS to_status,
            (epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp)) / 3.6e9 AS hours
        FROM starts WINDOW w AS (PARTITION BY shipment_id ORDER BY event_timestamp, ingest_seq)
    )
    SELECT warehouse_id, from_status, to_status, count(*) AS transitions,
        median(hours) AS median_hours, max(hours) AS max_hours
    FROM stays WHERE to_status IS NOT NULL GROUP BY ALL"""

REGIONAL_REPORT = f"""
    SELECT region, total_shipments, delivered, delayed, on_time_rate, trend,
        {rank_by("on_time_rate, region")}
    FROM {recent_region_metrics()}"""

BEST_WORST_REGIONS = f"""
    WITH rates AS (SELECT region, total_shipments, on_time_rate FROM {recent_region_metrics()})
    (SELECT 'best' AS standing, * FROM rates ORDER BY on_time_rate DESC, region LIMIT 1)
    UNION ALL (SELECT 'worst', * FROM rates ORDER BY on_time_rate, region LIMIT 1)"""

DAILY_REGION_METRICS = f"""(
    SELECT *, lag(on_time_rate) OVER w AS previous_rate,
        lag(delivered) OVER w AS previous_delivered, lag(total_shipments) OVER w AS previous_total,
        first(delivered) OVER w AS first_delivered, first(total_shipments) OVER w AS first_total
    FROM (
        SELECT coalesce(region, 'unknown') AS region, {utc_date("created_at")} AS created_date,
            count(*) AS total_shipments, {count_where("status = 'delivered'")} AS delivered,
            {percent_where("status = 'delivered'")} AS on_time_rate
        FROM shipments WHERE created_at IS NOT NULL GROUP BY 1, 2
    ) WINDOW w AS (PARTITION BY region ORDER BY created_date)
)"""

REGION_TREND = f"""
    SELECT region, created_date, total_shipments, on_time_rate, previous_rate,
        {_trend("previous_delivered", "previous_total")} AS trend,
        {_trend("first_delivered", "first_total")} AS trend_since_first
    FROM {DAILY_REGION_METRICS}"""

DAILY_STATUS_BACKLOG = f"""
    SELECT snapshot_date, region, status, count(*) AS shipment_count
    FROM (
        SELECT snapshot_date, arg_min_null(region, ingest_seq) AS region,
            arg_max_null(status, ingest_seq) AS status
        FROM (SELECT DATE '2025-03-15' + range::INTEGER AS snapshot_date FROM range(14))
        JOIN shipment_events ON {utc_date("received_at")} <= snapshot_date
        WHERE shipment_id IS NOT NULL GROUP BY snapshot_date, shipment_id
    ) GROUP BY ALL"""

ROUTE_PERFORMANCE = route_windows("true")

LATEST_ROUTE_PERFORMANCE = f"""
    SELECT region, window_start, total_shipments, on_time_rate
    FROM ({route_windows(f"event_timestamp < {FEED_AS_OF}")})
    QUALIFY window_start = max(window_start) OVER (PARTITION BY region)"""
