"""DuckDB reference SQL for the queries in ``risk``."""

from waybill.plans.base_sql import (
    DELAYED_BY_HOURS,
    DELAYED_BY_STATUS_OR_HOURS,
    LAST_EVENTS,
    OVERRUN,
    count_where,
    first_per_shipment,
    percent_where,
    rank_by,
    severity_rank,
    utc_date,
)
from waybill.plans.network_sql import WAREHOUSE_HEALTH_HISTORY

RISK_LEVEL = """CASE WHEN risk_score >= 80 THEN 'Critical' WHEN risk_score >= 60 THEN 'High'
    WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_level"""


def score_events_with_delay_rate(
    enriched_events: str, regions: str = "region_performance"
) -> str:
    """Build a subquery that scores events already joined to their warehouse's ``delay_rate``."""
    return f"""(
        SELECT *,
            least(100, if(long_haul, 30, 0) + if(history, 25, 0) + if(volume, 20, 0)
                + if(late, 35, 0) + if(unrealistic, 25, 0)) AS risk_score,
            {RISK_LEVEL},
            if(risk_score = 0, 'No risk factors detected', concat_ws('; ',
                if(long_haul, 'Long-distance shipment in transit', NULL),
                if(history,
                    printf('Warehouse %s delay rate %.2f%%', warehouse_id, delay_rate), NULL),
                if(volume, 'High volume in north region', NULL),
                if(late, 'Shipment already delayed', NULL),
                if(unrealistic, 'Unrealistic SLA (short time, long distance)', NULL)
            )) AS reason
        FROM (
            SELECT *,
                distance_km > 1000 AND status = 'in_transit' AS long_haul,
                delay_rate > 20 AS history,
                lower(region) = 'north' AND
                    (SELECT r.total_shipments FROM {regions} r WHERE r.region = 'north')
                    > 100 AS volume,
                {DELAYED_BY_HOURS} AS late,
                estimated_delivery_hours < 5 AND distance_km > 800 AS unrealistic
            FROM {enriched_events}
        )
    )"""


def score_events_sql(
    events: str,
    warehouses: str = "warehouse_health",
    regions: str = "region_performance",
) -> str:
    enriched_events = f"""(
        SELECT e.*, w.delay_rate FROM {events} e LEFT JOIN {warehouses} w USING (warehouse_id)
    )"""
    return score_events_with_delay_rate(enriched_events, regions)


RISK_CONTEXT = """
    SELECT ingest_seq, shipment_id, e.warehouse_id, w.delay_rate::DOUBLE AS delay_rate, e.region,
        r.total_shipments::BIGINT AS region_volume, r.on_time_rate::DOUBLE AS region_rate
    FROM shipment_events e
    LEFT JOIN warehouse_health w ON w.warehouse_id = e.warehouse_id
    LEFT JOIN region_performance r ON r.region = lower(e.region)"""

EVENT_RISK_SCORES = f"""
    SELECT ingest_seq, coalesce(shipment_id, 'Unknown') AS shipment_id,
        risk_score, risk_level, reason
    FROM {score_events_sql("shipment_events")}"""

STATIC_RISK_SCORES = f"""
    SELECT shipment_id,
        if(distance_km > 1000 AND status = 'in_transit', 30, 0) + if(is_delayed, 35, 0)
            + if(estimated_delivery_hours < 5 AND distance_km > 800, 25, 0) AS risk_score,
        {RISK_LEVEL}
    FROM shipments"""

RISK_DISTRIBUTION = f"""
    SELECT risk_level, count(*) AS shipment_count, {severity_rank("risk_level")}
    FROM shipment_risk GROUP BY risk_level"""

HIGH_RISK_SHIPMENTS = f"""
    SELECT shipment_id, risk_score, risk_level, reason, region, warehouse_id,
        {rank_by("risk_score DESC, shipment_id")}
    FROM shipment_risk LEFT JOIN shipments USING (shipment_id)
    WHERE risk_score >= 60 QUALIFY row_rank <= 20"""

POINT_IN_TIME_RISK = f"""
    WITH history AS ({WAREHOUSE_HEALTH_HISTORY}),
    rated AS (
        SELECT e.*, h.snapshot_date, coalesce(h.delay_rate, w.delay_rate::DOUBLE) AS delay_rate
        FROM shipment_events e
        LEFT JOIN history h
            ON h.warehouse_id = e.warehouse_id AND h.snapshot_date < {utc_date("e.received_at")}
        LEFT JOIN warehouse_health w ON w.warehouse_id = e.warehouse_id
        QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY h.snapshot_date DESC) = 1
    )
    SELECT ingest_seq, warehouse_id, snapshot_date, delay_rate, risk_score, risk_level
    FROM {score_events_with_delay_rate("rated")}"""

RISK_BACKTEST = f"""
    WITH outcomes AS (
        SELECT shipment_id, ingest_seq, {OVERRUN} > 2 AS violated
        FROM {first_per_shipment("ingest_seq DESC", "status = 'delivered'")}
    ),
    levels AS (
        SELECT risk_level, count(*) AS shipment_count, {count_where("violated")} AS violations
        FROM {score_events_sql(first_per_shipment("ingest_seq", "status = 'in_transit'"))} s
        JOIN outcomes o USING (shipment_id)
        WHERE o.ingest_seq >= s.ingest_seq AND violated IS NOT NULL
        GROUP BY 1
    )
    SELECT *, 100 * violations / shipment_count AS violation_rate,
        100 * violations / nullif(sum(violations) OVER (), 0) AS share_of_violations
    FROM levels"""

DELAY_RULE_COMPARISON = f"""
    SELECT region, count(*) AS shipment_count,
        {count_where("by_ingest")} AS delayed_by_ingest, {count_where("by_rules")} AS delayed_by_rules,
        {count_where("by_ingest != by_rules")} AS disputed,
        {percent_where("NOT by_ingest")} AS ingest_on_time_rate,
        {percent_where("NOT by_rules")} AS rules_on_time_rate,
        {percent_where("status = 'delivered'")} AS delivered_rate
    FROM (
        SELECT *, {DELAYED_BY_STATUS_OR_HOURS} AS by_ingest, {DELAYED_BY_HOURS} AS by_rules
        FROM {LAST_EVENTS}
    ) GROUP BY 1"""
