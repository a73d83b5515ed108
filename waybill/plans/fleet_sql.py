"""DuckDB reference queries for ``fleet``."""

from waybill.plans.base_sql import (
    DELAYED_BY_HOURS,
    DELAYED_BY_STATUS_OR_HOURS,
    FEED_AS_OF,
    HAS_VALID_COORDINATES,
    STORED_AS_OF,
    count_where,
    first_per_shipment,
    utc_date,
)

LATEST_FIRST = "event_timestamp DESC NULLS FIRST, ingest_seq DESC"
_MARKER_COLUMNS = f"""e.shipment_id, latitude, longitude, status, region, warehouse_id,
    distance_km::DOUBLE AS distance_km, {DELAYED_BY_HOURS} AS is_delayed"""

# Label `nodes` by propagating the minimum node ID along `links(node, neighbour)` until convergence.
_CONNECTED_COMPONENTS_CTE = """lowest(node, name) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT l.neighbour, min(changed.name)
    FROM lowest changed JOIN links l USING (node)
    JOIN recurring.lowest known ON known.node = l.neighbour
    WHERE changed.name < known.name GROUP BY 1
)"""

LATEST_POSITIONS = f"SELECT {_MARKER_COLUMNS}, event_timestamp FROM {first_per_shipment(LATEST_FIRST)} e"

FLEET_MAP = f"""
    SELECT {_MARKER_COLUMNS}, if(r.shipment_id IS NULL, 'Low', r.risk_level) AS risk_level
    FROM {first_per_shipment(LATEST_FIRST, "status = 'in_transit'")} e
    LEFT JOIN shipment_risk r ON r.shipment_id = e.shipment_id"""

FLEET_MAP_TILES = f"""
    SELECT tiles_per_degree, floor(latitude * tiles_per_degree)::INTEGER AS tile_y,
        floor(longitude * tiles_per_degree)::INTEGER AS tile_x, count(*) AS shipment_count,
        {count_where("status = 'in_transit'")} AS in_transit,
        {count_where("status = 'delayed'")} AS delayed, {count_where("status = 'delivered'")} AS delivered
    FROM (
        SELECT *, unnest([1, 4, 16]) AS tiles_per_degree
        FROM {first_per_shipment(LATEST_FIRST, f"event_timestamp IS NOT NULL AND {HAS_VALID_COORDINATES}")}
    ) GROUP BY 1, 2, 3"""

VEHICLE_UTILIZATION = f"""
    WITH hauls AS (
        SELECT vehicle_id, shipment_id, epoch_us(min(event_timestamp)) AS begins,
            epoch_us(coalesce(
                min(event_timestamp) FILTER (status = 'delivered'), max(event_timestamp)
            )) AS ends,
            greatest(first(weight_kg ORDER BY ingest_seq), 0) AS kg
        FROM shipment_events
        WHERE vehicle_id IS NOT NULL AND shipment_id IS NOT NULL
            AND event_timestamp >= {STORED_AS_OF} AND event_timestamp < {FEED_AS_OF}
        GROUP BY 1, 2 HAVING begins < ends
    ),
    pieces AS (
        SELECT vehicle_id, shipment_id, kg, DATE '1970-01-01' + day::INTEGER AS work_date,
            greatest(begins, day * 86400000000) AS since,
            least(ends, (day + 1) * 86400000000) AS till
        FROM (
            SELECT *, unnest(range(begins // 86400000000, (ends - 1) // 86400000000 + 1)) AS day
            FROM hauls
        )
    ),
    compared AS (
        SELECT a.vehicle_id, a.work_date, sum(b.kg) FILTER (b.till > a.since) AS aboard,
            a.till - greatest(a.since, max(b.till) FILTER (
                b.since < a.since OR b.shipment_id < a.shipment_id
            )) AS beyond_earlier
        FROM pieces a JOIN pieces b
            ON a.vehicle_id = b.vehicle_id AND a.work_date = b.work_date AND b.since <= a.since
        GROUP BY a.vehicle_id, a.work_date, a.shipment_id, a.since, a.till
    )
    SELECT vehicle_id, work_date, count(*) AS shipment_count,
        sum(greatest(beyond_earlier, 0)) / 3.6e9 AS busy_hours, max(aboard)::DOUBLE AS peak_load_kg
    FROM compared GROUP BY 1, 2"""

DELAY_HOTSPOTS = f"""
    WITH RECURSIVE nodes AS (
        SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS node FROM (
            SELECT floor(latitude * 8)::INTEGER AS cell_y, floor(longitude * 8)::INTEGER AS cell_x,
                count(*) AS event_count, {count_where("status = 'delayed'")} AS delayed_count
            FROM (SELECT DISTINCT * FROM shipment_events WHERE {HAS_VALID_COORDINATES})
            GROUP BY 1, 2 HAVING 5 * delayed_count > event_count
        )
    ),
    links AS (
        SELECT a.node, b.node AS neighbour
        FROM (SELECT *, unnest(range(9)) AS step FROM nodes) a
        JOIN nodes b ON b.cell_y = a.cell_y + step // 3 - 1 AND b.cell_x = a.cell_x + step % 3 - 1
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT c.* EXCLUDE (node), corner.cell_y AS hotspot_y, corner.cell_x AS hotspot_x,
        count(*) OVER hotspot AS hotspot_cells,
        (sum(c.delayed_count) OVER hotspot)::BIGINT AS hotspot_delayed
    FROM nodes c JOIN lowest ON lowest.node = c.node JOIN nodes corner ON corner.node = lowest.name
    WINDOW hotspot AS (PARTITION BY lowest.name)"""

LINKED_DELAY_GROUPS = f"""
    WITH RECURSIVE nodes AS (
        SELECT DISTINCT shipment_id AS node FROM shipment_events
        WHERE shipment_id IS NOT NULL AND {DELAYED_BY_STATUS_OR_HOURS}
    ),
    aboard AS (
        SELECT DISTINCT node,
            min(node) OVER (PARTITION BY vehicle_id, {utc_date("event_timestamp")}) AS neighbour
        FROM shipment_events JOIN nodes ON node = shipment_id
        WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
    ),
    links AS (SELECT * FROM (SELECT * FROM aboard UNION SELECT neighbour, node FROM aboard)),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT node AS shipment_id, name AS group_id, count(*) OVER (PARTITION BY name) AS group_size
    FROM lowest"""
