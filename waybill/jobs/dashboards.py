"""Precomputed tables for the two dashboards, so that viewing them never scans the large tables."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.times import (
    HOUR,
    format_minute_of_day,
    timestamp_literal,
    minute_of_day,
)
from waybill.jobs.reports import compute_kpis
from waybill.operators import (
    alerts,
    executive,
    kpis,
    regions,
    risk,
    routes,
    sla,
    warehouses,
)
from waybill.operators.rows import cross_join_all, union_by_name
from waybill.runtime.concurrency import run_concurrently
from waybill.schemas import (
    ALERTS,
    REGION_PERFORMANCE,
    ROUTE_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.store import Store

Panels = Mapping[str, Callable[[], DataFrame]]


def write_panels(target: Store, panels: Panels) -> dict[str, DataFrame]:
    """Overwrite each panel's ``panel_<name>`` table and return the written tables by panel name."""

    def write_panel(name: str) -> DataFrame:
        df = panels[name]()
        spec = TableSpec.of(f"panel_{name}", df)
        target.replace(spec, df)
        return target.read(spec)

    panel_tables = run_concurrently(
        target.spark, [partial(write_panel, name) for name in panels]
    )
    return dict(zip(panels, panel_tables, strict=True))


def refresh_operations(
    store: Store,
    target: Store,
    start: datetime,
    end: datetime,
    routes_as_of: datetime | None = None,
) -> DataFrame:
    """Write the operations panels and return the banded KPI tiles and each chart's row count.

    The per-minute chart covers ``start`` through ``end``. The route chart shows the latest windows
    before ``routes_as_of``, which defaults to ``end``.
    """
    shipments = store.read(SHIPMENTS)
    panels = write_panels(
        target,
        {
            "operations_tiles": lambda: kpis.unpivot_to_panels(
                kpis.shipment_totals(shipments)
            ),
            "status_counts": lambda: kpis.count_by_status(shipments),
            "region_delay_split": lambda: kpis.delay_split_by_region(shipments),
            "warehouse_analytics": lambda: warehouses.scorecards(shipments),
            "minute_trends": lambda: kpis.minute_series(shipments, start, end),
            "latest_route_performance": lambda: _get_latest_routes(
                store, routes_as_of or end
            ),
        },
    )
    tiles = panels.pop("operations_tiles")
    row_counts = [
        df.selectExpr(f"'{name}' AS panel", "double(count(*)) AS amount")
        for name, df in panels.items()
    ]
    return union_by_name(tiles, *row_counts)


def _get_latest_routes(store: Store, as_of: datetime) -> DataFrame:
    """Return the latest route windows from events, falling back to those written by ingestion."""
    if store.has(SHIPMENT_EVENTS):
        return routes.get_latest_windows(store.read(SHIPMENT_EVENTS), as_of)
    started_windows = store.read(ROUTE_PERFORMANCE).filter(
        col("window_start") < timestamp_literal(as_of)
    )
    return routes.latest_per_region(started_windows)


def refresh_intelligence(store: Store, target: Store, as_of: datetime) -> DataFrame:
    """Write the intelligence panels and return KPI tiles, top warehouses and last-hour counts."""
    shipments = store.read(SHIPMENTS)
    assessments = store.read(SHIPMENT_RISK)
    panels = write_panels(
        target,
        {
            "executive_kpis": lambda: executive.with_summary_json(
                compute_kpis(store, as_of)
            ),
            "risk_distribution": lambda: risk.count_by_level(assessments),
            "active_alerts": lambda: alerts.count_open_alerts(store.read(ALERTS)),
            "high_risk_shipments": lambda: risk.top_risk_shipments(
                assessments, shipments
            ),
            "top_sla_warehouses": lambda: sla.worst_warehouses(
                store.read(SLA_VIOLATIONS), as_of
            ),
            "top_delayed_warehouses": lambda: warehouses.most_delayed(
                store.read(WAREHOUSE_HEALTH)
            ),
            "region_performance": lambda: regions.rank_by_on_time_rate(
                store.read(REGION_PERFORMANCE)
            ),
            "last_hour": lambda: kpis.minute_series(shipments, as_of - HOUR, as_of),
        },
    )
    counts = cross_join_all(
        panels["executive_kpis"].select(
            "critical_risk", "bottlenecks", "sla_violations"
        ),
        panels["active_alerts"].selectExpr(
            "zeroifnull(sum(alert_count)) AS active_alerts"
        ),
    )
    tiles = kpis.unpivot_to_panels(counts).selectExpr(
        "panel", "'all' AS label", "amount", "band"
    )
    top_delayed_warehouses = panels["top_delayed_warehouses"].selectExpr(
        "'top_delayed_warehouses' AS panel",
        "warehouse_id AS label",
        "double(delay_rate) AS amount",
    )
    minute_counts = (
        panels["last_hour"]
        .withColumn("label", format_minute_of_day(minute_of_day("minute_start")))
        .withColumnsRenamed(
            {"total_shipments": "minute_total", "delayed": "minute_delayed"}
        )
        .unpivot("label", ["minute_total", "minute_delayed"], "panel", "amount")
    )
    return union_by_name(tiles, top_delayed_warehouses, minute_counts)
