"""Register session-scoped tables, views and functions for use in Spark SQL."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas
from waybill.functions.grades import RISK_LEVELS
from waybill.operators import alerts, risk, sla, warehouses
from waybill.sources.store import Store
from waybill.streaming import consumers, firsts, overdue, trackers

TABLES = (
    *schemas.CORE_TABLES,
    consumers.REFRESH_FINDINGS,
    firsts.CRITICAL_RISK_ALERTS,
    overdue.OVERDUE_SHIPMENTS,
    trackers.IN_TOLERANCE_ROUTE_PERFORMANCE,
    trackers.TRANSIT_TIMES,
    trackers.OUT_OF_TOLERANCE_EVENTS,
    trackers.VEHICLE_POSITIONS,
    trackers.WAREHOUSE_LOAD,
)

VIEWS: dict[str, Callable[[Store, datetime], DataFrame]] = {
    "v_risk_distribution": lambda store, _: risk.count_by_level(
        store.read(schemas.SHIPMENT_RISK)
    ),
    "v_warehouse_ranking": lambda store, as_of: warehouses.rank_by_delay_rate(
        warehouses.recent_warehouse_metrics(store.read(schemas.SHIPMENTS), as_of)
    ),
    "v_warehouse_snapshot_ranking": lambda store, _: warehouses.rank_by_delay_rate(
        store.read(schemas.WAREHOUSE_HEALTH)
    ),
    "v_active_alerts": lambda store, _: alerts.count_open_alerts(
        store.read(schemas.ALERTS)
    ),
    "v_sla_summary": lambda store, as_of: sla.recent_summary(
        store.read(schemas.SLA_VIOLATIONS), as_of
    ),
}


def register_view(store: Store, view_name: str, as_of: datetime) -> DataFrame:
    """Register an entry of ``VIEWS`` as a temporary view and return its DataFrame."""
    VIEWS[view_name](store, as_of).createOrReplaceTempView(view_name)
    return store.spark.table(view_name)


def register_functions(spark: SparkSession) -> None:
    """Register the SQL functions ``calculate_risk_score`` and ``get_risk_level``.

    Their bodies are generated from the rules that the operators use, and Spark inlines them.
    """
    score_expr = " + ".join(
        f"if({rule.condition}, {rule.points}, 0)" for rule in risk.STATIC_RULES
    )
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION calculate_risk_score(
                distance_km DOUBLE, status STRING, estimated_delivery_hours INT, is_delayed BOOLEAN
            ) RETURNS INT RETURN least({score_expr}, {risk.MAX_RISK_SCORE})""")
    when_clauses = " ".join(
        f"WHEN score >= {threshold} THEN '{level}'"
        for threshold, level in RISK_LEVELS.steps
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION get_risk_level(score INT)
            RETURNS STRING RETURN CASE {when_clauses} ELSE '{RISK_LEVELS.lowest}' END"""
    )


def register_all(store: Store, as_of: datetime) -> None:
    """Register each existing table as a temp view of that name, plus all views and functions."""
    for spec in TABLES:
        if store.has(spec):
            has_retractions = spec is overdue.OVERDUE_SHIPMENTS
            df = (
                overdue.overdue_shipments(store)
                if has_retractions
                else store.read(spec)
            )
            df.createOrReplaceTempView(spec.name)
    for view_name in VIEWS:
        register_view(store, view_name, as_of)
    register_functions(store.spark)
