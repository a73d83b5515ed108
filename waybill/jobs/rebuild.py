"""Full rebuild of every table from the event history, for use after a rule change or data loss."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from waybill.functions.times import timestamp_literal
from waybill.operators.alerts import current_alerts, find_new_alerts
from waybill.operators.regions import performance_updates
from waybill.operators.risk import RULE_INPUTS, as_assessments, score_events
from waybill.operators.shipments import STATE_COLUMNS, shipment_state
from waybill.operators.sla import unlogged_violations
from waybill.operators.warehouses import health_updates, recent_warehouse_metrics
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import materialize
from waybill.schemas import (
    ALERTS,
    REGION_PERFORMANCE,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.store import Store


def rebuild(events: DataFrame, store: Store, as_of: datetime) -> None:
    """Recompute shipments, both snapshots, risk, violations and alerts from ``events``.

    Existing table contents are ignored and overwritten. The warehouse and region snapshots cover
    the 24 hours before ``as_of``, and violations are logged for the full history.
    """
    spark = store.spark
    # Risk is scored on the latest event's raw values. Keep them in a struct to avoid a second pass.
    events_with_inputs = events.withColumn("last_report", struct(*RULE_INPUTS))
    shipments = materialize(
        shipment_state(events_with_inputs, columns=(*STATE_COLUMNS, "last_report"))
    )

    def write_shipments() -> None:
        store.replace(
            SHIPMENTS, shipments.withColumn("processed_at", timestamp_literal(as_of))
        )

    def write_warehouses() -> None:
        store.replace(WAREHOUSE_HEALTH, health_updates(shipments, as_of))

    def compute_scoring_rates() -> DataFrame:
        # Exclude null warehouse IDs so they cannot affect risk at a warehouse named "Unknown".
        shipments_with_warehouse = shipments.filter("warehouse_id IS NOT NULL")
        return materialize(recent_warehouse_metrics(shipments_with_warehouse, as_of))

    def write_regions() -> None:
        empty_history = REGION_PERFORMANCE.empty(spark)
        store.replace(
            REGION_PERFORMANCE, performance_updates(shipments, empty_history, as_of)
        )

    def write_violations() -> None:
        violations = unlogged_violations(
            shipments, SLA_VIOLATIONS.empty(spark), as_of, look_back=None
        )
        store.replace(SLA_VIOLATIONS, violations)

    rates, *_ = run_concurrently(
        spark,
        [
            compute_scoring_rates,
            write_shipments,
            write_warehouses,
            write_regions,
            write_violations,
        ],
    )
    health = store.read(WAREHOUSE_HEALTH)
    performance = store.read(REGION_PERFORMANCE)
    scored = score_events(
        shipments.select("shipment_id", "last_report.*"), rates, performance
    )
    store.replace(SHIPMENT_RISK, as_assessments(scored, as_of))
    alerts = current_alerts(shipments, health, store.read(SHIPMENT_RISK))
    store.replace(ALERTS, find_new_alerts(alerts, ALERTS.empty(spark), as_of))
