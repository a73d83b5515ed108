"""Scheduled refresh of warehouse health, region performance, SLA violations and alerts.

Each step derives its writes from the current table state, so the job is idempotent: rerunning it
after a partial failure completes the refresh without logging duplicates.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.times import DAY, timestamp_literal, utc_date
from waybill.operators.alerts import current_alerts, find_new_alerts
from waybill.operators.metrics import missing_metrics
from waybill.operators.regions import performance_updates
from waybill.operators.rows import upsert_by_key, union_by_name
from waybill.operators.sla import VIOLATION_INPUTS, unlogged_violations
from waybill.operators.warehouses import (
    DEFAULT_LIMITS,
    BottleneckLimits,
    health_updates,
)
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import cached, materialize
from waybill.schemas import (
    ALERTS,
    DELIVERY_METRICS,
    REGION_PERFORMANCE,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.store import Store

ASSESSMENT_COLUMNS = (*VIOLATION_INPUTS, "status", "is_delayed", "created_at")


class PendingWrites(NamedTuple):
    """Shipments (including their date column) and risk scores not yet written to the store."""

    shipments: DataFrame
    risk: DataFrame

    def shipments_since(self, start: datetime) -> DataFrame:
        time_col, date_col = SHIPMENTS.dated_by
        pruned_df = self.shipments.filter(
            col(date_col) >= utc_date(timestamp_literal(start))
        )
        return pruned_df.filter(col(time_col) > timestamp_literal(start))


def refresh(
    store: Store,
    as_of: datetime,
    look_back: timedelta = DAY,
    limits: BottleneckLimits = DEFAULT_LIMITS,
    since: datetime | None = None,
    pending: PendingWrites | None = None,
) -> DataFrame:
    """Run one refresh and return each written row as ``finding, subject, label, amount``.

    ``since`` is the arrival time of the earliest message that no refresh has processed. The
    violation look-back is measured from it, so a shipment cannot age out of the window unchecked
    between refreshes. If given, ``pending`` is used instead of the stored shipments and risk.

    Recent shipments are read once, and the first three steps run concurrently. Alerts run last
    because they read the refreshed snapshots.
    """
    start = min(since or as_of, as_of) - look_back
    shipments = (
        pending.shipments_since(start)
        if pending
        else store.read_since(SHIPMENTS, start)
    )
    with cached(shipments.select(*ASSESSMENT_COLUMNS)) as (recent_df, _):
        warehouses, regions, violations = run_concurrently(
            store.spark,
            [
                lambda: refresh_warehouses(store, recent_df, as_of, look_back, limits),
                lambda: refresh_regions(store, recent_df, as_of, look_back),
                lambda: log_violations(store, recent_df, as_of, as_of - start),
            ],
        )
    alerts = raise_alerts(store, as_of, regions, pending)
    findings = (
        warehouses.selectExpr(
            "'warehouse'", "warehouse_id", "severity", "double(delay_rate)"
        ),
        regions.selectExpr("'region'", "region", "trend", "double(on_time_rate)"),
        violations.selectExpr(
            "'violation'", "shipment_id", "severity", "double(violation_hours)"
        ),
        alerts.selectExpr(
            "alert_type",
            "coalesce(shipment_id, warehouse_id, region, 'all')",
            "severity",
            "NULL",
        ),
    )
    return union_by_name(
        *(df.toDF("finding", "subject", "label", "amount") for df in findings)
    )


def refresh_warehouses(
    store: Store,
    shipments: DataFrame,
    as_of: datetime,
    look_back: timedelta = DAY,
    limits: BottleneckLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Upsert health metrics for warehouses with recent shipments and return the updated rows."""
    updates_df = health_updates(shipments, as_of, look_back, limits)
    return _merge_snapshot(store, WAREHOUSE_HEALTH, updates_df)


def refresh_regions(
    store: Store, shipments: DataFrame, as_of: datetime, look_back: timedelta = DAY
) -> DataFrame:
    """Upsert performance metrics for regions with recent shipments and return the updated rows."""
    existing_df = store.read(REGION_PERFORMANCE)
    updates_df = performance_updates(shipments, existing_df, as_of, look_back)
    return _merge_snapshot(store, REGION_PERFORMANCE, updates_df)


def log_violations(
    store: Store, shipments: DataFrame, as_of: datetime, look_back: timedelta = DAY
) -> DataFrame:
    """Append unlogged SLA violations for recent shipments and return the new rows."""
    logged_df = store.read(SLA_VIOLATIONS)
    unlogged_df = unlogged_violations(shipments, logged_df, as_of, look_back)
    return _materialize_and_append(store, SLA_VIOLATIONS, unlogged_df)


def raise_alerts(
    store: Store,
    as_of: datetime,
    region_updates: DataFrame | None = None,
    pending: PendingWrites | None = None,
) -> DataFrame:
    """Append alerts that are not already open and return the new rows."""
    shipments, risk = pending or map(store.read, (SHIPMENTS, SHIPMENT_RISK))
    health = store.read(WAREHOUSE_HEALTH)
    # Materialize the union so that each alert type does not scan the alert log separately.
    alerts = materialize(current_alerts(shipments, health, risk, region_updates))
    return _materialize_and_append(
        store, ALERTS, find_new_alerts(alerts, store.read(ALERTS), as_of)
    )


def backfill_delivery_metrics(store: Store, as_of: datetime) -> DataFrame:
    """Backfill delivery metrics for shipments that have none and return the new rows."""
    missing_df = missing_metrics(
        store.read(SHIPMENTS), store.read(DELIVERY_METRICS), as_of
    )
    return _materialize_and_append(store, DELIVERY_METRICS, missing_df)


def _merge_snapshot(store: Store, spec: TableSpec, updates_df: DataFrame) -> DataFrame:
    """Upsert into a snapshot with a full overwrite, keeping it compact for broadcast lookups."""
    updates_df = materialize(updates_df)
    store.replace(spec, upsert_by_key(store.read(spec), updates_df, spec))
    return updates_df


def _materialize_and_append(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Append rows derived from the target table, materializing them before the table changes."""
    df = materialize(df)
    if not df.isEmpty():
        store.append(spec, df)
    return df
