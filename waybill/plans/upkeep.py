"""Table maintenance queries: upserts, appends, refreshes and rebuilds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import WEEK
from waybill.jobs import refresh
from waybill.jobs.event_log import archive_completed_shipments
from waybill.jobs.rebuild import rebuild
from waybill.operators.alerts import resolve_cleared
from waybill.operators.audit import audit_tables
from waybill.operators.metrics import refreshed_metrics
from waybill.operators.risk import risk_updates
from waybill.operators.rows import first_per_key, union_by_name
from waybill.operators.shipments import (
    has_required_fields,
    shipment_updates,
    with_delays,
)
from waybill.operators.sla import first_detections
from waybill.plans.base import (
    FEED_AS_OF,
    STORED_AS_OF,
    empty_store,
    named_query,
    working_store,
)
from waybill.schemas import (
    ALERTS,
    DELIVERY_METRICS,
    EVENT_FIELDS,
    EVENT_LOG,
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    TREND_BASELINE_COLUMNS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.folders import FolderStore, read_table, read_tables


@named_query
def upsert_shipments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert events into the shipments table, updating only the mutable columns."""
    store = working_store(spark, data_dir, out_dir)
    events_df = read_table(spark, data_dir, SHIPMENT_EVENTS).filter(
        has_required_fields()
    )
    store.upsert(SHIPMENTS, shipment_updates(events_df, as_of))
    return store.read(SHIPMENTS)


@named_query
def upsert_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rescore every shipment that has events and upsert the results into the risk table."""
    store = working_store(spark, data_dir, out_dir)
    events_df = read_table(spark, data_dir, SHIPMENT_EVENTS)
    snapshots = store.read(WAREHOUSE_HEALTH), store.read(REGION_PERFORMANCE)
    store.upsert(SHIPMENT_RISK, risk_updates(events_df, *snapshots, as_of))
    return store.read(SHIPMENT_RISK).drop("rules_triggered")


@named_query
def upsert_warehouse_health(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute warehouse health from the last day's shipments and upsert the results."""
    store = working_store(spark, data_dir, out_dir)
    refresh.refresh_warehouses(store, store.read(SHIPMENTS), as_of)
    return store.read(WAREHOUSE_HEALTH).drop("reason")


@named_query
def upsert_region_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute region performance from the last day's shipments and upsert the results."""
    store = working_store(spark, data_dir, out_dir)
    refresh.refresh_regions(store, store.read(SHIPMENTS), as_of)
    return store.read(REGION_PERFORMANCE).drop(*TREND_BASELINE_COLUMNS)


@named_query
def append_sla_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the last day's SLA violations that are not already logged, and return the new rows."""
    store = working_store(spark, data_dir, out_dir)
    return refresh.log_violations(store, store.read(SHIPMENTS), as_of).drop(
        "violation_id"
    )


@named_query
def append_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Append delay, bottleneck and risk alerts unless already open, and return the new rows."""
    store = working_store(spark, data_dir, out_dir)
    return refresh.raise_alerts(store, as_of).drop("alert_id", "resolved_at")


@named_query
def new_delivery_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill delivery metrics for shipments that have none, and return the new rows."""
    return refresh.backfill_delivery_metrics(
        working_store(spark, data_dir, out_dir), as_of
    )


@named_query
def refresh_stale_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync delivery metrics with the shipments table and return each row with its merge outcome."""
    store = working_store(spark, data_dir, out_dir)
    merged_df = refreshed_metrics(
        store.read(SHIPMENTS), store.read(DELIVERY_METRICS), as_of
    )
    return _overwrite_and_read(store, DELIVERY_METRICS, merged_df).drop("processed_at")


@named_query
def compact_violation_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the violation log, keeping each shipment's first detection."""
    store = working_store(spark, data_dir, out_dir)
    return _overwrite_and_read(
        store, SLA_VIOLATIONS, first_detections(store.read(SLA_VIOLATIONS))
    )


@named_query
def resolve_cleared_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Resolve open alerts whose condition has cleared, so active alert counts stay accurate."""
    store = working_store(spark, data_dir, out_dir)
    updated_df = resolve_cleared(
        *map(store.read, (ALERTS, SHIPMENT_RISK, WAREHOUSE_HEALTH)), as_of
    )
    alerts_df = _overwrite_and_read(store, ALERTS, updated_df)
    return alerts_df.select(
        "alert_id", "alert_type", "resolved", "resolved_at", "cleared"
    )


@named_query
def intelligence_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = STORED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh warehouse health, regions, violations and alerts once, and return the findings."""
    return refresh.refresh(working_store(spark, data_dir, out_dir), as_of)


@named_query
def intelligence_rebuild_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild all tables from event history alone, and return each shipment's risk assessment."""
    store = empty_store(spark, out_dir)
    rebuild(read_table(spark, data_dir, SHIPMENT_EVENTS), store, as_of)
    return store.read(SHIPMENT_RISK).select(
        "shipment_id", "risk_score", "risk_level", "reason"
    )


@named_query
def archive_finished_shipments_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    retention: timedelta = WEEK,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the live log, archive completed shipments, and return each event with its location."""
    store = empty_store(spark, out_dir)
    archive = DatePartitionedLog(spark, f"{store.root}/archived_events", EVENT_LOG)
    if not store.has(EVENT_LOG):
        events_df = read_table(spark, data_dir, SHIPMENT_EVENTS)
        store.replace(
            EVENT_LOG,
            with_delays(first_per_key(events_df, ["ingest_seq"], "received_at")),
        )
    archive_completed_shipments(store, archive.path, as_of, retention)
    tiers = {"live": store.read(EVENT_LOG), "archive": archive.read()}
    combined_df = union_by_name(
        *(df.selectExpr("*", f"'{tier}' AS kept_in") for tier, df in tiers.items())
    )
    return combined_df.select("ingest_seq", "kept_in", *EVENT_FIELDS, "received_at")


@named_query
def table_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check metrics, risk, violations and alerts for consistency with the shipments table."""
    specs = (SHIPMENTS, DELIVERY_METRICS, SHIPMENT_RISK, SLA_VIOLATIONS, ALERTS)
    return audit_tables(*read_tables(spark, data_dir, *specs))


def _overwrite_and_read(
    store: FolderStore, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Overwrite a table and read it back, including extra columns that record this run's changes.

    Those columns stay in the files as an audit trail. Reads using the declared schema ignore them.
    """
    audit_spec = TableSpec.of(spec.name, df)
    store.replace(audit_spec, df)
    return store.read(audit_spec)
