"""Deduplicating streams that append only the first occurrence of each key.

Events must be ordered by ``ingest_seq`` across batches. Each batch is deduplicated against the
output table, so keys never expire and the stream itself is stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.operators.alerts import critical_risk_alerts
from waybill.operators.metrics import first_outcome_metrics, outcome_reports
from waybill.operators.risk import RULE_INPUTS, score_events
from waybill.operators.rows import first_per_key, unseen
from waybill.operators.shipments import first_copies, filter_with_shipment_id
from waybill.schemas import (
    DELIVERY_METRICS,
    EVENT_FIELDS,
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.folders import FolderStore
from waybill.sources.store import Store
from waybill.streaming.runner import (
    BatchWriter,
    Schedule,
    await_termination,
    start_stream,
)

CRITICAL_RISK_ALERTS = TableSpec(
    "critical_risk_alerts",
    {
        "shipment_id": "string",
        "ingest_seq": "bigint",
        "risk_score": "int",
        "alert_type": "string",
        "severity": "string",
        "message": "string",
        "created_at": "timestamp",
    },
    key=("shipment_id",),
)

CLEAN_EVENTS = TableSpec(
    "clean_events", SHIPMENT_EVENTS.columns, key=tuple(EVENT_FIELDS)
)


def run_delivery_metrics(events: DataFrame, store: Store, schedule: Schedule) -> None:
    """Append metrics from each shipment's first delivered or delayed event, if it has none yet."""

    def compute_metrics(batch: DataFrame) -> DataFrame:
        return first_outcome_metrics(batch, col("received_at"))

    # Filter rows and prune columns on the stream, since batches arrive already computed.
    outcome_events = outcome_reports(events).select(
        "ingest_seq",
        "received_at",
        *(name for name in DELIVERY_METRICS.columns if name in EVENT_FIELDS),
    )
    write_batch = _dedup_append_writer(store, DELIVERY_METRICS)
    await_termination(
        start_stream(
            "delivery_metrics",
            outcome_events,
            write_batch,
            schedule,
            prepare=compute_metrics,
        )
    )


def run_critical_risk_alerts(
    events: DataFrame, store: Store, schedule: Schedule
) -> None:
    """Score events against the latest snapshots and alert on a shipment's first critical score."""

    def build_alerts(batch: DataFrame) -> DataFrame:
        scored = score_events(
            batch, store.read(WAREHOUSE_HEALTH), store.read(REGION_PERFORMANCE)
        )
        alerts = first_per_key(
            critical_risk_alerts(scored), ["shipment_id"], "ingest_seq"
        )
        return CRITICAL_RISK_ALERTS.conform(
            alerts.withColumnRenamed("received_at", "created_at")
        )

    risk_inputs = filter_with_shipment_id(events).select(
        "shipment_id", "ingest_seq", "received_at", *RULE_INPUTS
    )
    write_batch = _dedup_append_writer(store, CRITICAL_RISK_ALERTS)
    await_termination(
        start_stream(
            "critical_risk_alerts",
            risk_inputs,
            write_batch,
            schedule,
            prepare=build_alerts,
        )
    )


def run_resend_filter(events: DataFrame, store: Store, schedule: Schedule) -> None:
    """Append the first occurrence of each event to a date-partitioned log under the store's root.

    Duplicates share an event time, so each batch is compared only with its own date partitions.
    """
    if not isinstance(store, FolderStore):
        raise ValueError("The clean event log can only be kept in a folder")
    event_log = DatePartitionedLog(
        store.spark, f"{store.root}/{CLEAN_EVENTS.name}", CLEAN_EVENTS
    )

    def write_batch(batch: DataFrame, _batch_tag: str) -> None:
        event_log.append(unseen(batch, event_log.on_dates_of(batch), CLEAN_EVENTS.key))

    await_termination(
        start_stream(
            "resend_filter", events, write_batch, schedule, prepare=first_copies
        )
    )


def _dedup_append_writer(store: Store, spec: TableSpec) -> BatchWriter:
    return lambda df, batch_tag: store.append(
        spec, unseen(df, store.read(spec), spec.key), batch_tag
    )
