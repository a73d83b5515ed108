"""Batch loads of raw messages and decoded events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from waybill.functions.delays import is_delayed_by_status_or_hours
from waybill.operators.messages import validate_payloads, drop_accepted_payloads
from waybill.operators.rows import first_per_key, union_by_name
from waybill.operators.shipments import has_required_fields
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import cached
from waybill.schemas import EVENT_FIELDS, QUARANTINE, SHIPMENT_EVENTS, TableSpec
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.folders import FolderStore
from waybill.sources.store import Store

ACCEPTED_EVENTS = TableSpec(
    "accepted_events",
    {"message_seq": "bigint", **EVENT_FIELDS, "received_at": "timestamp"},
)
DATED_EVENTS = TableSpec(
    "dated_events",
    {**SHIPMENT_EVENTS.columns, "is_delayed": "boolean"},
    key=("ingest_seq",),
)
INCOMPLETE_EVENTS = TableSpec(
    "incomplete_events", SHIPMENT_EVENTS.columns, key=("ingest_seq",)
)


def split_messages(messages: DataFrame, store: Store) -> None:
    """Validate ``messages`` and overwrite the accepted events and quarantine tables."""
    with cached(drop_accepted_payloads(validate_payloads(messages))) as (validated, _):
        run_concurrently(
            store.spark,
            [
                lambda: store.replace(ACCEPTED_EVENTS, validated.filter("accepted")),
                lambda: store.replace(QUARANTINE, validated.filter("NOT accepted")),
            ],
        )


def load_events(events: DataFrame, output_dir: str) -> None:
    """Append events to the date-partitioned log in ``output_dir``.

    Events missing a required field are quarantined. Events are deduplicated on ``ingest_seq``, so
    loads are idempotent and may contain overlapping data.
    """
    spark = events.sparkSession
    event_log = DatePartitionedLog(
        spark, f"{output_dir}/{DATED_EVENTS.name}", DATED_EVENTS
    )
    quarantine = FolderStore(spark, output_dir)

    def append_valid_events() -> None:
        valid_events = events.filter(has_required_fields())
        new_events = _deduplicate_new_events(
            valid_events, event_log.on_dates_of(valid_events)
        )
        event_log.append(
            new_events.withColumn("is_delayed", is_delayed_by_status_or_hours())
        )

    def quarantine_incomplete_events() -> None:
        incomplete_events = events.filter(~has_required_fields())
        new_events = _deduplicate_new_events(
            incomplete_events, quarantine.read(INCOMPLETE_EVENTS)
        )
        quarantine.append(INCOMPLETE_EVENTS, new_events)

    run_concurrently(spark, [append_valid_events, quarantine_incomplete_events])


def _deduplicate_new_events(events: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Deduplicate on ``ingest_seq`` and drop already stored events, in a single shuffle."""
    combined = union_by_name(
        events, existing_events.selectExpr("ingest_seq", "true AS stored")
    )
    deduplicated = first_per_key(combined, ["ingest_seq"], desc_nulls_last("stored"))
    return deduplicated.filter("stored IS NULL").drop("stored")
