"""Flag shipments whose deadline passes without a delivery event.

A shipment that stops reporting has no event to trigger the flag, so pending deadlines are stored
in a table and each batch looks up those that the watermark has just passed. The watermark is the
maximum arrival time seen so far. Whenever it enters a new hour, the table is rewritten without
expired deadlines, so its size depends only on the number of in-flight shipments.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from waybill.functions.delays import GRACE_PERIOD_HOURS
from waybill.functions.times import HOUR, timestamp_literal, to_micros
from waybill.operators.rows import aggregate_by
from waybill.schemas import TableSpec
from waybill.sources.store import Store
from waybill.streaming.runner import (
    Schedule,
    await_termination,
    is_new,
    get_max_timestamp,
    start_stream,
    with_batch_time,
)

OVERDUE_SHIPMENTS = TableSpec(
    "overdue_shipments",
    {
        "shipment_id": "string",
        "warehouse_id": "string",
        "deadline": "timestamp",
        "delivery_received_at": "timestamp",
    },
    key=("shipment_id",),
)
PENDING_DEADLINES = TableSpec("coming_deadlines", OVERDUE_SHIPMENTS.columns)
OVERDUE_WATERMARK = TableSpec("overdue_clock", {"reached": "timestamp"})

DEADLINE_MISSED = "delivery_received_at IS NULL OR delivery_received_at > deadline"


def run_overdue_watch(
    events: DataFrame,
    store: Store,
    schedule: Schedule,
    grace_hours: int = GRACE_PERIOD_HOURS,
) -> None:
    """Maintain the overdue shipments table. Events must arrive in ``ingest_seq`` order."""

    def write_batch(batch: DataFrame, batch_tag: str) -> None:
        prev_watermark = get_max_timestamp(store.read(OVERDUE_WATERMARK), "reached")
        watermark = max(
            filter(None, [prev_watermark, get_max_timestamp(batch, "last_heard_at")])
        )
        changes = OVERDUE_SHIPMENTS.conform(
            batch.filter("shipment_id IS NOT NULL AND has_news")
        )
        is_expired = col("deadline") < timestamp_literal(watermark)
        pending = store.read(PENDING_DEADLINES)
        flagged = store.read(OVERDUE_SHIPMENTS)
        updates = _build_overdue_updates(
            changes.filter(is_expired),
            pending.filter(is_expired),
            flagged,
            prev_watermark,
        )
        store.upsert(OVERDUE_SHIPMENTS, updates, batch_tag)

        upcoming = changes.filter(~is_expired)
        if prev_watermark is None or (prev_watermark.date(), prev_watermark.hour) == (
            watermark.date(),
            watermark.hour,
        ):
            store.append(
                PENDING_DEADLINES, upcoming.sortWithinPartitions("deadline"), batch_tag
            )
        else:
            unexpired = pending.filter(
                col("deadline") >= timestamp_literal(watermark)
            ).unionByName(upcoming)
            store.replace(PENDING_DEADLINES, unexpired.orderBy("deadline"))
        # Advance the watermark last so that a retried batch covers the same time range.
        watermark_df = store.spark.range(1, numPartitions=1).select(
            timestamp_literal(watermark).alias("reached")
        )
        store.replace(OVERDUE_WATERMARK, watermark_df)

    await_termination(
        start_stream(
            "overdue_watch",
            _aggregate_deadline_state(events, grace_hours),
            write_batch,
            schedule,
        )
    )


def overdue_shipments(store: Store) -> DataFrame:
    """Return overdue shipments, excluding any cleared by a late event showing on-time delivery."""
    return store.read(OVERDUE_SHIPMENTS).filter(DEADLINE_MISSED)


def _aggregate_deadline_state(events: DataFrame, grace_hours: int) -> DataFrame:
    """Aggregate each shipment's deadline and first delivery, marking those changed by this batch.

    Events without a shipment ID are kept as one group because they also advance the watermark.
    """
    allowed_micros = (
        col("estimated_delivery_hours").cast("bigint") + grace_hours
    ) * to_micros(HOUR)
    deadline = timestamp_micros(unix_micros("created_at") + allowed_micros).alias(
        "deadline"
    )
    delivery = when(col("status") == "delivered", struct("received_at", "batch_time"))
    shipment_state = aggregate_by(
        with_batch_time(events),
        ["shipment_id"],
        min_by(struct("warehouse_id", deadline, "batch_time"), "ingest_seq").alias(
            "booking"
        ),
        F.min(delivery).alias("delivery"),
        F.max("received_at").alias("last_heard_at"),
    )
    return shipment_state.select(
        "shipment_id",
        "booking.warehouse_id",
        "booking.deadline",
        col("delivery.received_at").alias("delivery_received_at"),
        "last_heard_at",
        (is_new("booking") | is_new("delivery")).alias("has_news"),
    )


def _build_overdue_updates(
    changes: DataFrame,
    expired_deadlines: DataFrame,
    flagged: DataFrame,
    prev_watermark: datetime | None,
) -> DataFrame:
    """Build the rows to upsert from this batch's changes and stored deadlines that have expired."""
    if prev_watermark is None:
        return changes.filter(DEADLINE_MISSED)
    is_newly_expired = col("deadline") >= timestamp_literal(prev_watermark)
    newly_expired = (
        expired_deadlines.unionByName(changes)
        .filter(is_newly_expired)
        .groupBy("shipment_id", "warehouse_id", "deadline")
        .agg(F.min("delivery_received_at").alias("delivery_received_at"))
    )
    # Late data for a previously expired deadline creates, updates or retracts an overdue flag.
    late_changes = changes.filter(~is_newly_expired)
    retractions = late_changes.filter(f"NOT ({DEADLINE_MISSED})").join(
        flagged, "shipment_id", "left_semi"
    )
    return (
        newly_expired.unionByName(late_changes)
        .filter(DEADLINE_MISSED)
        .unionByName(retractions)
    )
