"""Streaming consumers that maintain the shipment state, risk and intelligence tables.

The optional ``as_of`` argument fixes the current time for backfills and tests. If it is omitted,
missing timestamps default to the message's arrival time.
"""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from waybill.functions.times import (
    DAY,
    floor_timestamp,
    from_micros,
    timestamp_literal,
    to_micros,
)
from waybill.jobs.refresh import PendingWrites, backfill_delivery_metrics, refresh
from waybill.operators.messages import (
    validate_payloads,
    drop_accepted_payloads,
    fill_missing_fields,
)
from waybill.operators.metrics import metric_rows
from waybill.operators.risk import risk_updates
from waybill.operators.rows import unseen
from waybill.operators.shipments import shipment_updates
from waybill.runtime.scratch import scratch_scope
from waybill.schemas import (
    DELIVERY_METRICS,
    REGION_PERFORMANCE,
    SHIPMENT_RISK,
    SHIPMENTS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.store import Store
from waybill.streaming.ingest import with_quarantine
from waybill.streaming.periods import MultiPeriodBatch
from waybill.streaming.runner import (
    BatchWriter,
    Schedule,
    await_termination,
    get_max_timestamp,
    start_stream,
)

REFRESH_INTERVAL = timedelta(seconds=30)

REFRESH_FINDINGS = TableSpec(
    "refresh_findings",
    {
        "refreshed_at": "timestamp",
        "finding": "string",
        "subject": "string",
        "label": "string",
        "amount": "double",
    },
)

# End time of the backlog period currently being processed.
OPEN_PERIOD = TableSpec("open_period", {"period_end": "timestamp"})


def run_shipment_state(
    messages: DataFrame, store: Store, schedule: Schedule, as_of: datetime | None = None
) -> None:
    """Upsert messages into the shipments table and add any missing delivery metrics.

    A full-table backfill runs once: after a bounded stream ends, or before an unbounded stream
    starts. An unbounded stream then checks only the shipments in each batch.
    """
    update_state = _state_writer(store, as_of)
    is_unbounded = schedule.interval is not None

    def write_batch(events: DataFrame, batch_tag: str) -> None:
        update_state(events, batch_tag)
        if is_unbounded:
            events_without_metrics = unseen(
                events, store.read(DELIVERY_METRICS), SHIPMENTS.key
            )
            new_shipments = store.read(SHIPMENTS).join(
                events_without_metrics, "shipment_id", "left_semi"
            )
            store.append(
                DELIVERY_METRICS,
                metric_rows(new_shipments, as_of or datetime.now(UTC)),
                batch_tag,
            )

    if is_unbounded:
        backfill_delivery_metrics(store, as_of or datetime.now(UTC))
    validated = _normalize_messages(messages, as_of)
    await_termination(
        start_stream(
            "shipment_state", validated, with_quarantine(store, write_batch), schedule
        )
    )
    if not is_unbounded:
        backfill_delivery_metrics(store, as_of or datetime.now(UTC))


def run_scoring(
    messages: DataFrame, store: Store, schedule: Schedule, as_of: datetime | None = None
) -> None:
    """Upsert messages into the shipments table and score each shipment from its latest message."""
    write_batch = _scoring_writer(store, as_of)
    await_termination(
        start_stream(
            "intelligence", _normalize_messages(messages, as_of), write_batch, schedule
        )
    )


def run_intelligence(
    messages: DataFrame, store: Store, schedule: Schedule, as_of: datetime | None = None
) -> DataFrame:
    """Update shipments and risk from available messages, then refresh and return the findings."""
    run_scoring(messages, store, Schedule(schedule.checkpoints, interval=None), as_of)
    return refresh(store, as_of or datetime.now(UTC))


def run_live_intelligence(
    messages: DataFrame,
    store: Store,
    schedule: Schedule,
    refresh_interval: timedelta = REFRESH_INTERVAL,
    backlog_period: timedelta = DAY,
) -> None:
    """Update shipments and risk, refreshing periodically and logging the findings.

    Every message is scored against the latest snapshots. With a processing-time trigger, refreshes
    run alongside the stream on wall-clock time, even when the stream is idle. With an available-now
    trigger, they run after each ``backlog_period`` of arrival time instead.
    """
    if schedule.interval is None:
        consume_backlog(messages, store, schedule, backlog_period)
        finalize_open_period(store, backlog_period)
        return

    last_refresh = get_max_timestamp(store.read(REFRESH_FINDINGS), "refreshed_at")

    def refresh_if_due() -> None:
        nonlocal last_refresh
        now = datetime.now(UTC)
        if last_refresh is None or now - last_refresh >= refresh_interval:
            _refresh_and_log(
                store, now, last_refresh and last_refresh - schedule.interval
            )
            last_refresh = now

    write_batch = _scoring_writer(store, None)
    query = start_stream(
        "intelligence", _normalize_messages(messages, None), write_batch, schedule
    )
    await_termination(query, meanwhile=refresh_if_due)


def consume_backlog(
    messages: DataFrame, store: Store, schedule: Schedule, period: timedelta = DAY
) -> None:
    """Update shipments and risk, refreshing at the end of every period in which messages arrived.

    Periods are epoch-aligned windows on ``received_at``, and batches must arrive in that order.
    Results are then independent of batch size: batches are split at period boundaries, and a period
    is refreshed only when a later one starts. ``finalize_open_period`` refreshes the final period.
    Shipments and risk are written once per batch, regardless of how many periods it spans.
    """
    score_and_write, write_quarantine = _scoring_writer(store, None), with_quarantine(
        store
    )
    period_end = unix_micros(floor_timestamp("received_at", period)) + to_micros(period)

    def write_batch(validated: DataFrame, batch_tag: str) -> None:
        open_period_end = get_max_timestamp(store.read(OPEN_PERIOD), "period_end")

        def advance_period(
            end_micros: int, pending: PendingWrites | None = None
        ) -> None:
            nonlocal open_period_end
            end = from_micros(end_micros)
            if open_period_end is None or open_period_end < end:
                if open_period_end is not None:
                    _refresh_and_log(
                        store, open_period_end, open_period_end - period, pending
                    )
                one_row = store.spark.range(1, numPartitions=1)
                store.replace(
                    OPEN_PERIOD,
                    one_row.withColumn("period_end", timestamp_literal(end)),
                )
                open_period_end = end

        last_accepted_at = expr("unix_micros(max(received_at) FILTER (WHERE accepted))")
        periods = dict(validated.groupBy(period_end).agg(last_accepted_at).collect())
        last_arrivals = {
            end: arrival for end, arrival in periods.items() if arrival is not None
        }
        period_ends = sorted(periods)
        if len(period_ends) == 1 or not last_arrivals:
            # None of the refreshes triggered here depend on this batch's shipments.
            for end in period_ends:
                advance_period(end)
            score_and_write(validated, batch_tag)
            return

        advance_period(period_ends[0])
        write_quarantine(validated, batch_tag)
        with scratch_scope(store.spark):
            events = validated.filter("accepted").withColumn("valid_from", period_end)
            batch = MultiPeriodBatch(store, events, last_arrivals, batch_tag)
            for end, next_end in pairwise(period_ends):
                batch.score(end)
                advance_period(next_end, batch.state_after(end))
            batch.score(period_ends[-1])
            batch.write()

    await_termination(
        start_stream(
            "intelligence", _normalize_messages(messages, None), write_batch, schedule
        )
    )


def finalize_open_period(store: Store, period: timedelta = DAY) -> None:
    """Refresh as of the end of the last consumed period, capped at the current time."""
    if period_end := get_max_timestamp(store.read(OPEN_PERIOD), "period_end"):
        _refresh_and_log(store, min(period_end, datetime.now(UTC)), period_end - period)


def _refresh_and_log(
    store: Store,
    now: datetime,
    since: datetime | None,
    pending: PendingWrites | None = None,
) -> None:
    """Run a refresh and append its findings, skipping any logged by an earlier attempt."""
    with scratch_scope(store.spark):
        raw_findings = refresh(store, now, since=since, pending=pending)
        findings = raw_findings.withColumn("refreshed_at", timestamp_literal(now))
        logged = store.read(REFRESH_FINDINGS).filter(
            col("refreshed_at") == timestamp_literal(now)
        )
        store.append(
            REFRESH_FINDINGS, findings.join(logged, ["finding", "subject"], "left_anti")
        )


def _normalize_messages(messages: DataFrame, as_of: datetime | None) -> DataFrame:
    now = as_of or col("received_at")
    return drop_accepted_payloads(fill_missing_fields(validate_payloads(messages), now))


def _state_writer(store: Store, as_of: datetime | None) -> BatchWriter:
    def upsert_shipments(events: DataFrame, batch_tag: str) -> None:
        now = as_of or get_max_timestamp(events, "received_at")
        store.upsert(SHIPMENTS, shipment_updates(events, now, "message_seq"), batch_tag)

    return upsert_shipments


def _scoring_writer(store: Store, as_of: datetime | None) -> BatchWriter:
    def upsert_risk(events: DataFrame, batch_tag: str) -> None:
        now = as_of or get_max_timestamp(events, "received_at")
        snapshots = store.read(WAREHOUSE_HEALTH), store.read(REGION_PERFORMANCE)
        store.upsert(
            SHIPMENT_RISK,
            risk_updates(events, *snapshots, now, "message_seq"),
            batch_tag,
        )

    return with_quarantine(store, _state_writer(store, as_of), upsert_risk)
