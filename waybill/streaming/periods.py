"""Process a batch of messages that spans multiple refresh periods.

A period's messages affect shipments across many dates, so upserting per period would rewrite most
of the shipments and risk tables each time. Instead, the tables are written once per batch, and each
intermediate refresh reads a point-in-time view that includes the pending writes.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, desc, lit, timestamp_micros

from waybill.functions.times import from_micros, utc_date
from waybill.jobs.refresh import ASSESSMENT_COLUMNS, PendingWrites
from waybill.operators.risk import RULE_INPUTS, risk_updates
from waybill.operators.rows import (
    VALIDITY_FIELDS,
    accumulate_updates,
    first_per_key,
    merge_versions,
    union_by_name,
    valid_at,
)
from waybill.operators.shipments import shipment_updates
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import materialize
from waybill.schemas import (
    REGION_PERFORMANCE,
    SEQUENCE_COLUMNS,
    SHIPMENT_RISK,
    SHIPMENTS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.store import Store

# Persist scores across restarts: a retried batch no longer has its earlier periods' snapshots.
PENDING_RISK = TableSpec(
    "pending_risk",
    {**SHIPMENT_RISK.stored.columns, **VALIDITY_FIELDS, "batch_tag": "string"},
)

ASSESSED_SHIPMENTS = SHIPMENTS.narrowed(ASSESSMENT_COLUMNS).stored

# Each version has either a stored score or the last arrival time of the period that will score it.
SCORE_VERSIONS = TableSpec(
    "score_versions",
    {
        "shipment_id": "string",
        "risk_score": "int",
        "scored_at": "bigint",
        **SEQUENCE_COLUMNS,
    },
    key=SHIPMENT_RISK.key,
)


class MultiPeriodBatch:
    """A batch of accepted messages, each with ``valid_from`` set to the end of its period.

    ``last_arrivals`` maps the end of each period with accepted messages to its latest arrival time.
    All of these times are in epoch microseconds.
    """

    def __init__(
        self,
        store: Store,
        events: DataFrame,
        last_arrivals: Mapping[int, int],
        batch_tag: str,
    ):
        self._store = store
        self._clocks = last_arrivals
        self._tag = batch_tag
        self._updates, self._arrivals = run_concurrently(
            store.spark,
            [
                lambda: self._state_updates(events),
                lambda: _get_latest_per_period(events),
            ],
        )
        self._shipments, self._scores = run_concurrently(
            store.spark, [self._shipment_versions, self._score_versions]
        )

    def score(self, period_end: int) -> None:
        """Score a period's shipments against the current snapshots and stage the results."""
        if period_end not in self._clocks:
            return
        events = self._arrivals.filter(col("valid_from") == period_end)
        snapshots = map(self._store.read, (WAREHOUSE_HEALTH, REGION_PERFORMANCE))
        scored = risk_updates(
            events, *snapshots, from_micros(self._clocks[period_end]), "message_seq"
        )
        versions = self._scores.filter(col("scored_at") == self._clocks[period_end])
        versioned_scores = scored.join(
            versions.select("shipment_id", *VALIDITY_FIELDS), "shipment_id"
        )
        tagged_scores = versioned_scores.withColumn("batch_tag", lit(self._tag))
        self._store.append(PENDING_RISK, tagged_scores, f"{self._tag}-{period_end}")

    def state_after(self, period_end: int) -> PendingWrites:
        """Return shipments and risk as of the end of a period, which must already be scored."""
        scores = union_by_name(
            self._scores.filter("scored_at IS NULL"), self._pending_risk()
        )
        risk = valid_at(scores, period_end).select("shipment_id", "risk_score")
        return PendingWrites(valid_at(self._shipments, period_end), risk)

    def write(self) -> None:
        """Upsert the batch's final shipment and risk state. Call after scoring all periods."""

        def upsert_latest(spec: TableSpec, updates: DataFrame) -> None:
            self._store.upsert(spec, updates.filter("valid_until IS NULL"), self._tag)

        risk = accumulate_updates(self._pending_risk(), SHIPMENT_RISK.stored)
        run_concurrently(
            self._store.spark,
            [
                lambda: upsert_latest(SHIPMENTS, self._updates),
                lambda: upsert_latest(SHIPMENT_RISK, risk),
            ],
        )
        self._store.replace(PENDING_RISK, PENDING_RISK.empty(self._store.spark))

    def _state_updates(self, events: DataFrame) -> DataFrame:
        time_literals = [
            lit(micros).cast("bigint") for micros in chain(*self._clocks.items())
        ]
        processed_at = timestamp_micros(create_map(*time_literals)[col("valid_from")])
        updates = shipment_updates(
            events, processed_at, "message_seq", also_by=["valid_from"]
        )
        return materialize(accumulate_updates(updates, SHIPMENTS.stored))

    def _shipment_versions(self) -> DataFrame:
        """Materialize shipment versions, sorted by date so refreshes can skip older data pages."""
        timestamp_col, date_col = SHIPMENTS.dated_by
        stored = self._store.read(SHIPMENTS.stored)
        versions = merge_versions(stored, self._updates, ASSESSED_SHIPMENTS)
        return materialize(
            versions.withColumn(date_col, utc_date(timestamp_col)).sortWithinPartitions(
                date_col
            )
        )

    def _score_versions(self) -> DataFrame:
        """Derive score validity intervals from sequence numbers, without needing the scores."""
        stored = self._store.read(SHIPMENT_RISK.stored).selectExpr(
            "*", "NULL AS scored_at"
        )
        scored_at_expr = "unix_micros(processed_at) AS scored_at"
        unscored = self._updates.selectExpr("*", "NULL AS risk_score", scored_at_expr)
        versions = merge_versions(stored, unscored, SCORE_VERSIONS)
        projected = versions.drop(*SEQUENCE_COLUMNS)
        return materialize(projected.sortWithinPartitions("scored_at", "risk_score"))

    def _pending_risk(self) -> DataFrame:
        return self._store.read(PENDING_RISK).filter(col("batch_tag") == self._tag)


def _get_latest_per_period(events: DataFrame) -> DataFrame:
    """Return the risk rule inputs from the latest message per shipment and period."""
    key_cols = [*SHIPMENTS.key, "valid_from"]
    inputs = events.select(*key_cols, "message_seq", *RULE_INPUTS)
    latest = first_per_key(inputs, key_cols, desc("message_seq"))
    return materialize(latest.sortWithinPartitions("valid_from"))
