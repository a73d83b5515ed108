"""Tests for streaming jobs across micro-batches, after restarts, and as long-running queries."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOW,
    make_arrow_table,
    assert_same_rows,
    at,
    event,
    make_df,
    message,
    make_raw_message,
    run_sql,
    settings,
    values,
    write_table,
)
from waybill import schemas
from waybill.catalog import register_all
from waybill.operators.messages import encode_events
from waybill.operators.routes import SUM_COLUMNS
from waybill.plans import network_sql, streams, streams_sql
from waybill.plans.base_sql import OVERRUN
from waybill.schemas import SHIPMENT_EVENTS, SHIPMENT_MESSAGES, TableSpec
from waybill.sources import folders
from waybill.sources.feeds import Folder
from waybill.sources.folders import FolderStore, read_table
from waybill.streaming import consumers, firsts, ingest, overdue, replay, trackers
from waybill.streaming.replay import available_now_config, split_source
from waybill.streaming.runner import STREAM_SETTINGS, Schedule

LONG_ROUTE_SHORT_ETA = {
    "warehouse_id": "W",
    "distance_km": 1200,
    "estimated_delivery_hours": 4,
}
LATE_DELIVERY = {
    "warehouse_id": "W",
    "estimated_delivery_hours": 1,
    "actual_delivery_hours": 9,
}


class FileFeedWriter:
    """Writes test input to a streaming file source, one file at a time."""

    def __init__(self, store: FolderStore, spec: TableSpec):
        self.store = store
        self.feed = Folder(f"{store.root}-inbox", spec)
        self._numbers = count()
        Path(self.feed.path).mkdir()

    def drop(self, *rows: dict) -> None:
        staging_path = Path(self.feed.path, ".arriving")
        pq.write_table(make_arrow_table(self.feed.spec, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{next(self._numbers)}.parquet"))

    def run(self, job, *rows: dict) -> None:
        self.drop(*rows)
        job(
            self.feed.stream(self.store.spark),
            self.store,
            available_now_config(self.store),
        )


class FailAfterWriteStore(FolderStore):
    """Raises after each successful write, so the batch is never committed to the checkpoint."""

    def append(self, spec, df, tag=None):
        super().append(spec, df, tag)
        raise OSError("stopped")

    def upsert(self, spec, df, tag=None):
        super().upsert(spec, df, tag)
        raise OSError("stopped")


@pytest.mark.parametrize(
    ("job", "source", "outputs"),
    [
        (
            ingest.run_ingest,
            SHIPMENT_MESSAGES,
            [schemas.EVENT_LOG, schemas.DELIVERY_METRICS, schemas.ROUTE_PERFORMANCE],
        ),
        (
            partial(consumers.run_scoring, as_of=NOW),
            SHIPMENT_MESSAGES,
            [schemas.SHIPMENTS, schemas.SHIPMENT_RISK, schemas.QUARANTINE],
        ),
        (
            trackers.run_route_performance,
            SHIPMENT_EVENTS,
            [trackers.IN_TOLERANCE_ROUTE_PERFORMANCE, trackers.OUT_OF_TOLERANCE_EVENTS],
        ),
        (trackers.run_vehicle_positions, SHIPMENT_EVENTS, [trackers.VEHICLE_POSITIONS]),
        (trackers.run_warehouse_load, SHIPMENT_EVENTS, [trackers.WAREHOUSE_LOAD]),
        (trackers.run_transit_times, SHIPMENT_EVENTS, [trackers.TRANSIT_TIMES]),
        (overdue.run_overdue_watch, SHIPMENT_EVENTS, [overdue.OVERDUE_SHIPMENTS]),
        (firsts.run_delivery_metrics, SHIPMENT_EVENTS, [schemas.DELIVERY_METRICS]),
        (
            firsts.run_critical_risk_alerts,
            SHIPMENT_EVENTS,
            [firsts.CRITICAL_RISK_ALERTS],
        ),
    ],
    ids=lambda value: value[0].name if isinstance(value, list) else "",
)
def test_batch_retry_after_failure_is_idempotent(
    spark, tiny_tables, tmp_path, job, source, outputs
):
    file_source = Folder(f"{tiny_tables}/{source.name}.parquet", source)
    baseline_store = FolderStore(spark, str(tmp_path / "uninterrupted"), tiny_tables)
    job(file_source.stream(spark), baseline_store, available_now_config(baseline_store))

    store = FolderStore(spark, str(tmp_path / "stopped"), tiny_tables)
    seq_column = next(iter(source.columns))
    for batch_id, batch_source in enumerate(
        split_source(file_source, store, seq_column, 2)
    ):
        if batch_id == 1:
            failing_store = FailAfterWriteStore(spark, store.root, tiny_tables)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(
                    batch_source.stream(spark),
                    failing_store,
                    available_now_config(store),
                )
        job(batch_source.stream(spark), store, available_now_config(store))

    for spec in outputs:
        assert not store.read(spec).isEmpty()
        assert_same_rows(store.read(spec), baseline_store.read(spec))


@pytest.mark.parametrize("positions", [[], [5], [5, 5, 5, 6], list(range(40, 0, -1))])
def test_split_source_yields_all_rows_in_sequence_order(
    spark, store, tmp_path, positions
):
    write_table(tmp_path, SHIPMENT_EVENTS, [event(seq) for seq in positions])
    source = Folder(str(tmp_path / "shipment_events.parquet"), SHIPMENT_EVENTS)
    batch_sources = split_source(source, store, "ingest_seq", 3)
    batches = [
        values(batch_source.read(spark), "ingest_seq") for batch_source in batch_sources
    ]
    assert [seq for batch in batches for seq in batch] == sorted(positions)
    assert len(batches) == min(3, max(1, len(set(positions))))


def test_large_source_is_replayed_in_batches_exactly_once(
    spark, tiny_tables, tmp_path, monkeypatch
):
    size_bytes = Path(tiny_tables, "shipment_events.parquet").stat().st_size
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "BATCH_BYTES_PER_CORE", size_bytes / num_cores / 2.5)
    for _ in range(2):
        load_df = streams.stream_warehouse_load(
            spark, tiny_tables, out_dir=str(tmp_path)
        )
    assert_same_rows(load_df, run_sql(tiny_tables, streams_sql.STREAM_WAREHOUSE_LOAD))
    assert len(list(tmp_path.glob("_checkpoints/warehouse_load/commits/[0-9]"))) == 3


def test_retried_batch_still_emits_new_state(spark, store):
    class FailBeforeWriteStore(FolderStore):
        def append(self, spec, df, tag=None):
            raise OSError("stopped")

    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    writer.run(trackers.run_transit_times, event(1, status="created"))
    writer.store = FailBeforeWriteStore(spark, store.root)
    with pytest.raises(StreamingQueryException, match="stopped"):
        writer.run(trackers.run_transit_times, event(2, status="delivered"))
    writer.store = store
    writer.run(trackers.run_transit_times, event(3, status="delivered"))
    assert values(store.read(trackers.TRANSIT_TIMES), "delivered_at") == [at(seconds=2)]


def test_stateful_batch_tolerates_cache_eviction(spark, tiny_tables, tmp_path):
    class CacheClearingStore(FolderStore):
        def append(self, spec, df, tag=None):
            spark.catalog.clearCache()
            super().append(spec, df, tag)

    store = CacheClearingStore(spark, str(tmp_path))
    source = Folder(f"{tiny_tables}/shipment_events.parquet", SHIPMENT_EVENTS)
    replay.replay(trackers.run_transit_times, source, store, "ingest_seq", batches=2)
    expected = run_sql(tiny_tables, streams_sql.STREAM_TRANSIT_TIMES)
    assert_same_rows(store.read(trackers.TRANSIT_TIMES), expected)


def test_uses_rocksdb_state_store_without_changing_session_config(spark, store):
    FileFeedWriter(store, SHIPMENT_EVENTS).run(
        trackers.run_transit_times, event(1, status="created")
    )
    offset_log = Path(
        store.root, "_checkpoints", "transit_times", "offsets", "0"
    ).read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert all(spark.conf.get(name, None) is None for name in STREAM_SETTINGS)


def test_ingest_resumes_from_checkpoint_when_failure_follows_log_write(
    spark, awkward_tables, tmp_path, monkeypatch
):
    logged_batches = []
    original_log_events = FolderStore.log_events

    def spy_log_events(self, events_df, tag=None):
        logged_batches.append(tag.rpartition("-")[2])
        original_log_events(self, events_df, tag)

    monkeypatch.setattr(FolderStore, "log_events", spy_log_events)
    streams.stream_ingest_restart(spark, awkward_tables, out_dir=str(tmp_path))
    assert logged_batches == ["0", "1", "1", "2"]

    windows_df = read_table(spark, str(tmp_path), schemas.ROUTE_PERFORMANCE).drop(
        *SUM_COLUMNS
    )
    expected_sql = network_sql.route_windows(
        "true", f"({streams_sql.STREAM_INGEST_JOB})"
    )
    assert_same_rows(windows_df, run_sql(awkward_tables, expected_sql))


def test_window_writer_resolves_partitions_once_and_rewrites_only_those(
    spark, store, monkeypatch
):
    date_folders_spy = Mock(wraps=folders.date_folders)
    monkeypatch.setattr(folders, "date_folders", date_folders_spy)
    write_batch = ingest.window_writer(store, schemas.ROUTE_PERFORMANCE)
    write_batch(
        make_df(
            spark, SHIPMENT_EVENTS, [event(1), event(2, event_timestamp=at(days=-1))]
        ),
        "a",
    )
    unaffected_partition = store.paths(schemas.ROUTE_PERFORMANCE)[0]

    write_batch(
        make_df(
            spark, SHIPMENT_EVENTS, [event(3), event(4, event_timestamp=at(days=1))]
        ),
        "b",
    )
    assert date_folders_spy.call_count == 1
    assert unaffected_partition in store.paths(schemas.ROUTE_PERFORMANCE)
    windows = values(
        store.read(schemas.ROUTE_PERFORMANCE), "window_start", "total_shipments"
    )
    assert windows == [(at(days=-1), 1), (NOW, 2), (at(days=1), 1)]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_ingest_handles_nulls_and_duplicates_in_later_batches(
    spark, store, broadcast_bytes
):
    writer = FileFeedWriter(store, SHIPMENT_MESSAGES)
    duplicate = message(3, status="delayed", timestamp=NOW)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        writer.run(ingest.run_ingest, message(1, status="delivered", timestamp=NOW))
        writer.run(
            ingest.run_ingest, message(2, "undated", status="delivered", region="north")
        )
        writer.run(
            ingest.run_ingest,
            duplicate,
            duplicate,
            message(4, None),
            make_raw_message(5, None),
        )
    assert values(ingest.reconcile(store)) == [
        (None, 3, 2, 1, 1, 3),
        ("north", 1, 0, 1, 0, 0),
    ]
    assert values(store.read(schemas.QUARANTINE), "message_seq") == [4, 5]


def test_ingest_writes_nothing_for_empty_batch(store):
    def list_tables() -> set[str]:
        return {path.name for path in Path(store.root).iterdir()} - {"_checkpoints"}

    writer = FileFeedWriter(store, SHIPMENT_MESSAGES)
    writer.run(ingest.run_ingest)
    assert list_tables() == set()
    writer.run(ingest.run_ingest, make_raw_message(1, None))
    assert list_tables() == {"quarantine"}


def test_shipment_state_job_writes_metrics_once_per_shipment(
    spark, tiny_tables, tmp_path
):
    shipments_df = streams.shipment_state_job(spark, tiny_tables, out_dir=str(tmp_path))
    existing_df = read_table(spark, tiny_tables, schemas.DELIVERY_METRICS)
    output_df = read_table(spark, str(tmp_path), schemas.DELIVERY_METRICS)
    assert existing_df.exceptAll(output_df).isEmpty()
    expected_ids = {
        *values(existing_df, "shipment_id"),
        *values(shipments_df, "shipment_id"),
    }
    assert values(output_df, "shipment_id") == sorted(expected_ids)


def test_late_events_update_their_window_or_go_to_side_output(store):
    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    future_event = event(2, event_timestamp=at(days=99), received_at=at(minutes=10))
    writer.run(
        trackers.run_route_performance,
        event(0),
        event(1, received_at=at(minutes=10)),
        future_event,
    )
    writer.run(
        trackers.run_route_performance,
        event(3, event_timestamp=NOW, received_at=at(minutes=10)),
        event(4, event_timestamp=NOW, received_at=at(minutes=10, microseconds=1)),
    )
    windows_df = store.read(trackers.IN_TOLERANCE_ROUTE_PERFORMANCE)
    assert values(windows_df, "window_start", "total_shipments") == [
        (NOW, 2),
        (at(minutes=10), 1),
    ]
    assert values(store.read(trackers.OUT_OF_TOLERANCE_EVENTS), "ingest_seq") == [2, 4]


def test_inactive_shipment_is_flagged_once_stream_time_passes_deadline(store):
    def run_and_collect_overdue(*events: dict) -> list:
        writer.run(overdue.run_overdue_watch, *events)
        return values(
            store.read(overdue.OVERDUE_SHIPMENTS), "shipment_id", "delivery_received_at"
        )

    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    eta_fields = {"created_at": NOW, "estimated_delivery_hours": 1}
    assert (
        run_and_collect_overdue(
            event(1, "silent", **eta_fields), event(2, "punctual", **eta_fields)
        )
        == []
    )
    assert (
        run_and_collect_overdue(
            event(3, "punctual", status="delivered", received_at=at(hours=3))
        )
        == []
    )
    assert run_and_collect_overdue(event(4, None, received_at=at(hours=4))) == [
        ("silent", None)
    ]
    delivery = event(5, "silent", status="delivered", received_at=at(days=9))
    assert run_and_collect_overdue(delivery) == [("silent", at(days=9))]


def test_each_batch_is_scored_against_latest_snapshots(spark, store):
    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    writer.run(firsts.run_critical_risk_alerts, event(1, **LONG_ROUTE_SHORT_ETA))
    high_delay_df = make_df(
        spark, schemas.WAREHOUSE_HEALTH, [{"warehouse_id": "W", "delay_rate": 50}]
    )
    store.replace(schemas.WAREHOUSE_HEALTH, high_delay_df)
    for seq in (2, 3):
        writer.run(firsts.run_critical_risk_alerts, event(seq, **LONG_ROUTE_SHORT_ETA))
    assert values(
        store.read(firsts.CRITICAL_RISK_ALERTS), "ingest_seq", "risk_score"
    ) == [(2, 80)]


def test_backlog_refreshes_follow_stream_time_within_a_batch(store):
    about_to_expire = at(days=-1, seconds=1)
    FileFeedWriter(store, SHIPMENT_MESSAGES).run(
        partial(consumers.run_live_intelligence, backlog_period=timedelta(seconds=30)),
        message(0, "first", created_at=about_to_expire, **LATE_DELIVERY),
        message(29, "second", created_at=NOW, **LATE_DELIVERY),
        message(30, "third", created_at=NOW, **LATE_DELIVERY),
    )
    findings_df = store.read(consumers.REFRESH_FINDINGS).filter("finding = 'violation'")
    assert values(findings_df, "subject", "refreshed_at") == [
        ("first", at(seconds=30)),
        ("second", at(seconds=30)),
        ("third", at(seconds=60)),
    ]
    scores = values(store.read(schemas.SHIPMENT_RISK), "shipment_id", "risk_score")
    assert scores == [("first", 35), ("second", 35), ("third", 60)]


def make_daily_backlog() -> list[list[dict]]:
    """Build five days of synthetic messages, including out-of-order and malformed ones."""
    high_risk = {**LONG_ROUTE_SHORT_ETA, "actual_delivery_hours": 40}
    events_by_day = [
        [
            (10, "calms", high_risk),
            (50, "reordered", high_risk),
            (11, "stored", {}),
            (12, "ahead", {}),
        ],
        [
            (20, "calms", {}),
            (5, "reordered", {"region": "first"}),
            (21, "twice", high_risk),
        ],
        [],
        [
            (30, "calms", LATE_DELIVERY),
            (31, "stored", high_risk),
            (32, "by-snapshot", LONG_ROUTE_SHORT_ETA),
        ],
        [(60, "reordered", {"status": "delivered"})],
    ]
    return [
        [make_raw_message(100 + day, "cut", at(days=day))]
        + [
            message(
                seq,
                shipment_id,
                at(days=day, seconds=seq),
                created_at=at(days=day, hours=1),
                **fields,
            )
            for seq, shipment_id, fields in events
        ]
        for day, events in enumerate(events_by_day)
    ]


def make_backlog_feed(spark, root: Path, store_cls=FolderStore) -> FileFeedWriter:
    """Return a feed writer backed by a seeded store.

    The seed tables include a duplicate ID, a null ID, and a row newer than any incoming event.
    """
    seed_rows = [
        {"shipment_id": shipment_id}
        for shipment_id in ("stored", "untouched", "twice", "twice", None)
    ]
    seed_rows.append({"shipment_id": "ahead", "first_seq": 90, "last_seq": 90})
    risk_rows = [
        row | {"risk_score": 0 if row["shipment_id"] == "twice" else 90}
        for row in seed_rows
    ]
    shipment_rows = [row | LATE_DELIVERY | {"created_at": NOW} for row in seed_rows]
    seed_dir = root / "seed"
    write_table(seed_dir, schemas.SHIPMENTS.stored, shipment_rows)
    write_table(seed_dir, schemas.SHIPMENT_RISK.stored, risk_rows)
    return FileFeedWriter(
        store_cls(spark, str(root / "store"), str(seed_dir)), SHIPMENT_MESSAGES
    )


def test_multi_period_batch_writes_once_and_matches_daily_batches(spark, tmp_path):
    class FailTwiceStore(FolderStore):
        """Fails after the second refresh writes its snapshots, and between the two upserts."""

        refreshes, upserts = count(1), count(1)

        def append(self, spec, df, tag=None):
            if spec is schemas.ALERTS and next(self.refreshes) == 2:
                raise OSError("stopped")
            super().append(spec, df, tag)

        def upsert(self, spec, df, tag=None):
            if spec is schemas.SHIPMENT_RISK and next(self.upserts) == 1:
                raise OSError("stopped")
            super().upsert(spec, df, tag)

    daily_writer = make_backlog_feed(spark, tmp_path / "daily")
    bulk_writer = make_backlog_feed(spark, tmp_path / "at-once", FailTwiceStore)
    for messages in make_daily_backlog():
        daily_writer.run(consumers.consume_backlog, *messages)
        bulk_writer.drop(*messages)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            bulk_writer.run(consumers.consume_backlog)
    bulk_writer.run(consumers.consume_backlog)

    upsert_specs = (schemas.SHIPMENTS.stored, schemas.SHIPMENT_RISK.stored)
    snapshot_specs = (schemas.WAREHOUSE_HEALTH, schemas.REGION_PERFORMANCE)
    log_specs = (
        schemas.SLA_VIOLATIONS,
        schemas.ALERTS,
        schemas.QUARANTINE,
        consumers.REFRESH_FINDINGS,
    )
    for spec in (*upsert_specs, *snapshot_specs, *log_specs):
        assert not daily_writer.store.read(spec).isEmpty()
        assert_same_rows(bulk_writer.store.read(spec), daily_writer.store.read(spec))
    for spec in upsert_specs:
        assert len(list(Path(bulk_writer.store.root, spec.name).glob("write=*"))) == 1


def test_live_findings_are_independent_of_batching_and_partitioning(
    spark, tiny_tables, tmp_path
):
    live_job = partial(
        streams.intelligence_live_job, spark, tiny_tables, period=timedelta(days=7)
    )
    findings_df = live_job(out_dir=str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(live_job(batches=2), findings_df)

    recent_violations_sql = f"""
        SELECT shipment_id FROM ({streams_sql.SHIPMENT_STATE_JOB})
        JOIN ({streams_sql.INGEST_AND_QUERY_JOB}) USING (shipment_id)
        WHERE {OVERRUN} > 2 AND created_at > last_received_at - INTERVAL 24 HOUR"""
    expected_ids = set(
        run_sql(tiny_tables, recent_violations_sql)["shipment_id"].to_pylist()
    )
    logged_ids = values(
        read_table(spark, str(tmp_path), schemas.SLA_VIOLATIONS), "shipment_id"
    )
    assert expected_ids and expected_ids <= set(logged_ids)


def test_scoring_with_redelivered_messages_is_independent_of_batch_size(
    spark, tiny_tables, tmp_path
):
    messages_df = encode_events(read_table(spark, tiny_tables, SHIPMENT_EVENTS))
    topic_dir = str(tmp_path / "topic")
    Folder(topic_dir).publish(messages_df.repartition(2))
    Folder(topic_dir).publish(messages_df.orderBy("message_seq").limit(200).coalesce(1))
    stores = {
        max_files: FolderStore(spark, str(tmp_path / f"by-{max_files}"))
        for max_files in (None, 1)
    }
    for max_files, store in stores.items():
        stream_df = Folder(topic_dir, files_per_batch=max_files).stream(spark)
        consumers.run_scoring(stream_df, store, available_now_config(store), NOW)
    for spec in (schemas.SHIPMENTS, schemas.SHIPMENT_RISK):
        assert_same_rows(stores[1].read(spec), stores[None].read(spec))


def test_in_tolerance_event_is_counted_even_in_late_batch(store):
    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    for seq in (9000, 9001, 1):
        writer.run(trackers.run_route_performance, event(seq))
    assert values(
        store.read(trackers.IN_TOLERANCE_ROUTE_PERFORMANCE), "total_shipments"
    ) == [1, 2]


def test_run_on_messages_forwards_decodable_events_and_quarantines_the_rest(store):
    job = partial(ingest.run_on_messages, "routes", trackers.run_route_performance)
    invalid_id_messages = [
        message(1, "x" * 21, timestamp=NOW),
        message(2, vehicle_id=None, timestamp=NOW),
    ]
    undecodable_messages = [make_raw_message(3, "cut"), message(4, weight_kg=1e12)]
    FileFeedWriter(store, SHIPMENT_MESSAGES).run(
        job, *invalid_id_messages, *undecodable_messages
    )
    assert values(
        store.read(trackers.IN_TOLERANCE_ROUTE_PERFORMANCE), "total_shipments"
    ) == [2]
    quarantine_df = store.read(
        TableSpec("routes_quarantine", schemas.QUARANTINE.columns)
    )
    assert values(quarantine_df, "message_seq", "failed_fields") == [
        (3, "payload"),
        (4, "weight_kg"),
    ]


def test_late_arriving_on_time_delivery_only_retracts_overdue_flag(spark, store):
    writer = FileFeedWriter(store, SHIPMENT_EVENTS)
    eta_fields = {"created_at": NOW, "estimated_delivery_hours": 1}
    on_time_fields = {"status": "delivered", "received_at": at(hours=1), **eta_fields}
    undelivered_events = [
        event(1, "flagged", **eta_fields),
        event(2, "silent", **eta_fields),
    ]
    writer.run(
        overdue.run_overdue_watch,
        *undelivered_events,
        event(3, None, received_at=at(days=1)),
    )
    writer.run(
        overdue.run_overdue_watch,
        event(4, "flagged", **on_time_fields),
        event(5, **on_time_fields),
    )
    assert values(store.read(overdue.OVERDUE_SHIPMENTS), "shipment_id") == [
        "flagged",
        "silent",
    ]
    register_all(store, NOW)
    assert values(spark.table("overdue_shipments"), "shipment_id") == ["silent"]


def test_replay_raises_if_injected_failure_never_triggers(store, tmp_path):
    write_table(tmp_path, SHIPMENT_MESSAGES, [message(1), make_raw_message(2, None)])
    with pytest.raises(RuntimeError, match="no batch to stop in"):
        replay.replay_with_injected_failure(
            Folder(str(tmp_path / "shipment_messages.parquet")), store, 2
        )


def test_long_running_shipment_state_job_adds_metrics_per_batch(spark, store):
    writer = FileFeedWriter(store, SHIPMENT_MESSAGES)
    store.replace(
        schemas.SHIPMENTS, make_df(spark, schemas.SHIPMENTS, [{"shipment_id": "old"}])
    )
    config = Schedule(f"{store.root}/_checkpoints", timedelta(seconds=0.2))
    job = partial(
        consumers.run_shipment_state, writer.feed.stream(spark), store, config
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            for seq in (1, 3):
                writer.drop(message(seq, "A"), message(seq + 1, f"B{seq}"))
                query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    future.result()
    assert values(store.read(schemas.DELIVERY_METRICS), "shipment_id") == [
        "A",
        "B1",
        "B3",
        "old",
    ]


def test_live_job_refreshes_while_source_is_idle(spark, store):
    writer = FileFeedWriter(store, SHIPMENT_MESSAGES)
    config = Schedule(f"{store.root}/_checkpoints", timedelta(seconds=0.2))
    job_args = (writer.feed.stream(spark), store, config, timedelta(seconds=1))

    def wait_for_row(spec: TableSpec, condition: str) -> None:
        deadline = time.monotonic() + 120
        while store.read(spec).filter(condition).isEmpty():
            assert not future.done(), future.exception()
            assert (
                time.monotonic() < deadline
            ), f"no row of {spec.name} with {condition}"
            time.sleep(0.3)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(consumers.run_live_intelligence, *job_args)
        try:
            writer.drop(
                message(1, "late", created_at=datetime.now(UTC), **LATE_DELIVERY)
            )
            wait_for_row(schemas.ALERTS, "alert_type = 'warehouse_bottleneck'")
            writer.drop(message(2, "next", warehouse_id="W"))
            wait_for_row(
                schemas.SHIPMENT_RISK, "reason = 'Warehouse W delay rate 100.00%'"
            )
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert values(store.read(schemas.SLA_VIOLATIONS), "shipment_id") == ["late"]
    assert store.read(schemas.ALERTS).count() == 1
