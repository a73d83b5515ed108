"""Tests for the file and database stores. The database is Spark's bundled Derby, run in-process."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.support import NOW, assert_same_rows, at, event, make_df, values, write_table
from waybill.jobs.loads import DATED_EVENTS, INCOMPLETE_EVENTS, load_events
from waybill.operators.shipments import shipment_updates
from waybill.schemas import (
    BY_CREATION_DATE,
    DELIVERY_METRICS,
    EVENT_LOG,
    QUARANTINE,
    ROUTE_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENTS,
    TableSpec,
)
from waybill.sources import folders
from waybill.sources.database import DatabaseStore
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.feeds import Folder
from waybill.sources.folders import FolderStore, read_table
from waybill.streaming.ingest import run_ingest
from waybill.streaming.replay import split_source
from waybill.streaming.runner import Schedule

ITEMS_SPEC = TableSpec(
    "items",
    {"kind": "string", "id": "bigint", "born": "int", "seen": "int"},
    key=("kind", "id"),
    fixed=("born",),
)


def items(spark, *rows):
    return make_df(
        spark,
        ITEMS_SPEC,
        [dict(zip(ITEMS_SPEC.columns, row, strict=True)) for row in rows],
    )


@pytest.fixture
def database(spark) -> DatabaseStore:
    return DatabaseStore(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3
    )


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def test_missing_table_reads_as_empty(any_store):
    assert not any_store.has(ITEMS_SPEC)
    assert any_store.read(ITEMS_SPEC).dtypes == list(ITEMS_SPEC.columns.items())
    assert any_store.read(ITEMS_SPEC).isEmpty()


def test_tagged_append_is_idempotent(spark, any_store):
    for tag, key in [("batch-1", 1), ("batch-2", 2), ("batch-1", 3)]:
        any_store.append(ITEMS_SPEC, items(spark, ("a", key, 0, 0)), tag)
    assert values(any_store.read(ITEMS_SPEC), "id") == [1, 2]


def test_upsert_preserves_immutable_columns_and_matches_null_keys(spark, any_store):
    any_store.upsert(ITEMS_SPEC, items(spark, (None, 1, None, 1), ("a", 1, 1, 1)))
    any_store.upsert(ITEMS_SPEC, items(spark, (None, 1, 2, 2), ("a", 2, 2, 2)))
    any_store.upsert(ITEMS_SPEC, items(spark, ("a", 2, 3, None)))
    assert values(any_store.read(ITEMS_SPEC)) == [
        (None, 1, None, 2),
        ("a", 1, 1, 1),
        ("a", 2, 2, None),
    ]


def test_replace_accepts_dataframe_derived_from_target_table(spark, any_store):
    any_store.append(ITEMS_SPEC, items(spark, ("a", 1, 1, 1), ("a", 2, 2, 2)))
    any_store.replace(
        ITEMS_SPEC,
        any_store.read(ITEMS_SPEC).filter("id = 2").withColumn("born", lit(9)),
    )
    assert values(any_store.read(ITEMS_SPEC)) == [("a", 2, 9, 2)]


def test_failed_append_commits_nothing_and_can_be_retried(spark, any_store):
    any_store.append(ITEMS_SPEC, items(spark, ("a", 0, 0, 0)))
    df = items(spark, ("a", 1, 1, 1), ("a", 2, 2, 2)).repartition(2)
    failing_df = df.withColumn(
        "seen", expr("if(id = 2, raise_error('disk full'), seen)")
    )
    with pytest.raises(PySparkException, match="disk full"):
        any_store.append(ITEMS_SPEC, failing_df, "batch-1")
    assert values(any_store.read(ITEMS_SPEC), "id") == [0]
    any_store.append(ITEMS_SPEC, df, "batch-1")
    assert values(any_store.read(ITEMS_SPEC), "id") == [0, 1, 2]


def test_ingest_output_matches_across_database_and_file_stores(
    spark, store, database, awkward_tables, tmp_path
):
    source = Folder(f"{awkward_tables}/shipment_messages.parquet")
    run_ingest(source.stream(spark), store, Schedule(str(tmp_path / "at_once"), None))
    for batch_source in split_source(source, store, "message_seq", 2):
        run_ingest(
            batch_source.stream(spark),
            database,
            Schedule(str(tmp_path / "in_parts"), None),
        )
    for spec in (EVENT_LOG, QUARANTINE, DELIVERY_METRICS, ROUTE_PERFORMANCE):
        assert_same_rows(database.read(spec), store.read(spec))


def test_seeded_table_is_independent_of_seed_after_first_write(spark, tmp_path):
    seed_dir = tmp_path / "seed"
    root = tmp_path / "root"
    write_table(seed_dir, ITEMS_SPEC, [{"id": 1}])
    FolderStore(spark, str(root), str(seed_dir)).append(
        ITEMS_SPEC, items(spark, ("a", 2, 2, 2))
    )
    assert values(read_table(spark, str(root), ITEMS_SPEC), "id") == [1, 2]
    assert [path.name for path in seed_dir.iterdir()] == ["items.parquet"]


def test_read_ignores_files_without_success_marker(spark, store):
    store.append(ITEMS_SPEC, items(spark, ("a", 1, 1, 1)))
    write_table(
        Path(store.root, "items", "write=00000002-batch-7"), ITEMS_SPEC, [{"id": 99}]
    )
    store.append(ITEMS_SPEC, items(spark, ("a", 2, 2, 2)), "batch-7")
    assert values(store.read(ITEMS_SPEC), "id") == [1, 2]


def test_concurrent_write_conflict_raises(spark, store, monkeypatch):
    store.append(ITEMS_SPEC, items(spark, ("a", 1, 1, 1)), "one-job")
    monkeypatch.setattr(folders, "_next_number", lambda parts: 1)
    with pytest.raises(RuntimeError, match="Two jobs"):
        store.append(ITEMS_SPEC, items(spark, ("a", 2, 2, 2)), "another-job")


def test_out_of_order_upserts_are_resolved_by_sequence_number(spark, any_store):
    legacy_spec = TableSpec(
        SHIPMENTS.name, SHIPMENTS.columns, SHIPMENTS.key, (), BY_CREATION_DATE
    )
    existing_row = {"shipment_id": "B", "region": "stored", "status": "created"}
    any_store.replace(legacy_spec, make_df(spark, SHIPMENTS, [existing_row]))
    first_event = event(1, status="created", region="first", created_at=at(days=-3))
    last_event = event(
        2, status="delivered", region="last", created_at=NOW, actual_delivery_hours=5
    )
    for row in (last_event, first_event, first_event):
        events_df = make_df(spark, SHIPMENT_EVENTS, [row, row | {"shipment_id": "B"}])
        any_store.upsert(SHIPMENTS, shipment_updates(events_df, NOW))

    columns = ("shipment_id", "region", "created_at", "status", "actual_delivery_hours")
    assert values(any_store.read(SHIPMENTS), *columns) == [
        ("A", "first", at(days=-3), "delivered", 5),
        ("B", "stored", None, "delivered", 5),
    ]


def test_upserted_table_remains_plain_parquet_with_partition_pruning(
    spark, store, capsys
):
    for seq in range(20):
        row = event(
            seq, str(seq % 5), created_at=at(days=-(seq % 5)), actual_delivery_hours=seq
        )
        store.upsert(
            SHIPMENTS, shipment_updates(make_df(spark, SHIPMENT_EVENTS, [row]), NOW)
        )

    parquet_df = spark.read.parquet(*store.paths(SHIPMENTS))
    assert values(parquet_df, "actual_delivery_hours") == [15, 16, 17, 18, 19]
    write_dirs = [Path(path).parent for path in store.paths(SHIPMENTS)]
    assert [write_dir.name[-2:] for write_dir in write_dirs] == [
        "16",
        "17",
        "18",
        "19",
        "20",
    ]
    assert set(map(Path, store.superseded())) == set(
        write_dirs[0].parent.iterdir()
    ) - set(write_dirs)

    recent_df = store.read_since(SHIPMENTS, at(days=-1))
    recent_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(created_date" in plan and "Exchange" not in plan
    )
    assert values(recent_df, "shipment_id") == ["0"]


def test_read_matching_scans_only_matching_date_partitions(spark, store):
    windows = [
        {"region": region, "window_start": at(days=day)}
        for region in ("north", None)
        for day in range(5)
    ]
    store.upsert(ROUTE_PERFORMANCE, make_df(spark, ROUTE_PERFORMANCE, windows))
    lookup_df = make_df(spark, ROUTE_PERFORMANCE, windows[-1:])
    matched_df = store.read_matching(ROUTE_PERFORMANCE, lookup_df)
    assert values(matched_df) == values(lookup_df)
    assert len({Path(file).parent for file in matched_df.inputFiles()}) == 1


def test_compaction_merges_appends_into_one_directory(spark, store):
    for key in range(3):
        store.append(ITEMS_SPEC, items(spark, ("a", key, 0, 0)))
    appended_paths = store.paths(ITEMS_SPEC)
    store.compact(ITEMS_SPEC)
    [compacted_path] = store.paths(ITEMS_SPEC)
    assert values(spark.read.parquet(compacted_path), "id") == [0, 1, 2]
    assert sorted(store.superseded()) == appended_paths


def test_log_events_rejects_table_not_partitioned_by_date(spark, store):
    write_table(Path(store.root), SHIPMENT_EVENTS, [event(1)])
    with pytest.raises(ValueError, match="folder per event date"):
        store.log_events(make_df(spark, EVENT_LOG, [event(2)]))


def test_deduplication_join_runs_only_when_batch_overlaps_log(spark, tmp_path, capsys):
    class PlanPrintingLog(DatePartitionedLog):
        def append(self, events_df):
            events_df.explain()
            super().append(events_df)

    log = PlanPrintingLog(spark, str(tmp_path / "log"), EVENT_LOG)
    plan_has_join = []
    for batch in ([1, 2], [3, 4], [3, 4, 5]):
        log.append_unseen(make_df(spark, EVENT_LOG, [event(seq) for seq in batch]))
        plan_has_join.append("Join" in capsys.readouterr().out)
    assert plan_has_join == [False, False, True]
    assert values(log.read(), "ingest_seq") == [1, 2, 3, 4, 5]


def test_log_events_completes_partial_batch_and_skips_committed_batch(spark, store):
    batch_df = make_df(spark, EVENT_LOG, [event(1), event(2, event_timestamp=None)])
    store.log_events(batch_df.filter("ingest_seq = 1"))
    store.log_events(batch_df, "batch-0")
    store.log_events(batch_df.filter("raise_error('read again') IS NULL"), "batch-0")
    assert values(store.read(EVENT_LOG), "ingest_seq") == [1, 2]
    assert values(spark.read.parquet(*store.paths(EVENT_LOG)), "ingest_seq") == [1, 2]


def test_missing_table_or_seed_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table items"):
        read_table(spark, str(tmp_path), ITEMS_SPEC)
    with pytest.raises(FileNotFoundError, match="No folder"):
        FolderStore(spark, str(tmp_path), seed=str(tmp_path / "nowhere"))


def test_overlapping_loads_are_deduplicated_and_partitioned_by_event_date(
    spark, tmp_path
):
    first_batch = [
        event(1),
        event(1),
        event(2, event_timestamp=None),
        event(3, vehicle_id=None),
    ]
    second_batch = [
        *first_batch,
        event(4),
        event(5, event_timestamp=NOW.replace(day=1)),
    ]
    for batch in (first_batch, second_batch, second_batch):
        load_events(make_df(spark, SHIPMENT_EVENTS, batch), str(tmp_path))

    log = DatePartitionedLog(spark, str(tmp_path / DATED_EVENTS.name), DATED_EVENTS)
    assert values(log.read(), "ingest_seq") == [1, 2, 4, 5]
    assert values(
        read_table(spark, str(tmp_path), INCOMPLETE_EVENTS), "ingest_seq"
    ) == [3]
    partitions = {path.name for path in Path(log.path).glob("event_date=2*")}
    assert partitions == {"event_date=2025-03-01", "event_date=2025-03-15"}
