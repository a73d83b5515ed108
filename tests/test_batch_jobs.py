from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tests import support
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    event,
    make_df,
    collect_records,
    run_sql,
    get_reference_sql,
    values,
)
from waybill.jobs.event_log import archive_completed_shipments
from waybill.jobs.refresh import refresh
from waybill.jobs.reports import record_snapshot
from waybill.operators.rows import upsert_by_key
from waybill.operators.shipments import shipment_updates
from waybill.plans import QUERIES, upkeep
from waybill.schemas import (
    ALERTS,
    DELIVERY_METRICS,
    EVENT_LOG,
    EXECUTIVE_SNAPSHOTS,
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
    TableSpec,
)
from waybill.sources.exports import read_csv
from waybill.sources.folders import FolderStore, read_table

REFRESHED_TABLES = (WAREHOUSE_HEALTH, REGION_PERFORMANCE, SLA_VIOLATIONS, ALERTS)

STATUS_REPORTS = st.fixed_dictionaries(
    {
        "shipment_id": st.sampled_from("AB"),
        "status": st.sampled_from(["created", "delivered"]),
        "region": st.sampled_from(["north", None]),
        "estimated_delivery_hours": st.sampled_from([0, 1, None]),
        "actual_delivery_hours": st.sampled_from([1, 9, None]),
    }
)


class FailingStore(FolderStore):
    """A store that simulates write failures for one table."""

    broken: TableSpec

    def append(self, spec, df, tag=None):
        self._check(spec)
        super().append(spec, df, tag)

    def replace(self, spec, df):
        self._check(spec)
        super().replace(spec, df)

    def _check(self, spec):
        if spec == self.broken:
            raise OSError("stopped")


@settings(max_examples=6)
@given(st.lists(STATUS_REPORTS, min_size=6, max_size=10), st.integers(0, 6))
def test_incremental_upserts_with_replayed_batch_match_single_batch(
    spark, reports, split_index
):
    events = [event(seq, **fields) for seq, fields in enumerate(reports)]
    first_batch, second_batch, full_batch = (
        shipment_updates(make_df(spark, SHIPMENT_EVENTS, rows), NOW)
        for rows in (events[:split_index], events[split_index:], events)
    )
    merged = reduce(
        lambda acc, batch: upsert_by_key(acc, batch, SHIPMENTS),
        [first_batch, second_batch, second_batch],
    )
    assert_same_rows(merged, SHIPMENTS.conform(full_batch))


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        ("upsert_shipments", SHIPMENTS),
        ("upsert_risk", SHIPMENT_RISK),
        ("upsert_warehouse_health", WAREHOUSE_HEALTH),
        ("upsert_region_performance", REGION_PERFORMANCE),
        ("refresh_stale_metrics", DELIVERY_METRICS),
        ("resolve_cleared_alerts", ALERTS),
        ("compact_violation_log", SLA_VIOLATIONS),
        ("intelligence_rebuild_job", ALERTS),
    ],
)
def test_table_writes_are_idempotent(spark, awkward_tables, tmp_path, query, spec):
    QUERIES[query](spark, awkward_tables, out_dir=str(tmp_path))
    after_first_run = read_table(spark, str(tmp_path), spec)
    assert not after_first_run.isEmpty()
    QUERIES[query](spark, awkward_tables, out_dir=str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path), spec), after_first_run)


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        ("append_sla_violations", SLA_VIOLATIONS),
        ("append_alerts", ALERTS),
        ("new_delivery_metrics", DELIVERY_METRICS),
    ],
)
def test_appends_are_idempotent_and_keep_existing_rows(
    spark, awkward_tables, tmp_path, query, spec
):
    existing = read_table(spark, awkward_tables, spec)
    appended = QUERIES[query](spark, awkward_tables, out_dir=str(tmp_path))
    assert QUERIES[query](spark, awkward_tables, out_dir=str(tmp_path)).isEmpty()

    written = read_table(spark, str(tmp_path), spec)
    assert_same_rows(
        written.exceptAll(existing).select(*appended.columns),
        cast_to_spec(appended, spec),
    )
    keys = values(written, *spec.key)
    assert None not in keys
    assert len(set(keys)) == len(keys) == existing.count() + appended.count()


def cast_to_spec(df, spec: TableSpec):
    return TableSpec(
        spec.name, {name: spec.columns[name] for name in df.columns}
    ).conform(df)


@pytest.fixture(scope="module")
def refreshed_once(spark, awkward_tables, tmp_path_factory) -> FolderStore:
    store = FolderStore(
        spark, str(tmp_path_factory.mktemp("refreshed")), awkward_tables
    )
    assert "region_performance" in values(refresh(store, NOW), "finding")
    return store


@pytest.mark.parametrize("broken", REFRESHED_TABLES, ids=lambda spec: spec.name)
def test_failed_refresh_recovers_on_rerun(
    spark, awkward_tables, tmp_path, refreshed_once, broken
):
    failing_store = FailingStore(spark, str(tmp_path), awkward_tables)
    failing_store.broken = broken
    with pytest.raises(OSError, match="stopped"):
        refresh(failing_store, NOW)

    store = FolderStore(spark, str(tmp_path), awkward_tables)
    refresh(store, NOW)
    for spec in REFRESHED_TABLES:
        assert_same_rows(store.read(spec), refreshed_once.read(spec))


def test_processed_at_is_updated_only_for_changed_metrics(spark, tiny_tables, tmp_path):
    as_of = at(days=1)
    outcomes = upkeep.refresh_stale_metrics(
        spark, tiny_tables, as_of=as_of, out_dir=str(tmp_path)
    )
    written = collect_records(read_table(spark, str(tmp_path), DELIVERY_METRICS))
    updated_ids = sorted(
        row["shipment_id"] for row in written if row["processed_at"] == as_of
    )
    assert updated_ids == values(
        outcomes.filter("outcome != 'unchanged'"), "shipment_id"
    )


def test_rebuild_writes_consistent_tables(spark, small_tables, tmp_path):
    QUERIES["intelligence_rebuild_job"](spark, small_tables, out_dir=str(tmp_path))
    store = FolderStore(spark, str(tmp_path))
    assert all(store.has(spec) for spec in REFRESHED_TABLES)
    risk = store.read(SHIPMENT_RISK)
    assert values(risk, "shipment_id") == values(store.read(SHIPMENTS), "shipment_id")
    for row in collect_records(risk):
        assert row["reason"] == (
            "; ".join(row["rules_triggered"]) or "No risk factors detected"
        )
    recent_shipments = store.read_since(SHIPMENTS, at(days=13))
    assert not recent_shipments.filter("warehouse_id IS NULL").isEmpty()
    assert (
        sum(values(store.read(WAREHOUSE_HEALTH), "total_shipments"))
        == recent_shipments.count()
    )
    critical_alerts = store.read(ALERTS).filter("alert_type = 'critical_risk'")
    assert values(critical_alerts, "shipment_id") == values(
        risk.filter("risk_score >= 80"), "shipment_id"
    )
    assert_same_rows(
        store.read(SLA_VIOLATIONS).drop("violation_id", "created_at"),
        run_sql(small_tables, get_reference_sql("detect_sla_violations")),
    )


@pytest.mark.parametrize(
    ("job", "panels"),
    [
        (
            "operations_dashboard_job",
            "status_counts region_delay_split warehouse_analytics minute_trends "
            "latest_route_performance",
        ),
        (
            "intelligence_dashboard_job",
            "executive_kpis risk_distribution active_alerts high_risk_shipments top_sla_warehouses",
        ),
    ],
    ids=["operations", "intelligence"],
)
def test_rerun_replaces_panel_tables(spark, tiny_tables, tmp_path, job, panels):
    for _ in range(2):
        QUERIES[job](spark, tiny_tables, out_dir=str(tmp_path))
    for panel in panels.split():
        latest_version_dir = max((tmp_path / f"panel_{panel}").iterdir())
        spec = TableSpec.of(
            f"panel_{panel}", spark.read.parquet(str(latest_version_dir))
        )
        written = read_table(spark, str(tmp_path), spec)
        assert_same_rows(written, run_sql(tiny_tables, get_reference_sql(panel)))


def test_each_report_has_own_directory_and_header_even_if_empty(
    spark, empty_tables, tmp_path
):
    QUERIES["report_export_job"](spark, empty_tables, out_dir=str(tmp_path))
    headers = {
        file.parent.parent.name: file.read_text().strip()
        for file in tmp_path.glob("*/*/*.csv")
    }
    assert headers == {
        "daily": ",".join(SHIPMENTS.columns),
        "daily_brief": "shipment_id,status,region,distance_km,event_timestamp",
        "delays": ",".join(SHIPMENTS.columns),
        "warehouse": ",".join(WAREHOUSE_HEALTH.columns),
        "regional": "region,total_shipments,delivered,delayed,on_time_rate,trend",
        "executive": "alert_type,severity,message,created_at",
    }


def test_records_one_snapshot_per_timestamp_and_returns_latest(
    spark, tiny_tables, tmp_path
):
    store = FolderStore(spark, str(tmp_path), tiny_tables)
    for as_of in (NOW, NOW, at(days=-1)):
        assert values(record_snapshot(store, as_of), "calculated_at") == [NOW]
    assert values(store.read(EXECUTIVE_SNAPSHOTS), "calculated_at") == [
        at(days=-1),
        NOW,
    ]


def test_bottleneck_export_matches_returned_report(spark, tiny_tables, tmp_path):
    report = QUERIES["warehouse_bottlenecks"](spark, tiny_tables, out_dir=str(tmp_path))
    [export_path] = (tmp_path / "warehouse_bottlenecks").iterdir()
    assert_same_rows(
        read_csv(spark, str(export_path), report.schema).fillna(""), report
    )


def test_region_panel_ranks_by_stored_on_time_rate_ascending(
    spark, tiny_tables, tmp_path
):
    QUERIES["intelligence_dashboard_job"](spark, tiny_tables, out_dir=str(tmp_path))
    panel = spark.read.parquet(f"{tmp_path}/panel_region_performance/*")
    ranking_sql = """SELECT region, row_number() OVER (ORDER BY on_time_rate NULLS LAST, region) row_rank
        FROM region_performance"""
    assert_same_rows(
        panel.select("region", "row_rank"), run_sql(tiny_tables, ranking_sql)
    )


def test_failed_archiving_recovers_on_rerun_and_log_accepts_new_events(
    spark, store, tmp_path
):
    archivable_events = [event(1), event(2, status="delivered"), event(3, None)]
    reopened_events = [
        event(4, "B", status="delivered"),
        event(5, "B", received_at=at(days=9)),
    ]
    store.log_events(
        make_df(
            spark,
            EVENT_LOG,
            [*archivable_events, *reopened_events, event(6, "under way")],
        )
    )
    archive_path = str(tmp_path / "archive")
    failing_store = FailingStore(spark, store.root)
    failing_store.broken = EVENT_LOG
    with pytest.raises(OSError, match="stopped"):
        archive_completed_shipments(failing_store, archive_path, at(days=10))

    for _ in range(2):
        archive_completed_shipments(store, archive_path, at(days=10))
    store.log_events(
        make_df(spark, EVENT_LOG, [event(7, "new", received_at=at(days=11))])
    )
    assert values(spark.read.parquet(archive_path), "ingest_seq") == [1, 2, 3]
    assert values(store.read(SHIPMENT_EVENTS), "ingest_seq") == [4, 5, 6, 7]


def test_archiving_scans_log_four_times_without_broadcast_joins(spark, store, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    class CountingStore(FolderStore):
        def read(self, spec):
            return super().read(spec).filter(count_row.asNondeterministic()())

    events = [
        event(1),
        event(2, status="delivered"),
        event(3, None),
        event(4, "under way"),
    ]
    store.log_events(make_df(spark, EVENT_LOG, events))
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive_completed_shipments(
            CountingStore(spark, store.root), str(tmp_path / "archive"), at(days=10)
        )
    assert values(store.read(EVENT_LOG), "ingest_seq") == [4]
    assert rows_read.value == 4 * len(events)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_archiving_handles_nulls_and_duplicate_rows(
    spark, store, tmp_path, broadcast_bytes
):
    undated_event = event(1, status=None, event_timestamp=None)
    archivable_events = [
        undated_event,
        undated_event,
        event(2, status="delivered"),
        event(3, None),
    ]
    retained_events = [
        event(4, received_at=None),
        event(5, None, received_at=None),
        event(6, None, received_at=at(days=3)),
        event(7, "no status", status=None),
        event(8, "3"),
        event(8, "3"),
    ]
    store.log_events(make_df(spark, EVENT_LOG, [*archivable_events, *retained_events]))
    archive_path = str(tmp_path / "archive")
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        for _ in range(2):
            archive_completed_shipments(store, archive_path, at(days=10))
            assert values(spark.read.parquet(archive_path), "ingest_seq") == [
                1,
                1,
                2,
                3,
            ]
            assert_same_rows(
                store.read(EVENT_LOG), make_df(spark, EVENT_LOG, retained_events)
            )


def test_rows_archived_before_failure_are_removed_from_log_even_if_shipment_has_new_events(
    spark, store, tmp_path
):
    store.log_events(make_df(spark, EVENT_LOG, [event(1, status="delivered")]))
    archive_path = str(tmp_path / "archive")
    failing_store = FailingStore(spark, store.root)
    failing_store.broken = EVENT_LOG
    with pytest.raises(OSError, match="stopped"):
        archive_completed_shipments(failing_store, archive_path, at(days=10))

    store.log_events(make_df(spark, EVENT_LOG, [event(2, received_at=at(days=9))]))
    archive_completed_shipments(store, archive_path, at(days=10))
    assert values(spark.read.parquet(archive_path), "ingest_seq") == [1]
    assert values(store.read(EVENT_LOG), "ingest_seq") == [2]
