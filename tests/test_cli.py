import shlex
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, run_sql, get_reference_sql, values
from waybill import schemas
from waybill.cli import build_parser, main
from waybill.cli.options import open_feed
from waybill.operators.routes import route_windows
from waybill.plans import QUERIES
from waybill.sources.folders import FolderStore, read_table
from waybill.streaming.trackers import VEHICLE_POSITIONS


@pytest.fixture
def run(spark, tiny_tables, tmp_path, capsys):
    """Run a CLI command, substituting the ``{data}`` and ``{work}`` paths, and return stdout."""

    def run_command(command: str) -> str:
        main(shlex.split(command.format(data=tiny_tables, work=tmp_path)), spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_published_events_to_reports(run, spark, tiny_tables, tmp_path):
    table_args = "--tables {work}/tables --as-of 2025-03-29"
    run("publish --events {data}/shipment_events.parquet --target {work}/topic")
    output = run(
        "intelligence --source {work}/topic --checkpoints {work}/progress " + table_args
    )
    assert "warehouse" in output
    assert "violation" not in run("refresh " + table_args)

    shipment_count = read_table(
        spark, str(tmp_path / "tables"), schemas.SHIPMENTS
    ).count()
    assert f"|{shipment_count} " in run("snapshot " + table_args)
    count_sql = "SELECT sum(shipment_count) FROM v_risk_distribution"
    assert f"|{shipment_count} " in run(f"sql '{count_sql}' {table_args}")
    assert "daily_brief" in run("export-reports --out {work}/reports " + table_args)
    assert "bottlenecks" in run(
        "intelligence-dashboard --out {work}/panels " + table_args
    )
    run("compact shipments --tables {work}/tables")
    assert "/shipments/write=00000001" in run("superseded --tables {work}/tables")
    assert (
        read_table(spark, str(tmp_path / "tables"), schemas.SHIPMENTS).count()
        == shipment_count
    )


@pytest.mark.parametrize(
    ("command", "spec", "query"),
    [
        (
            "ingest --source {data}/shipment_messages.parquet",
            schemas.EVENT_LOG,
            "stream_ingest_job",
        ),
        (
            "track vehicle-positions --source {data}/shipment_events.parquet",
            VEHICLE_POSITIONS,
            "stream_vehicle_positions",
        ),
        (
            "shipment-state --source {data}/shipment_messages.parquet --seed {data} "
            "--as-of 2025-03-29",
            schemas.SHIPMENTS,
            "shipment_state_job",
        ),
    ],
    ids=["ingest", "track", "state"],
)
def test_streaming_commands_are_idempotent_on_rerun(
    run, spark, tiny_tables, tmp_path, command, spec, query
):
    for _ in range(2):
        run(command + " --tables {work}/tables --checkpoints {work}/progress --once")
    actual_df = read_table(spark, str(tmp_path / "tables"), spec).drop(
        "processed_at", "received_at"
    )
    if spec == schemas.EVENT_LOG:
        actual_df = actual_df.withColumnRenamed("ingest_seq", "message_seq")
    assert_same_rows(actual_df, run_sql(tiny_tables, get_reference_sql(query)))


def test_other_batch_commands(run, spark, tmp_path):
    run(
        "rebuild --events {data}/shipment_events.parquet --tables {work}/t --as-of 2025-03-29"
    )
    assert not read_table(spark, str(tmp_path / "t"), schemas.SHIPMENT_RISK).isEmpty()
    run("load-events --events {data}/shipment_events.parquet --out {work}/log")
    assert (tmp_path / "log" / "dated_events" / "event_date=2025-03-20").is_dir()
    assert "minute_trends" in run("operations-dashboard --tables {data} --out {work}/p")


def test_event_queries_and_rebuild_read_ingest_output(run, spark, tmp_path):
    tables_dir = str(tmp_path / "t")
    table_args = " --tables {work}/t"
    run(
        "ingest --source {data}/shipment_messages.parquet --checkpoints {work}/c --once"
        + table_args
    )
    assert (tmp_path / "t/shipment_events.parquet/event_date=2025-03-20").is_dir()
    for name in ("latest_positions", "route_performance"):
        assert_same_rows(
            QUERIES[name](spark, tables_dir),
            run_sql(tables_dir, get_reference_sql(name)),
        )

    run(
        "rebuild --events {work}/t/shipment_events.parquet --as-of 2025-03-29"
        + table_args
    )
    (tmp_path / "nothing").mkdir()
    for invalid_source in ("{work}/nothing", "{work}/nowhere", "{data}/alerts.parquet"):
        with pytest.raises(SystemExit):
            run(f"rebuild --events {invalid_source}{table_args}")
    expected = run_sql(tables_dir, get_reference_sql("intelligence_rebuild_job"))
    risk_df = read_table(spark, tables_dir, schemas.SHIPMENT_RISK)
    assert len(expected) > 0
    assert_same_rows(risk_df.select(*expected.column_names), expected)


def test_route_chart_falls_back_to_stored_windows(run, spark, tiny_tables, tmp_path):
    windows_df = route_windows(read_table(spark, tiny_tables, schemas.SHIPMENT_EVENTS))
    FolderStore(spark, str(tmp_path / "t")).replace(
        schemas.ROUTE_PERFORMANCE, windows_df
    )
    run("operations-dashboard --out {work}/p --end 2025-03-20 --tables {work}/t")
    chart_df = spark.read.parquet(f"{tmp_path}/p/panel_latest_route_performance/*")
    expected = values(
        windows_df.filter("window_start < '2025-03-20T00:00:00Z'"),
        "region",
        "window_start",
    )
    assert expected and dict(values(chart_df, "region", "window_start")) == dict(
        expected
    )


def test_query_options_are_derived_from_function_signature(run, spark):
    command = (
        "query recent_shipments --tables {data} --status '' --region south --limit 3"
    )
    actual_df = spark.read.json(run(command + " --json {work}").strip())
    assert values(actual_df, "row_rank", "region") == [
        (1, "south"),
        (2, "south"),
        (3, "south"),
    ]


def test_every_query_has_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args(["query", name, "--tables", "t"]).run for name in QUERIES
    )


def test_trigger_interval_defaults_to_ten_seconds():
    args = build_parser().parse_args(
        "ingest --source s --tables t --checkpoints c".split()
    )
    assert (args.interval, args.once) == (timedelta(seconds=10), False)


def test_kafka_url_is_parsed_into_reader_options():
    ssl_properties = {"security.protocol": "SSL"}
    topic = open_feed(
        "kafka://a:9092,b:9092/events", batch_limit=50, properties=ssl_properties
    )
    assert topic.reader_options() == {
        "kafka.security.protocol": "SSL",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "50",
    }


def test_missing_directory_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("refresh --tables {work}/nowhere")
    assert "No folder" in capsys.readouterr().err
