import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, at, event, make_df, collect_records, values
from waybill.operators.messages import encode_events, split_decodable
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.files import exists
from waybill.runtime.scratch import materialize, scratch_scope, get_shared_dir
from waybill.schemas import SHIPMENT_EVENTS, SHIPMENT_RISK, TableSpec
from waybill.sources import exports
from waybill.sources.feeds import from_kafka_records, to_kafka_records

NOTES_SPEC = TableSpec(
    "notes", {"note": "string", "at": "timestamp", "again": "string"}
)

SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from("a ,\"'\\\n\r\t#;é🚚\ufeff\u2028"), max_size=6
)


def notes(spark, texts):
    rows = [
        {"note": text, "at": at(microseconds=i), "again": text}
        for i, text in enumerate(texts)
    ]
    return make_df(spark, NOTES_SPEC, rows)


@settings(max_examples=8)
@given(st.lists(st.none() | SPECIAL_CHAR_TEXT, min_size=40))
@example(["", None, '""', "\r\n", "\r", " ", "#", "null", "\\", "x" * 100_000])
def test_csv_and_json_round_trips(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("export"))
    df = notes(spark, texts)
    assert_same_rows(
        exports.read_json(spark, exports.export_json(df, export_dir), NOTES_SPEC.ddl),
        df,
    )
    csv_df = exports.read_csv(spark, exports.export_csv(df, export_dir), NOTES_SPEC.ddl)
    assert_same_rows(csv_df, notes(spark, [text or None for text in texts]))


def test_exports_are_readable_by_standard_parsers(spark, tmp_path):
    row = {
        "shipment_id": ' a,"b"\n',
        "rules_triggered": ["x", "y"],
        "created_at": at(microseconds=1),
    }
    df = make_df(spark, SHIPMENT_RISK, [row]).coalesce(1)
    expected = row | {"created_at": "2025-03-15T00:00:00.000001Z"}

    [csv_file] = Path(exports.export_csv(df, str(tmp_path))).glob("*.csv")
    with csv_file.open(newline="") as handle:
        empty_row = dict.fromkeys(SHIPMENT_RISK.columns, "")
        assert list(csv.DictReader(handle)) == [
            empty_row | expected | {"rules_triggered": "x; y"}
        ]

    [json_file] = Path(exports.export_json(df, str(tmp_path))).glob("*.json")
    assert (
        json.loads(json_file.read_text())
        == dict.fromkeys(SHIPMENT_RISK.columns) | expected
    )
    assert [csv_file.parent.name, json_file.parent.name] == ["000001", "000002"]


def test_events_round_trip_through_kafka_records(spark):
    events_df = make_df(
        spark, SHIPMENT_EVENTS, [event(seq, region="é") for seq in (3, 1, 2)]
    )
    produced_records = collect_records(to_kafka_records(encode_events(events_df)))
    assert [record["headers"][0]["value"] for record in produced_records] == [
        b"1",
        b"2",
        b"3",
    ]
    assert {record["key"] for record in produced_records} == {b"A"}

    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
    }
    topic_records = [
        {
            "key": record["key"],
            "value": record["value"],
            "partition": 2,
            "offset": offset,
        }
        for offset, record in enumerate(produced_records)
    ]
    topic_df = make_df(
        spark,
        TableSpec("topic", kafka_schema | {"timestamp": "timestamp"}),
        topic_records,
    )
    decoded_df, _ = split_decodable(from_kafka_records(topic_df))
    ingest_columns = ("ingest_seq", "received_at")
    assert_same_rows(decoded_df.drop(*ingest_columns), events_df.drop(*ingest_columns))
    timestamps = [ts for _, ts in values(decoded_df, "ingest_seq", "event_timestamp")]
    assert timestamps == sorted(timestamps)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        files = scoped_df.inputFiles()
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
