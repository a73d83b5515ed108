"""Test message decoding and validation. The malformed payloads are synthetic."""

import json
from random import Random

from tests.support import (
    NOW,
    assert_same_rows,
    at,
    make_df,
    message,
    make_raw_message,
    collect_records,
    run_sql,
)
from waybill.jobs.loads import ACCEPTED_EVENTS, split_messages
from waybill.operators.messages import (
    WIRE_NAMES,
    validate_payloads,
    decode_messages,
    fill_missing_fields,
)
from waybill.plans import feeds
from waybill.plans.base_sql import EVENT_COLUMNS
from waybill.schemas import EVENT_FIELDS, QUARANTINE, SHIPMENT_MESSAGES

COMPLETE_PAYLOAD = json.dumps(
    {
        "shipment_id": 'A"é\n',
        "device": {"status": "nested", "parts": [1, {}]},
        "latitude": "no fix",
        "longitude": -1.5e1,
        "estimated_delivery_hours": 12,
        "status": "created",
    }
)


def decode_payloads(spark, payloads) -> list[dict]:
    rows = [make_raw_message(seq, payload) for seq, payload in enumerate(payloads)]
    return collect_records(decode_messages(make_df(spark, SHIPMENT_MESSAGES, rows)))


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except json.JSONDecodeError:
        return False


def test_well_formed_flag_matches_strict_parser_on_corrupted_payloads(spark):
    rng = Random(0)
    payloads = [
        COMPLETE_PAYLOAD[:length] for length in range(len(COMPLETE_PAYLOAD) + 1)
    ]
    payloads += [
        COMPLETE_PAYLOAD + suffix
        for suffix in (" \n", "}", "]", ",", " x", COMPLETE_PAYLOAD, ',"more": {}')
    ]
    payloads += [
        f"[{COMPLETE_PAYLOAD}]",
        json.dumps(COMPLETE_PAYLOAD),
        "null",
        "{}",
        '{"latitude": "x"}',
    ]
    for _ in range(4000):
        offset = rng.randrange(len(COMPLETE_PAYLOAD))
        replacement = rng.choice(["", *"{}[]\",:\\\n' x0.-"])
        payloads.append(
            COMPLETE_PAYLOAD[:offset]
            + replacement
            + COMPLETE_PAYLOAD[offset + rng.randrange(3) :]
        )

    for payload, row in zip(payloads, decode_payloads(spark, payloads), strict=True):
        assert row["well_formed"] == is_json_object(payload), payload
        assert row["well_formed"] or all(row[name] is None for name in EVENT_FIELDS)


def test_rejects_json_envelope_injection(spark):
    event_json = message(0)["payload"]
    injection_payloads = [
        event_json + '],"x":[1',
        '1],"events":[' + event_json,
        event_json + '],"complete":true} junk',
        event_json + ',{"seal":"guess"}],"complete":true} junk',
        event_json + '],"events":[' + event_json,
        '],"events":[' + event_json,
    ]
    messages_df = make_df(
        spark,
        SHIPMENT_MESSAGES,
        [make_raw_message(0, payload) for payload in injection_payloads],
    )
    assert [
        row["failed_fields"] for row in collect_records(validate_payloads(messages_df))
    ] == ["payload"] * 6


def test_type_mismatch_does_not_affect_other_fields(spark):
    [row] = decode_payloads(spark, [COMPLETE_PAYLOAD])
    non_null_fields = {
        name: row[name] for name in EVENT_FIELDS if row[name] is not None
    }
    assert non_null_fields == {
        "shipment_id": 'A"é\n',
        "longitude": -15.0,
        "estimated_delivery_hours": 12,
        "status": "created",
    }


def test_hours_require_int32_and_string_fields_coerce_numbers(spark):
    hours = ["2147483647", "2147483648", "12.5", '"12"', "true", "[12]"]
    rows = decode_payloads(
        spark, [f'{{"actual_delivery_hours": {text}, "region": 7}}' for text in hours]
    )
    assert [row["actual_delivery_hours"] for row in rows] == [2147483647] + [None] * 5
    assert {row["region"] for row in rows} == {"7"}


def test_validation_lists_all_failed_fields_in_order(spark):
    cases = [
        (message(1, "🚚" * 20, region="r" * 50, status="", weight_kg=99999999.994), ""),
        (message(2, "x" * 21, vehicle_id=None), "shipment_id,vehicle_id"),
        (
            message(3, status=None, region="r" * 51, warehouse_id="w" * 21),
            "warehouse_id,region,status",
        ),
        (
            message(4, weight_kg=99999999.995, distance_km=-1e300),
            "weight_kg,distance_km",
        ),
        (message(5, weight_kg="heavy", timestamp="never"), ""),
        (make_raw_message(6, "{}"), "shipment_id,vehicle_id,status"),
        (make_raw_message(7, None), "payload"),
    ]
    rows = collect_records(
        validate_payloads(make_df(spark, SHIPMENT_MESSAGES, [row for row, _ in cases]))
    )
    assert [row["failed_fields"] for row in rows] == [
        failed_fields for _, failed_fields in cases
    ]
    assert [row["accepted"] for row in rows] == [
        failed_fields == "" for _, failed_fields in cases
    ]


def test_defaults_differ_for_missing_null_and_unparseable_values(spark):
    messages = [
        message(1, device={"estimated_delivery_hours": None}, actual_delivery_hours=9),
        message(2, estimated_delivery_hours=None, created_at="", timestamp=""),
        message(3, estimated_delivery_hours="soon", created_at="n/a", timestamp="n/a"),
        message(
            4,
            estimated_delivery_hours=1,
            actual_delivery_hours=9,
            timestamp=at(hours=-1),
        ),
    ]
    filled_df = fill_missing_fields(
        decode_messages(make_df(spark, SHIPMENT_MESSAGES, messages)), NOW
    )
    columns = (
        "estimated_delivery_hours",
        "created_at",
        "event_timestamp",
        "is_delayed",
    )
    assert [
        tuple(row.values()) for row in collect_records(filled_df.select(*columns))
    ] == [
        (0, None, NOW, False),
        (None, None, NOW, False),
        (None, NOW, NOW, False),
        (1, None, at(hours=-1), True),
    ]


def test_quarantine_preserves_raw_rejected_payloads(spark, store):
    messages = [message(1, weight_kg=1.005), make_raw_message(2, ' {"cut": "of')]
    split_messages(make_df(spark, SHIPMENT_MESSAGES, messages), store)
    [accepted], [rejected] = collect_records(
        store.read(ACCEPTED_EVENTS)
    ), collect_records(store.read(QUARANTINE))
    assert (accepted["message_seq"], accepted["weight_kg"]) == (1, 1.01)
    assert (rejected["payload"], rejected["failed_fields"]) == (
        ' {"cut": "of',
        "payload",
    )


def test_published_events_round_trip_unchanged(spark, awkward_tables):
    published_df = feeds.publish_events_job(spark, awkward_tables)
    expected_sql = f"SELECT ingest_seq, shipment_id AS message_key, {EVENT_COLUMNS} FROM shipment_events"
    assert_same_rows(
        published_df.drop("payload"), run_sql(awkward_tables, expected_sql)
    )
    for row in collect_records(published_df):
        assert list(json.loads(row["payload"])) == list(WIRE_NAMES.values())
