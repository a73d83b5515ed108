"""Small edge-case tables: nulls, ties, duplicates, extremes, unusual text and a hot shipment key.

All values are synthetic. They are sampled at random from pools of boundary values at and around
the rule thresholds.
"""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import at, write_table
from waybill import schemas

HOT_SHIPMENT_ID = "HOT"
SHIPMENT_IDS = [f"S{number}" for number in range(260)] + [
    "s1",
    "",
    "Unknown",
    "🚚",
    "ｚ",
    "x" * 21,
]
EDGE_CASE_STRINGS = [
    'a,"b"',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "back\\slash",
    "",
]
WAREHOUSES = ["W1"] * 6 + ["W2"] * 3 + ["W3", "w1", "Unknown", "", "🏭", "ｗ", None]
REGIONS = (
    ["north"] * 8
    + ["south"] * 6
    + ["NORTH", "north ", "unknown", None, *EDGE_CASE_STRINGS]
)
STATUSES = [*schemas.STATUSES] * 3 + ["delivered", "Delivered", "delayed ", ""]
SEVERITIES = ["Critical", "High", "Medium", "Low", "high"]
FLAGS = [True, False, False, None]
HOURS = [0, 1, 3, 4, 4, 5, 6, 7, 12, 18, 19, 30, 31, 60, -2, None]
EXTREME_HOURS = [2**31 - 1, -(2**31)]
AMOUNTS = [0, -1.15, 0.01, 10.05, 800, 800.01, 1000, 1000.01, 1500, 99999999.99, None]
RATES = [0, 10, 15, 20, 20.01, 45, 65, 100, None]
STORED_TIMESTAMPS = [
    *(at(hours=-hours) for hours in (0, 1, 2, 3, 5, 12, 24, 30, 50, 72, 80, 168)),
    at(hours=-24, microseconds=1),
    at(microseconds=-1),
    at(microseconds=1),
    at(days=300),
    datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    '{"a": "x"',
    '{"a": 1} tail',
    "{'a': 1}",
]
MISTYPED_VALUES = ["soon", "12", True, 2.5, 1e12, [1], {"a": 1}]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2025",
    "12:30",
    "2025-02-30T00:00:00Z",
    "2025-03-28T10:00:00",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    pick = rng.choice

    def random_arrival_time() -> datetime:
        hours = pick([rng.randrange(-30, 340), rng.randrange(300, 340)])
        return at(
            hours=hours, minutes=pick([0, 0, 5, 59]), microseconds=pick([0, 0, -1])
        )

    def make_record(shipment_id: str | None, created_at, event_timestamp) -> dict:
        return {
            "shipment_id": shipment_id,
            "vehicle_id": pick([f"V{rng.randrange(200)}"] * 8 + ["V0", ""]),
            "warehouse_id": pick(WAREHOUSES),
            "region": pick(REGIONS),
            "latitude": pick(
                [rng.uniform(-1, 1)] * 12 + [90.0, -90.0, 91.0, -0.0, None]
            ),
            "longitude": pick([rng.uniform(-1, 1)] * 12 + [180.0, -180.0, 181.0, None]),
            "status": pick(STATUSES),
            "weight_kg": pick(AMOUNTS),
            "distance_km": pick(AMOUNTS),
            "created_at": created_at,
            "estimated_delivery_hours": pick(HOURS),
            "actual_delivery_hours": pick(HOURS * 6 + EXTREME_HOURS),
            "event_timestamp": event_timestamp,
        }

    def make_event(received_at: datetime) -> dict:
        lag_seconds = pick([0, 0, 0, 1, 600, 601, -1, 7200, 86400 * 2])
        sent_at = pick(
            [received_at - timedelta(seconds=lag_seconds)] * 9
            + [pick(STORED_TIMESTAMPS)]
        )
        created_at = pick(
            [received_at - timedelta(hours=pick([0, 0, 2, 30, -30]))] * 9 + [None]
        )
        shipment_id = pick([HOT_SHIPMENT_ID, pick(SHIPMENT_IDS), pick(SHIPMENT_IDS)])
        row = make_record(shipment_id, created_at, sent_at)
        return row | {
            name: None for name in schemas.REQUIRED_FIELDS if rng.random() < 0.03
        }

    def make_payload(received_at: datetime) -> str | None:
        body = make_event(received_at)
        body["timestamp"] = body.pop("event_timestamp")
        match rng.randrange(12):
            case 0:
                return pick(MALFORMED_PAYLOADS)
            case 1:
                del body[pick(["estimated_delivery_hours", *body])]
            case 2:
                numeric_fields = ["latitude", "weight_kg", "estimated_delivery_hours"]
                body[pick(numeric_fields)] = pick(MISTYPED_VALUES)
            case 3:
                body[pick(["created_at", "timestamp"])] = pick(INVALID_TIMESTAMPS)
            case 4:
                body["distance_km"] = pick(
                    [1.005, -2.675, 1000.004, 99999999.995, 99999999.994]
                )
        return json.dumps(
            body, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
        )

    # received_at is deliberately out of order relative to ingest_seq.
    events = []
    for seq in range(0, 4500, 3):
        received_at = random_arrival_time()
        fields = (
            pick(events) if events and rng.random() < 0.05 else make_event(received_at)
        )
        events.append(fields | {"ingest_seq": seq, "received_at": received_at})
    events[7]["latitude"] = float("nan")
    events += rng.choices(events, k=100) + [events[0]] * 300
    rng.shuffle(events)
    write_table(output_dir, schemas.SHIPMENT_EVENTS, events)

    messages = [
        {"message_seq": seq, "received_at": random_arrival_time()} for seq in range(900)
    ]
    rng.shuffle(messages)
    rows = [row | {"payload": make_payload(row["received_at"])} for row in messages]
    write_table(output_dir, schemas.SHIPMENT_MESSAGES, rows)

    shipments = [
        make_record(shipment_id, pick(STORED_TIMESTAMPS), pick(STORED_TIMESTAMPS))
        | {"is_delayed": pick(FLAGS), "processed_at": pick(STORED_TIMESTAMPS)}
        for shipment_id in [
            *rng.sample(SHIPMENT_IDS, 150),
            *(f"T{n}" for n in range(400)),
        ]
    ]
    write_table(output_dir, schemas.SHIPMENTS, shipments)
    _write_stale_tables(output_dir, rng)


def _write_stale_tables(output_dir: Path, rng: Random) -> None:
    """Write tables that simulate stale output of earlier runs, inconsistent with all other data."""
    value_pools = {
        "shipment_id": [HOT_SHIPMENT_ID] * 100 + SHIPMENT_IDS,
        "warehouse_id": WAREHOUSES,
        "region": REGIONS,
        "status": STATUSES,
        "risk_score": [0, 29, 59, 60, 79, 80, 100, None],
        "risk_level": [*SEVERITIES, None],
        "severity": SEVERITIES,
        "alert_type": ["delayed_shipment", "warehouse_bottleneck", "critical_risk"],
        "capacity": [100, 20, 3, 0, -5, None],
        "string": [*EDGE_CASE_STRINGS, None],
        "int": HOURS,
        "bigint": [101, 500],
        "boolean": FLAGS,
        "timestamp": STORED_TIMESTAMPS,
        "array<string>": [None, [], ["a", "b"]],
    }

    def write_random_table(
        spec: schemas.TableSpec, keys, transform: Callable[[dict], dict] = dict
    ) -> None:
        key_column, *value_columns = spec.columns
        choices = {
            name: value_pools.get(name) or value_pools.get(spec.columns[name], RATES)
            for name in value_columns
        }
        rows = [
            transform(
                {key_column: key}
                | {name: rng.choice(pool) for name, pool in choices.items()}
            )
            for key in keys
        ]
        write_table(output_dir, spec, rows)

    def maybe_nullify_unrelated_keys(alert: dict) -> dict:
        key_by_type = {
            "critical_risk": "shipment_id",
            "warehouse_bottleneck": "warehouse_id",
        }
        unrelated_keys = {"shipment_id", "warehouse_id", "region"} - {
            key_by_type.get(alert["alert_type"])
        }
        return alert if rng.random() < 0.2 else alert | dict.fromkeys(unrelated_keys)

    write_random_table(
        _legacy_spec(schemas.REGION_PERFORMANCE), ["north", "south", "", "closed"]
    )
    write_random_table(
        schemas.WAREHOUSE_HEALTH,
        ["W1", "W2", "w1", "Unknown", "", "🏭", "ｗ", "closed"],
    )
    write_random_table(schemas.DELIVERY_METRICS, rng.sample(SHIPMENT_IDS, 120))
    write_random_table(schemas.SHIPMENT_RISK, rng.sample(SHIPMENT_IDS, 180))
    write_random_table(schemas.SLA_VIOLATIONS, range(150))
    write_random_table(schemas.ALERTS, range(300), maybe_nullify_unrelated_keys)


def write_empty_tables(output_dir: Path) -> None:
    for spec in schemas.CORE_TABLES:
        write_table(output_dir, _legacy_spec(spec), [])


def _legacy_spec(spec: schemas.TableSpec) -> schemas.TableSpec:
    legacy_columns = {
        name: dtype
        for name, dtype in spec.columns.items()
        if name not in schemas.TREND_BASELINE_COLUMNS
    }
    return schemas.TableSpec(spec.name, legacy_columns)
