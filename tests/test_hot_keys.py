from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import at, event, make_df, settings, values
from waybill.operators.hot_keys import (
    chunk_hot_keys,
    find_hot_keys,
    hot_key_hashes,
    order_statistics,
    salted_lookup,
)
from waybill.operators.stays import status_transitions
from waybill.schemas import SHIPMENT_EVENTS, TableSpec

READINGS_SPEC = TableSpec("readings", {"key": "string", "value": "bigint"})

pytestmark = pytest.mark.usefixtures("eager_splitting")


def readings(spark, pairs):
    return make_df(
        spark, READINGS_SPEC, [{"key": key, "value": value} for key, value in pairs]
    )


def test_finds_hot_keys_at_or_above_frequency_threshold(spark):
    keys = ["at"] * 100 + ["below"] * 99 + [None] * 300 + [f"k{n}" for n in range(501)]
    hot_keys_df = find_hot_keys(
        readings(spark, [(key, 0) for key in keys]), ["key"], one_in=10
    )
    assert values(hot_keys_df) == [(None, 300, 1000), ("at", 100, 1000)]


def test_salted_lookup_distributes_hot_key_and_matches_each_row_once(spark):
    skewed_df = readings(
        spark, [(None, n) for n in range(4000)] + [("cold", -1), ("absent", -2)]
    )
    lookup_df = readings(spark, [(None, 1), ("cold", 2)]).toDF("key", "found")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_lookup(
            skewed_df, lookup_df, ["key"], hot_key_hashes(skewed_df, ["key"])
        )
        matches, partition_ids = zip(
            *joined_df.select("found", spark_partition_id()).collect()
        )
    assert Counter(matches) == {1: 4000, 2: 1, None: 1}
    assert max(Counter(partition_ids).values()) < 1300


def test_hot_key_is_split_into_small_ordered_chunks(spark):
    pairs = [("hot", n) for n in range(3000)] + [("hot", 7)] * 3000
    pairs += [(f"k{n}", n) for n in range(3000)]
    Random(0).shuffle(pairs)
    chunked_df = chunk_hot_keys(readings(spark, pairs), ["key"], ["value"])

    hot_rows = values(chunked_df.filter("key = 'hot'"), "value", "chunk", "copies")
    chunks = [chunk for _, chunk, _ in hot_rows]
    assert chunks == sorted(chunks)
    assert max(Counter(chunks).values()) < len(pairs) / 30
    assert sum(copies for _, _, copies in hot_rows) == 6000
    assert set(values(chunked_df.filter("key != 'hot'"), "chunk", "copies")) == {
        (None, 1)
    }


@pytest.mark.parametrize("spread", [2, 10, 10**9])
def test_order_statistics_match_python_reference(spark, spread):
    rng = Random(spread)
    sizes = {"even": 1000, "odd": 1001, None: 600, "one": 1, "two": 2, "three": 3}
    groups = {
        key: [rng.randrange(spread) for _ in range(size)] for key, size in sizes.items()
    }
    groups["halves"] = [1, 4] * 300
    pairs = [(key, value) for key, group in groups.items() for value in [*group, None]]

    actual = values(order_statistics(readings(spark, pairs), ["key"], "value"))
    assert {key: stats for key, *stats in actual} == {
        key: [len(group), median(group), max(group)] for key, group in groups.items()
    }


@pytest.mark.parametrize("change_chance", [0.005, 0.1, 0.9])
def test_status_runs_are_merged_across_chunk_boundaries(spark, change_chance):
    rng = Random(0)
    events, status = [], "a"
    for seq in range(1200):
        status = rng.choice("abc") if rng.random() < change_chance else status
        shipment_id = rng.choice(["hot", "hot", "warm", f"cold{seq // 40}"])
        fields = {
            "status": status,
            "warehouse_id": str(seq),
            "event_timestamp": at(hours=seq // 3),
        }
        events.append(event(seq, shipment_id, **fields))

    events_by_shipment = defaultdict(list)
    for row in events:
        events_by_shipment[row["shipment_id"]].append(row)
    expected = []
    for rows in events_by_shipment.values():
        run_starts = [
            next(run) for _, run in groupby(rows, key=lambda row: row["status"])
        ]
        for prev, curr in pairwise(run_starts):
            hours = (
                curr["event_timestamp"] - prev["event_timestamp"]
            ).total_seconds() / 3600
            expected.append(
                (prev["warehouse_id"], prev["status"], curr["status"], hours)
            )

    rng.shuffle(events)
    assert values(
        status_transitions(make_df(spark, SHIPMENT_EVENTS, events * 2))
    ) == sorted(expected)
