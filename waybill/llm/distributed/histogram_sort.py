"""Histogram sort (Kalé and Krishnan, 1993) with built-in functions only.

Every round counts, over all partitions, the exact weight between candidate keys called probes.
Where a wanted boundary is still too far from a probe, the next round probes that stretch more
finely. The rows are then exchanged once. Since the weight below each splitter is known exactly,
running totals over the whole table need nothing but a window inside each range.

The rounds read a scratch table of keys and weights. Only the histogram is collected, and its size
follows the number of ranges, not of rows. A key that so many rows share that a boundary has to fall
among them is widened into a run of keys, over which those rows are spread.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from waybill.llm.distributed.texts import temp_column_name
from waybill.runtime.scratch import materialize
from waybill.runtime.session import get_shuffle_partitions

KEY_TYPE = "decimal(38,0)"
PROBES_PER_ROUND = 4096
MIN_PROBES_PER_SPLITTER = 8
# The ranges within a part only share out its work, so they need not be very even.
RANGE_TOLERANCE = 0.2
SALTS_PER_HOT_KEY = 1 << 32


class Boundary(NamedTuple):
    """A key, and the rows with smaller keys."""

    key: int
    rows: int
    weight: int


class Bucket(NamedTuple):
    """The rows between two probes, from their lowest key to just above their highest."""

    start: Boundary
    end: Boundary


class Splitters(NamedTuple):
    """The boundaries found, and the keys whose many rows kept one from its mark."""

    boundaries: list[Boundary]
    crowded: list[int]


def composite_key(major: Column, minor: Column) -> Column:
    """One key that orders by ``major``, a signed 63-bit integer, and then by a 64-bit ``minor``.

    Rows of one major value are split between ranges only where the tolerance demands it.
    """
    return major.cast(KEY_TYPE) * expr(f"{1 << 64}BD") + (minor + expr(f"{1 << 63}BD"))


def histogram_sort(
    rows: DataFrame,
    key: Column,
    weight: Column,
    *,
    parts: int = 1,
    tolerance: float = 0.01,
    into: str = "place",
) -> DataFrame:
    """Sort rows by an integer key into ``parts`` of equal weight, and say where each one lies.

    The added struct ``into`` holds the ``part``, and the ``rows_before`` and ``weight_before`` the
    row in that part. Each part's weight is within ``tolerance`` of the mean, or as near as whole
    rows allow. Large parts span several partitions. Rows with equal keys come in any order, and are
    parted where they would overfill a part or a partition; ``rows`` is then stored once before.

    Keys and weights must not be null. ``rows`` is read twice and must not change in between.
    """
    key = key.cast(KEY_TYPE)
    weight = weight.cast("long")
    per_part = ceil(get_shuffle_partitions(rows.sparkSession) / parts)
    slacks = [
        RANGE_TOLERANCE if number % per_part else per_part * tolerance / 2
        for number in range(1, parts * per_part)
    ]
    keys = materialize(rows.select(key.alias("key"), weight.alias("weight")))
    boundaries, crowded = find_splitters(keys, slacks)
    widened = temp_column_name()
    if crowded:
        # Stored, because a task that is run again could spread the rows differently.
        rows = materialize(rows.withColumn(widened, _salt_hot_keys(key, crowded)))
        key = col(widened)
        keys = rows.select(key.alias("key"), weight.alias("weight"))
        boundaries, _ = find_splitters(keys, slacks)

    starts = [Boundary(0, 0, 0), *boundaries]
    part_starts = [starts[number - number % per_part] for number in range(len(starts))]
    rows_below = _array_literal(
        [a.rows - b.rows for a, b in zip(starts, part_starts)], "long"
    )
    weight_below = _array_literal(
        [a.weight - b.weight for a, b in zip(starts, part_starts)], "long"
    )

    name = temp_column_name()
    number = col(name)
    in_order = Window.partitionBy(number).orderBy(key)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = struct(
        floor(number / per_part).cast("int").alias("part"),
        (rows_below[number] + row_number().over(in_order) - 1).alias("rows_before"),
        (weight_below[number] + F.sum(weight).over(so_far) - weight).alias(
            "weight_before"
        ),
    )
    numbered = rows.withColumn(
        name, _bisect_right([start.key for start in starts[1:]], key)
    )
    placed = numbered.repartitionById(len(starts), number).withColumn(into, place)
    return placed.drop(name, widened)


def find_splitters(keys: DataFrame, slacks: Sequence[float]) -> Splitters:
    """Boundaries that cut ``key`` into ``len(slacks) + 1`` ranges of equal ``weight``.

    Each may miss its mark by its slack, which is a share of one range's weight.
    """
    probes: list[int] = []
    while buckets := _compute_histogram(keys, probes):
        ends = [bucket.end.weight for bucket in buckets]
        range_weight = ends[-1] / (len(slacks) + 1)
        splitters, crowded, to_keep, too_coarse = [], set(), set(), Counter()
        for number, slack in enumerate(slacks, 1):
            mark = number * range_weight
            bucket = buckets[bisect_left(ends, mark)]
            miss, nearest = min((abs(edge.weight - mark), edge) for edge in bucket)
            splitters.append(nearest)
            to_keep |= {bucket.start.key, bucket.end.key}
            if miss <= slack * range_weight:
                continue
            if bucket.end.key - bucket.start.key > 1:
                too_coarse[bucket] += 1
            elif bucket.end.rows - bucket.start.rows > 1:
                crowded.add(bucket.start.key)
        if not too_coarse:
            return Splitters(splitters, sorted(crowded))
        each = max(MIN_PROBES_PER_SPLITTER, PROBES_PER_ROUND // too_coarse.total())
        finer = (
            _generate_probes(bucket, each * marks)
            for bucket, marks in too_coarse.items()
        )
        probes = sorted(to_keep.union(*finer))
    return Splitters([Boundary(0, 0, 0)] * len(slacks), [])


def _salt_hot_keys(key: Column, crowded: Sequence[int]) -> Column:
    """Keys in the same order, in which each crowded one has become a run of many."""
    crowds_below = _bisect_right(crowded, key - 1)
    is_crowded = _bisect_right(crowded, key) > crowds_below
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(SALTS_PER_HOT_KEY))
    return key + crowds_below * SALTS_PER_HOT_KEY + when(is_crowded, salt).otherwise(0)


def _generate_probes(bucket: Bucket, at_most: int) -> range:
    """Multiples of a power of two, so that they fall between major values while they can."""
    step = 1 << ((bucket.end.key - bucket.start.key - 1) // at_most).bit_length()
    return range((bucket.start.key // step + 1) * step, bucket.end.key, step)


def _compute_histogram(keys: DataFrame, probes: Sequence[int]) -> list[Bucket]:
    counted = keys.groupBy(_bisect_right(probes, col("key")).alias("bucket")).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("weight")
    )
    buckets, rows, weight = [], 0, 0
    for _, lowest, highest, more_rows, more_weight in sorted(counted.collect()):
        start = Boundary(int(lowest), rows, weight)
        rows = rows + more_rows
        weight = weight + more_weight
        buckets.append(Bucket(start, Boundary(int(highest) + 1, rows, weight)))
    return buckets


def _bisect_right(probes: Sequence[int], key: Column) -> Column:
    """How many of the sorted probes are at most ``key``, by binary search."""
    table = _array_literal(probes, KEY_TYPE)
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )

    def advance(state: Column, step: Column) -> Column:
        passed = get(table, state["found"] + step - 1) <= state["key"]
        return state.withField(
            "found", state["found"] + when(passed, step).otherwise(0)
        )

    # The key rides in the state, or it would be computed again in every step.
    start = struct(key.alias("key"), lit(0).alias("found"))
    typed = start.cast(f"struct<key: {KEY_TYPE}, found: int>")
    return aggregate(steps, typed, advance, lambda state: state["found"])


def _array_literal(values: Sequence[int], kind: str) -> Column:
    """A constant array, sent to the JVM in one call however long it is."""
    return from_json(lit(str(list(values))), f"array<{kind}>")
