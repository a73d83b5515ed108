"""Skew handling for ordered per-key operations, where one key may hold a large share of all rows.

Each window partition is processed by a single task. ``chunk_hot_keys`` therefore splits each hot
key into consecutive chunks that can be windowed in parallel, and ``with_cross_chunk_aggregates``
adds aggregates over the key's other chunks. When no key is hot, both reduce to a plain window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from waybill.operators.rows import null_safe_join, key_hash
from waybill.runtime.scratch import materialize
from waybill.runtime.session import get_shuffle_partitions

# Session setting: a key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.waybill.minHotKeyRows"
MIN_HOT_ROWS = 100_000

BUCKETS_PER_HOT_KEY = 16
CHUNKS_PER_PARTITION = 4


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], one_in: int, min_rows: int = 0
) -> DataFrame:
    """Find the keys with at least ``1 / one_in`` of all rows and at least ``min_rows`` rows.

    Returns at most ``one_in`` rows, with the key and the exact counts ``key_rows`` and
    ``all_rows``. Counting by hash bucket first prunes nearly all keys, so only those in candidate
    buckets are shuffled. If no bucket qualifies, Spark skips the second scan of the input.
    """
    bucket = pmod(key_hash(key), lit(one_in * BUCKETS_PER_HOT_KEY))
    keys = rows.select(*key, bucket.alias("bucket"))
    candidate_buckets = (
        keys.groupBy("bucket")
        .count()
        .withColumn("all_rows", F.sum("count").over(Window.partitionBy()))
        .filter((col("count") * one_in >= col("all_rows")) & (col("count") >= min_rows))
    )
    # Safe to broadcast: there are at most `one_in` candidate buckets.
    return (
        keys.join(broadcast(candidate_buckets), "bucket")
        .groupBy(*key)
        .agg(count("*").alias("key_rows"), F.max("all_rows").alias("all_rows"))
        .filter(
            (col("key_rows") * one_in >= col("all_rows"))
            & (col("key_rows") >= min_rows)
        )
    )


def hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the keys large enough to fill a shuffle partition by themselves."""
    partitions = get_shuffle_partitions(rows.sparkSession)
    min_rows = int(rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    hot_keys = find_hot_keys(rows, key, partitions, min_rows)
    return [row[0] for row in hot_keys.select(key_hash(key)).collect()]


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to spread them over tasks."""
    if not hot_hashes:
        return null_safe_join(rows, lookup, key, "left")
    partitions = get_shuffle_partitions(rows.sparkSession)
    n_salts = when(
        key_hash(key).isin(hot_hashes), partitions * CHUNKS_PER_PARTITION
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*key, "_salt"], "left").drop("_salt")


def chunk_hot_keys(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``chunk`` and ``copies`` columns, splitting hot keys so that no chunk overloads a task.

    A hot key's rows are deduplicated, with the count in ``copies``, and its chunk numbers increase
    with ``order_by``. Other rows have a null chunk and one copy. ``rows`` is read several times.
    """
    partitions = get_shuffle_partitions(rows.sparkSession)
    hot_hashes = hot_key_hashes(rows, key)
    unchunked = rows.selectExpr("*", "bigint(1) AS copies", "int(NULL) AS chunk")
    if not hot_hashes:
        return unchunked
    is_hot = key_hash(key).isin(hot_hashes)
    hot_chunks = (
        rows.filter(is_hot)
        .groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
        .repartitionByRange(partitions * CHUNKS_PER_PARTITION, *key, *order_by)
        .withColumn("chunk", spark_partition_id())
    )
    # Range boundaries vary between evaluations, so materialize to keep the chunks stable.
    return unchunked.filter(~is_hot).unionByName(materialize(hot_chunks))


def chunk_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and chunk, for the output of ``chunk_hot_keys``."""
    return Window.partitionBy(key_hash([*key, "chunk"]), *key, "chunk")


def with_cross_chunk_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add ``earlier`` and ``later``: a sum, min or max over a key's preceding and following chunks.

    Each is null where there is no such chunk.
    """
    key_window = Window.partitionBy(*key).orderBy("chunk")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("chunk"))
    chunk_aggregates = (
        rows.filter("chunk IS NOT NULL")
        .groupBy(*key, "chunk")
        .agg(agg_func(value_col).alias("own"))
        .select(
            *key,
            "chunk",
            agg_func("own").over(preceding_window).alias("earlier"),
            agg_func("own").over(following_window).alias("later"),
        )
    )
    # Safe to broadcast: one row per chunk and hot key, so at most a few per shuffle partition.
    return null_safe_join(rows, broadcast(chunk_aggregates), [*key, "chunk"], "left")


def order_statistics(rows: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Compute the ``size``, exact ``median`` and ``maximum`` of each key's non-null values.

    Avoids Spark's built-in exact median, which holds all of a key's values in one task's memory.
    """
    values = chunk_hot_keys(
        rows.select(*key, column).filter(isnotnull(column)), key, [column]
    )
    window = chunk_window(key).orderBy(column)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        with_cross_chunk_aggregates(values, key, F.sum, "copies")
        .withColumns(
            {
                "so_far": F.sum("copies").over(running_window),
                "in_chunk": F.sum("copies").over(full_window),
            }
        )
        .selectExpr(
            "*",
            "zeroifnull(earlier) + so_far - copies AS below",
            "zeroifnull(later) + in_chunk - so_far AS above",
        )
    )
    is_median_row = expr("abs(below - above) <= copies")
    return ranked.groupBy(*key).agg(
        F.sum("copies").alias("size"),
        avg(when(is_median_row, col(column))).alias("median"),
        F.max(column).alias("maximum"),
    )
