"""Helpers for running streaming queries that write micro-batches to a store."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import to_interval_string, from_micros
from waybill.runtime.scratch import cached

log = logging.getLogger(__name__)

BATCH_INTERVAL = timedelta(seconds=10)

# Default streaming settings, applied unless already set on the session.
STREAM_SETTINGS = {
    # Use RocksDB because per-shipment state would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Batches are cached too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Called with a cached, non-empty batch and the tag that identifies its writes.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming job.

    With ``interval=None``, the job processes all available data and then stops.
    """

    checkpoints: str
    interval: timedelta | None = BATCH_INTERVAL


def start_stream(
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    schedule: Schedule,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that transforms each batch with ``prepare`` and passes it to ``write_batch``.

    For streaming aggregations, each batch contains only the updated groups. Empty batches are
    skipped. A batch retried after a restart has the same rows and the same tag.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new checkpoint produces new batch tags.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        with cached(prepare(batch) if prepare else batch) as (df, row_count):
            if row_count:
                write_batch(df, f"{query_id}-{batch_id}")
        log.info(
            "%s, batch %d: %d rows in %.1f s",
            name,
            batch_id,
            row_count,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if schedule.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(schedule.interval))
    with _apply_stream_settings(stream.sparkSession):
        return writer.start(checkpointLocation=f"{schedule.checkpoints}/{name}")


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config at startup."""
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_termination(
    *queries: StreamingQuery, meanwhile: Callable[[], None] | None = None
) -> None:
    """Wait for the queries, calling ``meanwhile`` every second. Any failure stops them all."""
    try:
        running = list(queries)
        while running := [query for query in running if not query.awaitTermination(1)]:
            if meanwhile:
                meanwhile()
    finally:
        for query in queries:
            query.stop()


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch start time as ``batch_time``. Retries reuse the checkpointed value."""
    return stream.withColumn("batch_time", current_timestamp())


def is_new(struct_col: str) -> Column:
    """Return whether an aggregate state struct's ``batch_time`` matches the current batch."""
    return col(f"{struct_col}.batch_time") == current_timestamp()


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column in UTC, or None if it has no values."""
    epoch_micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if epoch_micros is None else from_micros(epoch_micros)
