"""Replay a stored table through a streaming job, for backfills and failure recovery tests."""

from collections.abc import Callable
from itertools import count
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, lit, percentile_approx, size

from waybill.runtime.files import (
    SUCCESS_MARKER_OPTIONS,
    list_directory,
    exists,
    has_success_marker,
    get_size_bytes,
)
from waybill.schemas import EVENT_LOG, TableSpec
from waybill.sources.feeds import Folder
from waybill.sources.folders import FolderStore
from waybill.streaming.ingest import run_ingest
from waybill.streaming.runner import Schedule

# Each batch is fully cached, so batch size scales with the cluster rather than the source.
BATCH_BYTES_PER_CORE = 64 * 2**20

StreamJob = Callable[[DataFrame, FolderStore, Schedule], object]


def available_now_config(store: FolderStore) -> Schedule:
    """Return an available-now stream config that checkpoints under the store's root."""
    return Schedule(f"{store.root}/_checkpoints", interval=None)


def replay(
    job: StreamJob, source: Folder, store: FolderStore, order_by: str, batches: int = 1
) -> None:
    """Run a job over a stored source in at least ``batches`` batches, ordered by ``order_by``.

    Rerunning with the same source and settings resumes from the checkpoint. If the source is still
    receiving data, run the job directly on its directory instead.
    """
    for split in split_source(source, store, order_by, batches):
        job(split.stream(store.spark), store, available_now_config(store))


def split_source(
    source: Folder, store: FolderStore, order_by: str, batches: int
) -> list[Folder]:
    """Split a source into ``batches`` consecutive ranges, or more if needed to fit in the cache.

    Source files may be unordered, so they can be read in place only when there is a single split.
    Once a replay has started, its splits stay fixed even if the cluster is resized.
    """
    spark = store.spark
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batches = max(batches, ceil(get_size_bytes(spark, source.path) / batch_bytes))
    has_checkpoint = exists(spark, available_now_config(store).checkpoints)
    if (batches == 1 or has_checkpoint) and not exists(spark, f"{store.root}/_inbox"):
        return [source]
    staging_dir = _write_range_partitioned_copy(source, store, order_by, batches)
    partition_dirs = [
        name for name in list_directory(spark, staging_dir) if name.startswith("slice=")
    ]
    # Use a glob pattern so the stream can still resolve earlier files outside this directory.
    return [
        Folder(f"{staging_dir}/{{{name}}}", source.spec) for name in partition_dirs
    ] or [source]


def _write_range_partitioned_copy(
    source: Folder, store: FolderStore, order_by: str, num_partitions: int
) -> str:
    """Write a copy of the source range-partitioned by ``order_by``, or reuse a completed copy.

    ``order_by`` must be a non-null integer expression.
    """
    spark = store.spark
    for attempt in count():
        staging_dir = f"{store.root}/_inbox/{source.spec.name}-{attempt}"
        if has_success_marker(spark, staging_dir):
            return staging_dir
        if not exists(spark, staging_dir):
            break
    df = source.read(spark)
    sort_key = expr(order_by)
    quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
    upper_bounds = df.agg(
        percentile_approx(sort_key, quantiles, accuracy=100 * num_partitions)
    ).first()[0]
    partition_index = size(
        F.filter(lit(upper_bounds or [0]), lambda bound: bound < sort_key)
    )
    partitioned = df.withColumn("slice", format_string("%06d", partition_index))
    partitioned.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("slice").parquet(
        staging_dir
    )
    return staging_dir


class DrillStop(Exception):
    """Raised deliberately to test failure recovery."""


class _FaultInjectingStore(FolderStore):
    """A store that allows appends (e.g. to the event log) but fails the route window upsert."""

    def upsert(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        raise DrillStop(f"stopped before {spec.name} was written")


def replay_with_injected_failure(
    source: Folder, store: FolderStore, batches: int = 3
) -> None:
    """Replay messages through the ingest job, injecting a failure between one batch's writes.

    The failure occurs in the second batch, or the next one with an accepted message. The restart
    resumes from the checkpoint and retries that batch, so the final tables must match those of an
    uninterrupted run.
    """
    spark, failure_injected = store.spark, False
    splits = split_source(source, store, "message_seq", batches)
    for index, split in enumerate(splits):
        if not failure_injected and (index > 0 or len(splits) == 1):
            try:
                run_ingest(
                    split.stream(spark),
                    _FaultInjectingStore(spark, store.root),
                    available_now_config(store),
                )
            except StreamingQueryException as exc:
                if DrillStop.__name__ not in str(exc):
                    raise
                failure_injected = True
        run_ingest(split.stream(spark), store, available_now_config(store))
    if not failure_injected and store.has(EVENT_LOG):
        raise RuntimeError("The drill found no batch to stop in, so it shows nothing")
