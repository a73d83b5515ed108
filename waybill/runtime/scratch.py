"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waybill.runtime.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/waybill-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the ``with`` block on exit.

    This prevents long-running jobs from accumulating scratch files.
    """
    scratch_dir = create_scratch_dir(spark)
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(
    rows: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer the actual data size.
    """
    path = f"{_scope_dir.get() or create_scratch_dir(rows.sparkSession)}/{uuid4().hex}"
    rows.write.options(**(write_options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Persist a DataFrame for the duration of a ``with`` block, yielding it and its row count.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()
