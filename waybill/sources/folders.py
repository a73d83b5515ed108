"""Table storage in plain Parquet directories, with large tables partitioned by date.

Files are never modified or deleted. Each write creates a directory under ``<root>/<table>/`` and
commits by adding a manifest there that lists the table's current directories. Upserts rewrite only
the affected date partitions (copy-on-write), so reads need no merge:
``spark.read.parquet(*store.paths(spec))``.

Until its first write, a table is read from ``<root>/<table>.parquet`` or the seed directory.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions.times import timestamp_literal, utc_date
from waybill.operators.rows import null_safe_join, upsert_by_key
from waybill.runtime.files import (
    list_directory,
    create_marker,
    exists,
    write_lines_atomically,
    read_lines,
)
from waybill.runtime.scratch import cached
from waybill.schemas import EVENT_LOG, TableSpec
from waybill.sources.dated_log import (
    DatePartitionedLog,
    date_partitioned_writer,
    date_folders,
)
from waybill.sources.store import Store

log = logging.getLogger(__name__)

LISTING = "_FOLDERS"
LOG_TAGS = "_TAGS"


class FolderStore(Store):
    """Parquet tables under ``root``, with initial data from the read-only ``seed`` directory."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed = open_existing_store(spark, seed) if seed else None
        self._known_dates: dict[str, Collection[str]] = {}

    def has(self, spec: TableSpec) -> bool:
        return bool(self.paths(spec)) or self._folders(spec.name) is not None

    def paths(self, spec: TableSpec) -> list[str]:
        """Return the paths of the table's current data, usable by any Parquet reader."""
        if (folders := self._folders(spec.name)) is not None:
            return [f"{self.root}/{spec.name}/{folder}" for folder in folders]
        if exists(self.spark, self.plain_path(spec)):
            return [self.plain_path(spec)]
        return self._seed.paths(spec) if self._seed else []

    def plain_path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self._scan(spec, self.paths(spec))

    def read_since(self, spec: TableSpec, start: datetime) -> DataFrame:
        if not self._folders(spec.name):
            return super().read_since(spec, start)
        time_col, date_col = spec.dated_by
        reader = self.spark.read.schema(f"{spec.ddl}, {date_col} date")
        rows = reader.option("basePath", f"{self.root}/{spec.name}").parquet(
            *self.paths(spec)
        )
        pruned_df = rows.filter(col(date_col) >= utc_date(timestamp_literal(start)))
        return pruned_df.filter(col(time_col) > timestamp_literal(start)).select(
            *spec.columns
        )

    def read_matching(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read rows with matching keys, pruning partitions if the key includes the time column."""
        folders = self._folders(spec.name)
        if not (folders and spec.dated_by and spec.dated_by.time in spec.key):
            return super().read_matching(spec, rows)
        pruned_df, _ = self._split_by_dates(spec, folders, rows)
        return null_safe_join(pruned_df, rows, spec.key, "left_semi")

    def for_keys_of(self, spec: TableSpec, rows: DataFrame) -> Store:
        """Return a store that caches the partition names of ``rows`` for lookups and upserts.

        Applies only if the key includes the time column that the table is partitioned on.
        """
        if not (
            self._folders(spec.name)
            and spec.dated_by
            and spec.dated_by.time in spec.key
        ):
            return self
        scoped_store = copy(self)
        scoped_store._known_dates = {spec.name: date_folders(rows, spec.dated_by)}
        return scoped_store

    def append(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        if self._has_taken(spec, tag):
            return
        folders = self._folders(spec.name)
        rows = spec.stored.conform(rows)
        if folders is None and self.has(spec):
            rows = self.read(spec.stored).union(rows)
        self._write(spec, rows, folders or [], tag)

    def upsert(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        if self._has_taken(spec, tag):
            return
        spec, folders = spec.stored, self._folders(spec.name)
        if not (spec.dated_by and folders):
            self._write(spec, upsert_by_key(self.read(spec), rows, spec), [], tag)
            return
        if spec.name in self._known_dates:
            # The rows are read only by the merge, so there is no need to cache them.
            target_df, unchanged_dirs = self._split_by_dates(spec, folders, rows)
            self._write(spec, upsert_by_key(target_df, rows, spec), unchanged_dirs, tag)
            return
        with cached(spec.conform(rows)) as (source_df, _):
            affected_df = source_df
            if spec.dated_by.time not in spec.key:
                affected_df = source_df.union(self.read_matching(spec, source_df))
            target_df, unchanged_dirs = self._split_by_dates(spec, folders, affected_df)
            self._write(
                spec, upsert_by_key(target_df, source_df, spec), unchanged_dirs, tag
            )

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        self._write(spec, spec.stored.conform(rows), [], None)

    def log_events(self, events: DataFrame, tag: str | None = None) -> None:
        """Append events in place to the log's single directory.

        A completed append writes a marker for its tag. A retry after a partial append is
        deduplicated against the rows already written.
        """
        manifest_dirs = self._folders(EVENT_LOG.name)
        path = (
            self.paths(EVENT_LOG)[-1] if manifest_dirs else self.plain_path(EVENT_LOG)
        )
        if tag and exists(self.spark, f"{path}/{LOG_TAGS}/{tag}"):
            return
        DatePartitionedLog(self.spark, path, EVENT_LOG).append_unseen(events)
        if tag:
            create_marker(self.spark, f"{path}/{LOG_TAGS}/{tag}")

    def compact(self, spec: TableSpec) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        self.replace(spec, self.read(spec.stored))

    def superseded(self) -> Iterator[str]:
        """Yield directories that new readers no longer need and a retention policy may delete."""
        for table in list_directory(self.spark, self.root):
            latest_write = self._newest_write(table) or ""
            active_dirs = set(self._folders(table) or [])
            for write_dir in (
                name for name in self._writes(table) if name < latest_write
            ):
                names = list_directory(self.spark, f"{self.root}/{table}/{write_dir}")
                partitions = {f"{write_dir}/{name}" for name in names if "=" in name}
                stale_dirs = (
                    partitions if partitions & active_dirs else {write_dir}
                ) - active_dirs
                yield from (
                    f"{self.root}/{table}/{folder}" for folder in sorted(stale_dirs)
                )

    def _write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        unchanged_dirs: list[str],
        tag: str | None,
    ) -> None:
        version_prefix = f"write={_next_number(self._writes(spec.name)):08d}"
        name = f"{version_prefix}-{tag}" if tag else version_prefix
        path = f"{self.root}/{spec.name}/{name}"
        (
            date_partitioned_writer(rows, spec.dated_by)
            if spec.dated_by
            else rows.write
        ).parquet(path)
        if (
            sum(
                write_dir.startswith(version_prefix)
                for write_dir in self._writes(spec.name)
            )
            > 1
        ):
            raise RuntimeError(f"Two jobs are writing {self.root}/{spec.name}")
        new_dirs = [name]
        if spec.dated_by and spec.key:
            new_dirs = [
                f"{name}/{entry}"
                for entry in list_directory(self.spark, path)
                if "=" in entry
            ]
        write_lines_atomically(
            self.spark, f"{path}/{LISTING}", [*unchanged_dirs, *new_dirs]
        )
        log.info("Wrote %s", path)

    def _split_by_dates(
        self, spec: TableSpec, folders: list[str], rows: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the stored data in the partitions of ``rows``, and the remaining directories."""
        if (partitions := self._known_dates.get(spec.name)) is None:
            partitions = date_folders(rows, spec.dated_by)
        unchanged = [
            folder for folder in folders if folder.partition("/")[2] not in partitions
        ]
        affected = [
            f"{self.root}/{spec.name}/{folder}" for folder in {*folders} - {*unchanged}
        ]
        return self._scan(spec, affected), unchanged

    def _scan(self, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return spec.empty(self.spark)
        return self.spark.read.schema(spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _writes(self, table: str) -> list[str]:
        """List all write directories, including uncommitted ones, newest first."""
        names = list_directory(self.spark, f"{self.root}/{table}")
        return [name for name in reversed(names) if name.startswith("write=")]

    def _newest_write(self, table: str, suffix: str = "") -> str | None:
        folder = f"{self.root}/{table}"
        for name in self._writes(table):
            if name.endswith(suffix) and exists(
                self.spark, f"{folder}/{name}/{LISTING}"
            ):
                return name
        return None

    def _folders(self, table: str) -> list[str] | None:
        write_dir = self._newest_write(table)
        return write_dir and read_lines(
            self.spark, f"{self.root}/{table}/{write_dir}/{LISTING}"
        )

    def _has_taken(self, spec: TableSpec, tag: str | None) -> bool:
        return bool(tag and self._newest_write(spec.name, f"-{tag}"))


def _next_number(write_dirs: Sequence[str]) -> int:
    return (
        int(write_dirs[0].removeprefix("write=").partition("-")[0]) + 1
        if write_dirs
        else 1
    )


def open_existing_store(spark: SparkSession, folder: str) -> FolderStore:
    """Open a store that must exist, so a mistyped path raises instead of returning no rows."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"No folder {folder}")
    return FolderStore(spark, folder)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table, raising ``FileNotFoundError`` if it does not exist."""
    store = FolderStore(spark, folder)
    if not store.has(spec):
        raise FileNotFoundError(f"No table {spec.name} in {folder}")
    return store.read(spec)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    return [read_table(spark, folder, spec) for spec in specs]
