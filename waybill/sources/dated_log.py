"""Helpers for date-partitioned Parquet, and an append-only event log built on them."""

from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waybill.functions.times import utc_date
from waybill.operators.rows import unseen
from waybill.runtime.files import list_directory
from waybill.schemas import BY_EVENT_DATE, DatePartitioning, TableSpec

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_partitioned_writer(
    rows: DataFrame, dating: DatePartitioning
) -> DataFrameWriter:
    """Return a date-partitioned writer, rebalanced to avoid small files and split skewed dates."""
    with_date_df = rows.withColumn(dating.date, utc_date(dating.time))
    return with_date_df.hint("rebalance", dating.date).write.partitionBy(dating.date)


def date_folders(
    rows: DataFrame, dating: DatePartitioning, lowest_of: str | None = None
) -> dict[str, Any]:
    """Return the partition directory names that ``date_partitioned_writer`` would write to.

    Each maps to the partition's minimum of the ``lowest_of`` column, or None if no column is given.
    """
    min_expr = F.min(lowest_of) if lowest_of else lit(None)
    dates_df = rows.groupBy(utc_date(dating.time).alias("date")).agg(
        min_expr.alias("lowest")
    )
    partition_minimums = dates_df.selectExpr("string(date)", "lowest").collect()
    return {
        f"{dating.date}={date or NULL_PARTITION}": value
        for date, value in partition_minimums
    }


class DatePartitionedLog:
    """An append-only Parquet log at ``path`` that any engine can read.

    Writers deduplicate against the log before appending, so retries are idempotent and complete
    any partial write.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._spec = spec
        self.path = path

    def read(self) -> DataFrame:
        """Read the table's columns plus ``event_date``, the UTC date of the event time."""
        return self._scan([self.path] if self._dates() else [])

    def on_dates_of(
        self, events: DataFrame, from_lowest: str | None = None
    ) -> DataFrame:
        """Read the partitions that could hold duplicates of ``events``, without listing the rest.

        If ``from_lowest`` names a column, keep only rows at or above its minimum in ``events``.
        """
        existing = self._dates()
        minimums = date_folders(events, BY_EVENT_DATE, from_lowest) if existing else {}
        df = self._scan(
            [f"{self.path}/{partition}" for partition in existing & minimums.keys()]
        )
        if not from_lowest:
            return df
        lower_bound = min(
            (value for value in minimums.values() if value is not None), default=None
        )
        return df.filter(col(from_lowest) >= lit(lower_bound))

    def append(self, events: DataFrame) -> None:
        date_partitioned_writer(self._spec.conform(events), BY_EVENT_DATE).mode(
            "append"
        ).parquet(self.path)

    def lacking(self, events: DataFrame, likely_all: bool = False) -> DataFrame:
        """Return the events not yet in the log, matching on ``ingest_seq`` and ``received_at``.

        Set ``likely_all`` when all events are probably new. The log is then checked first, and the
        anti join is skipped if there are no candidate duplicates.
        """
        if not self._dates():
            return events
        # Parquet statistics let this lower bound skip the files of all earlier batches.
        candidates_df = self.on_dates_of(events, from_lowest="ingest_seq")
        if likely_all and candidates_df.isEmpty():
            return events
        return unseen(events, candidates_df, ["ingest_seq", "received_at"])

    def append_unseen(self, events: DataFrame) -> None:
        self.append(self.lacking(events, likely_all=True))

    def _dates(self) -> set[str]:
        names = {
            name
            for name in list_directory(self._spark, self.path)
            if name[0] not in "._"
        }
        if not all(name.startswith(f"{BY_EVENT_DATE.date}=") for name in names):
            raise ValueError(f"{self.path} is not a log with a folder per event date")
        return names

    def _scan(self, paths: list[str]) -> DataFrame:
        read_spec = TableSpec(
            self._spec.name, {**self._spec.columns, BY_EVENT_DATE.date: "date"}
        )
        if not paths:
            return read_spec.empty(self._spark)
        return (
            self._spark.read.schema(read_spec.ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )
