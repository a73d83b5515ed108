"""The storage interface that jobs use to read and write tables."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions.times import timestamp_literal
from waybill.operators.rows import null_safe_join
from waybill.schemas import EVENT_LOG, TableSpec


class Store(ABC):
    """A set of tables, each with one writer at a time.

    Writes are atomic. The optional ``tag`` is an idempotency key: a write is skipped if one with
    the same tag has already been committed to the table. Streaming jobs tag writes by micro-batch,
    so a batch replayed after a restart is not applied twice.
    """

    spark: SparkSession

    @abstractmethod
    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""

    @abstractmethod
    def append(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows to the table."""

    @abstractmethod
    def upsert(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        """Insert rows with new keys and update existing rows, except for their fixed columns.

        Keys must be unique within ``rows``.
        """

    @abstractmethod
    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""

    def read_since(self, spec: TableSpec, start: datetime) -> DataFrame:
        """Read the rows of a date-partitioned table whose timestamp is after ``start``."""
        return self.read(spec).filter(
            col(spec.dated_by.time) > timestamp_literal(start)
        )

    def read_matching(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose key appears in ``rows``."""
        return null_safe_join(self.read(spec), rows, spec.key, "left_semi")

    def for_keys_of(self, spec: TableSpec, rows: DataFrame) -> "Store":
        """Return a view of this store for looking up and upserting only the keys in ``rows``."""
        return self

    def log_events(self, events: DataFrame, tag: str | None = None) -> None:
        """Append events to the event log."""
        self.append(EVENT_LOG, events, tag)
