"""What all named queries share."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from waybill.runtime.scratch import create_scratch_dir
from waybill.sources.folders import FolderStore

# The default clocks: when the stored tables were last written, and when the feeds end. Every query
# that depends on the time takes another as ``as_of``.
STORED_AS_OF = datetime(2025, 3, 15, tzinfo=UTC)
FEED_AS_OF = datetime(2025, 3, 29, tzinfo=UTC)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {}


def named_query(build: Query) -> Query:
    """Offer a function under its name, and hand out its exact decimals as plain doubles."""

    @wraps(build)
    def query(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        rows = build(spark, str(data_dir), **options)
        columns = [
            f"double({name}) AS {name}" if kind.startswith("decimal") else name
            for name, kind in rows.dtypes
        ]
        return rows if columns == rows.columns else rows.selectExpr(*columns)

    QUERIES[build.__name__] = query
    return query


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Where a query writes: the folder that the caller chose, or a new scratch folder."""
    return out_dir or create_scratch_dir(spark)


def working_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> FolderStore:
    """Tables that start as those of ``data_dir`` and are written elsewhere."""
    return FolderStore(spark, output_folder(spark, out_dir), seed=data_dir)


def empty_store(spark: SparkSession, out_dir: str | None) -> FolderStore:
    return FolderStore(spark, output_folder(spark, out_dir))
