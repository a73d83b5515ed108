"""Build size-balanced shards with a histogram sort. Executors run only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, shiftright, xxhash64

from waybill.llm.distributed.histogram_sort import composite_key, histogram_sort
from waybill.llm.distributed.texts import temp_column_name

# Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.01
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (contiguous 0-based index in the shard).

    Shards are consecutive ranges of ``key``, which can be any non-null integer expression. Each
    shard's byte size is within ``tolerance`` of the mean, or as close as document boundaries allow.
    The default key is a hash of ``text`` followed by a hash of ``doc_id``, so identical texts are
    adjacent and span shards only when needed to meet the tolerance. Documents are shuffled once.

    Null text counts as zero bytes, and null ids are treated like any other id. Rows with equal keys,
    such as duplicates, get distinct slots in arbitrary order, and likewise span shards only to meet
    the tolerance. Long texts are never split. Shards may be empty if there are few or no documents.
    Other columns are preserved unless their names collide with the added columns.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    if key is None:
        key = composite_key(shiftright(xxhash64("text"), 1), xxhash64("doc_id"))
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_BYTES
    position_col = temp_column_name()
    sorted_docs = histogram_sort(
        docs, key, size, parts=num_shards, tolerance=tolerance, into=position_col
    )
    new_columns = {
        "size": size,
        "shard": col(position_col)["part"],
        "slot": col(position_col)["rows_before"],
    }
    return sorted_docs.withColumns(new_columns).drop(position_col)


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )
