"""Skew-resistant joins using broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from waybill.runtime.scratch import materialize
from waybill.runtime.session import get_shuffle_partitions

# Maximum size of a broadcast table, in fixed-width values of about 8 bytes each.
BROADCAST_LIMIT_CONF_KEY = "spark.waybill.maxBroadcastValues"
DEFAULT_MAX_BROADCAST_VALUES = 1_000_000


def fits_broadcast(spark: SparkSession, num_values: int) -> bool:
    return num_values <= int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_MAX_BROADCAST_VALUES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    row_size = sum(
        _estimate_value_count(df[field.name], field.dataType) for field in df.schema
    )
    return fits_broadcast(df.sparkSession, df.agg(F.sum(row_size)).first()[0] or 0)


def _estimate_value_count(column: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            return 1 + zeroifnull(octet_length(column)) / 8
        case StructType():
            return sum(
                _estimate_value_count(column[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            sizes = transform(
                column, lambda item: _estimate_value_count(item, data_type.elementType)
            )
            return coalesce(
                aggregate(sizes, lit(1.0), lambda acc, x: acc + x), lit(1.0)
            )
    return lit(1.0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Larger tables fall back to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def join_labels(docs: DataFrame, labels: DataFrame, **columns: Column) -> DataFrame:
    """Join documents to ``labels`` on ``doc_id`` and return ``label`` with the given ``columns``.

    Labels and rows are deduplicated, so an ID repeated on both sides does not fan out. No text is
    shuffled: a small label table is broadcast, and a large one is joined to the projected columns.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    labels = labels.select("doc_id", "label").distinct()
    if is_broadcastable(labels):
        labelled_df = docs.drop("label").join(broadcast(labels), "doc_id")
        return (
            labelled_df.select("doc_id", "label", *aliased_columns)
            .distinct()
            .drop("doc_id")
        )
    projected_df = (
        docs.filter("doc_id IS NOT NULL").select("doc_id", *aliased_columns).distinct()
    )
    return projected_df.join(labels, "doc_id").select("label", *columns)


class KeySalter:
    """Splits each key with more than ``rows_per_salt`` rows into salt buckets of about that size.

    Both public methods add the columns ``lane`` (the salt) and ``lanes`` (the key's salt count).
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], rows_per_salt: int):
        self._key = xxhash64(*keys)
        hot_keys = (
            rows.groupBy(self._key.alias("lane_key"))
            .count()
            .filter(f"count > {rows_per_salt}")
        )
        salt_counts = hot_keys.selectExpr(
            "lane_key", f"ceil(count / {rows_per_salt}) AS lanes"
        )
        self._lanes = broadcast_if_small(materialize(salt_counts))

    def deal(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing the column ``salt_by``."""
        return self._with_lanes(rows).withColumn(
            "lane", pmod(xxhash64(salt_by), "lanes")
        )

    def copy_to_all(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salts."""
        return self._with_lanes(rows).withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )

    def _with_lanes(self, rows: DataFrame) -> DataFrame:
        joined_df = rows.withColumn("lane_key", self._key).join(
            self._lanes, "lane_key", "left"
        )
        return joined_df.drop("lane_key").fillna(1, "lanes")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, salting hot keys if it is too large to broadcast.

    Both sides are read more than once, so they should be materialized.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(join_keys), "left")
    rows_per_partition = rows.count() // get_shuffle_partitions(rows.sparkSession) + 1
    salter = KeySalter(rows, join_keys, rows_per_partition)
    joined_df = salter.deal(rows, salt_by).join(
        salter.copy_to_all(lookup_df), [*join_keys, "lane"], "left"
    )
    return joined_df.drop("lane", "lanes")
