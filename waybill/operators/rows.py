"""Key-based DataFrame operations: deduplication, upserts, joins, ranking and ID generation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from waybill.functions.columns import ColumnOrName
from waybill.runtime.session import is_broadcastable
from waybill.schemas import SEQUENCE_COLUMNS, TableSpec

ID_BUCKETS = 4096

# The upsert steps that created and superseded a row version. Null means unbounded.
VALIDITY_FIELDS = {"valid_from": "bigint", "valid_until": "bigint"}


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns for use as a leading sort column.

    Spark's fast prefix comparison uses the first eight bytes of the first sort column. Most IDs
    share that prefix, so sorting by their hash first halves the sort time.
    """
    return xxhash64(*key)


def aggregate_by(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by key, with a leading hash to speed up sort-based string or struct aggregates."""
    return df.groupBy(key_hash(key).alias("_hash"), *key).agg(*aggregates).drop("_hash")


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key_hash(key), *key).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def merge_first_and_last(
    df: DataFrame, key: Sequence[str], order_by: str, first_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with ``first_columns`` from its first row and the rest from its last.

    Null values are not skipped. The ``order_by`` column is dropped.
    """
    columns = [name for name in df.columns if name != order_by]
    last_columns = [name for name in columns if name not in (*key, *first_columns)]
    first_and_last = aggregate_by(
        df,
        key,
        min_by(struct(*first_columns), order_by).alias("first"),
        max_by(struct(*last_columns), order_by).alias("last"),
    )
    return first_and_last.select(*key, "first.*", "last.*").select(*columns)


def upsert_by_key(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert ``source`` into ``target``, preserving the fixed columns of matched rows.

    When both rows have sequence numbers, those determine which is treated as first and last.
    """
    return _merge(
        _prepare_merge_side(target, spec), _prepare_merge_side(source, spec), spec
    )


def accumulate_updates(updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge each update to a sequenced table with all earlier updates for the same key.

    ``valid_from`` is the update's step number, with at most one update per key in each step.
    Adds ``valid_until``: the step of the key's next update, or null if there is none.
    """
    first_columns = [*spec.fixed, "first_seq"]
    last_columns = [
        name for name in spec.columns if name not in (*spec.key, *first_columns)
    ]
    key_window = Window.partitionBy(key_hash(spec.key), *spec.key).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_values = min_by(struct(*first_columns), struct("first_seq", "valid_from"))
    last_values = max_by(struct(*last_columns), struct("last_seq", "valid_from"))
    first_and_last = updates.select(
        *spec.key,
        "valid_from",
        lead("valid_from").over(key_window).alias("valid_until"),
        first_values.over(running_window).alias("first"),
        last_values.over(running_window).alias("last"),
    )
    return first_and_last.select(*spec.key, *VALIDITY_FIELDS, "first.*", "last.*")


def merge_versions(
    target: DataFrame, accumulated: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a table's full row version history over a series of upserts, using a single join."""
    versioned_spec = replace(spec, columns={**spec.columns, **VALIDITY_FIELDS})
    # These markers change no values. They join to target rows to expire them at their first update.
    expiry_markers = accumulated.groupBy(*spec.key).agg(
        F.min("valid_from").alias("valid_until")
    )
    source = union_by_name(
        _prepare_merge_side(accumulated, versioned_spec), expiry_markers
    )
    present_expr = "old._present OR new._present AS _present"
    versions = _merge(
        _prepare_merge_side(target, spec), source, spec, *VALIDITY_FIELDS, present_expr
    )
    return versions.filter("_present").drop("_present")


def valid_at(versions: DataFrame, step: int) -> DataFrame:
    """Return the table snapshot after all upserts up to and including ``step``."""
    has_started = isnull("valid_from") | (col("valid_from") <= step)
    not_expired = isnull("valid_until") | (col("valid_until") > step)
    return versions.filter(has_started & not_expired).drop(*VALIDITY_FIELDS)


def _prepare_merge_side(df: DataFrame, spec: TableSpec) -> DataFrame:
    return spec.conform(df).selectExpr("*", "true AS _present")


def _merge(
    old: DataFrame, new: DataFrame, spec: TableSpec, *extra_exprs: str
) -> DataFrame:
    is_earlier, is_stale = (
        f"(new.{name} < old.{name}) <=> true" if name in spec.columns else "false"
        for name in SEQUENCE_COLUMNS
    )

    def build_merge_expr(name: str) -> str:
        if name in (*spec.fixed, "first_seq"):
            return f"if(old._present AND NOT {is_earlier}, old.{name}, new.{name}) AS {name}"
        return f"if(new._present AND NOT {is_stale}, new.{name}, old.{name}) AS {name}"

    join_condition = expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in spec.key)
    )
    joined = old.alias("old").join(new.alias("new"), join_condition, "full")
    return joined.selectExpr(*map(build_merge_expr, spec.columns), *extra_exprs)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_other_{name}" for name in key}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def unseen(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``.

    Spark cannot broadcast the left side of an anti join. For a small batch, prefiltering ``target``
    to the batch's keys scans the target keys without shuffling them. A batch too large to broadcast
    would shuffle them anyway, so it skips the prefilter and is read only once, for the anti join.
    """
    existing_keys = target.select(*key)
    batch_keys = batch.select(*key)
    if is_broadcastable(batch_keys):
        existing_keys = null_safe_join(existing_keys, batch_keys, key, "left_semi")
    return null_safe_join(batch, existing_keys, key, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def with_row_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows and add ``row_rank``. Intended for small results, such as one row per warehouse."""
    return df.withColumn("row_rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, limit: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Each task keeps at most ``limit`` rows."""
    return with_row_rank(df.orderBy(*order_by).limit(limit), *order_by)


def with_new_ids(
    df: DataFrame, log: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign unique surrogate IDs above the maximum in ``log`` to rows distinct on ``natural_key``.

    Rows are hashed into buckets and numbered within each bucket. This leaves gaps in the IDs, but
    it runs in parallel and is deterministic across task retries.
    """
    max_id = log.agg(zeroifnull(F.max(id_column))).scalar()
    bucket = pmod(key_hash(natural_key), lit(ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    return df.withColumn(id_column, max_id + (row_number - 1) * ID_BUCKETS + bucket + 1)
