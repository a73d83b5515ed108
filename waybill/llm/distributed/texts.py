"""Helpers for passing text columns to vectorized kernels."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from waybill.llm.kernels.arrays import iter_text_slices
from waybill.llm.kernels.tokenizing import Encoder


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in size-bounded slices of untruncated texts.

    ``func`` also receives the corresponding slice of each of the ``extra_columns``.
    """

    def apply_to_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice], *(c[row_slice] for c in columns))
            for row_slice in iter_text_slices(texts)
        ]
        # Workers are reused, so Arrow would otherwise retain its peak memory during later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on it.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitized_text(), *extra_columns
    )


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder whose cached state is reused across tasks.

    A worker retains a broadcast value while its tasks use it, so the encoder lasts for one stage.
    """
    encoder_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = Encoder(
                encoder_broadcast.value["definition"]
            )
        return encoder_broadcast.value["encoder"]

    return get_encoder
