"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token ids are hashed into a frequency vector and projected to a low-dimensional
space. Documents are range-sorted along a Hilbert curve through that space, and their ids are split
into sequences as one continuous stream, so only the final sequence needs padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waybill.llm.distributed.histogram_sort import composite_key, histogram_sort
from waybill.llm.distributed.texts import document_id, sanitized_text, broadcast_encoder
from waybill.llm.kernels.arrays import (
    iter_bounded_slices,
    expand_ranges,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    split_text_batches,
)
from waybill.llm.kernels.hilbert import quantize_to_grid, hilbert_keys
from waybill.llm.kernels.tokenizing import get_id_byte_width
from waybill.llm.kernels.words import bucket_vectors, splitmix64
from waybill.runtime.scratch import materialize

HASH_BUCKETS = 2048
KEY_BITS = 60
IDS_PER_SPLIT_BATCH = 1 << 21
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    *,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces at sequence boundaries.

    Each piece covers ``length`` of its document's ``doc_tokens`` ids, beginning at ``start``. It is
    placed at ``offset`` in sequence ``sequence_id``, and ``ids`` stores it as little-endian unsigned
    32-bit integers. ``tokenizer`` is a definition returned by ``read_tokenizer``. The result is
    independent of how ``docs`` is partitioned.

    Null text is treated as empty and yields only the end id. Long texts span multiple sequences.
    Duplicate rows and rows with a null id are packed normally, with duplicates placed consecutively.
    Empty input produces empty output. Other columns are ignored.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"Packing needs a positive length and 2 to {KEY_BITS} dimensions"
        )
    id_dtype = np.dtype(f"<u{get_id_byte_width(tokenizer, end_id)}")
    projection = np.random.default_rng(seed).standard_normal((HASH_BUCKETS, dimensions))
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def encode_batches(batches):
        for batch in split_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "curve_key": _curve_keys(ids, offsets, projection),
                    "ids": from_raw_bytes(ids.astype(id_dtype), offsets, pa.binary()),
                }
            )

    def split_batches(batches):
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch["doc_tokens"].to_numpy(), IDS_PER_SPLIT_BATCH
            ):
                yield _split_into_pieces(batch[row_slice], id_dtype, sequence_length)

    encoded = docs.select(document_id(), sanitized_text()).mapInArrow(
        encode_batches, "doc_id long, doc_tokens long, curve_key long, ids binary"
    )
    materialized = materialize(
        encoded.withColumn("tie_break", xxhash64("doc_id", "ids"))
    )
    sort_key = composite_key(col("curve_key"), col("tie_break"))
    sorted_docs = histogram_sort(materialized, sort_key, col("doc_tokens"))
    with_positions = sorted_docs.selectExpr(
        "doc_id", "doc_tokens", "ids", "place.weight_before AS position"
    )
    return with_positions.mapInArrow(split_batches, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``sequence_length``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id"))).alias("pieces"),
        F.sum("length").cast("int").alias("used"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_length = when(bit_count("used") == 1, col("used")).otherwise(sequence_length)
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad("ids", 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _curve_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    id_to_bucket = (splitmix64(np.arange(int(ids.max()) + 1)) % HASH_BUCKETS).astype(
        np.uint16
    )
    vectors = bucket_vectors(id_to_bucket[ids], offsets, HASH_BUCKETS)
    # Unlike matmul, einsum rounds each row the same way regardless of the other rows in the batch.
    points = np.einsum(
        "ij,kj->ik", vectors, np.ascontiguousarray(projection.T, np.float32)
    )
    bits_per_dim = KEY_BITS // projection.shape[1]
    return hilbert_keys(
        quantize_to_grid(points.astype(np.float64), bits_per_dim), bits_per_dim
    )


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, based on their ``position`` in the token stream."""
    starts = docs["position"].to_numpy()
    lengths = docs["doc_tokens"].to_numpy()
    first_seq = starts // sequence_length
    last_seq = (starts + lengths - 1) // sequence_length
    doc_indices = np.repeat(np.arange(len(docs)), last_seq - first_seq + 1)
    sequence_ids = expand_ranges(first_seq, last_seq - first_seq + 1)
    piece_starts = np.maximum(starts[doc_indices], sequence_ids * sequence_length)
    piece_ends = np.minimum(
        (starts + lengths)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    ids = to_raw_bytes(docs["ids"])[0].view(id_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": from_raw_bytes(
                ids, lengths_to_offsets(piece_ends - piece_starts), pa.binary()
            ),
        }
    )
