"""Store a corpus as a single stream of token ids in compressed, seekable binary files.

``planes/`` contains the data files. Each is a series of chunks of ``chunk_ids`` ids (the last may
be shorter) in the ``kernels.planes`` format. ``index/`` is a Parquet table with one row per file:
its position in the stream, the byte offset and frame sizes of each chunk, and its documents.

Each task attempt writes to unique filenames, and only files listed in the index, which Spark
commits, are read. A failed or retried task therefore leaves at most orphan files that readers ignore.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, octet_length

from waybill.llm.distributed.histogram_sort import KEY_TYPE, histogram_sort
from waybill.llm.distributed.texts import document_id, sanitized_text, broadcast_encoder
from waybill.llm.kernels.arrays import (
    iter_bounded_slices,
    from_raw_bytes,
    to_list_array,
    lengths_to_offsets,
    split_text_batches,
)
from waybill.llm.kernels.planes import compress_chunk, decompress_chunk
from waybill.llm.kernels.tokenizing import Encoder
from waybill.runtime.files import exists, qualified_uri
from waybill.runtime.scratch import materialize
from waybill.runtime.session import get_shuffle_partitions

FILE_ENTRY_SCHEMA = (
    "file string, first_document long, n_ids long, chunk_ids long, plane_bits long, "
    "chunks array<struct<offset: long, frame_sizes: array<long>>>, "
    "doc_ids array<long>, doc_lengths array<long>"
)
IDS_PER_READ = 1 << 21

_CHUNK_LIST_TYPE = pa.list_(
    pa.struct({"offset": pa.int64(), "frame_sizes": pa.list_(pa.int64())})
)


@dataclass(frozen=True)
class TokenFileLayout:
    """File layout. ``plane_bits`` is 8 (byte planes) or 1 (bit planes). A slice is ~2 MB of text."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    compression_level: int = 1
    slices_per_file: int = 64

    def __post_init__(self):
        if self.plane_bits not in (1, 8):
            raise ValueError("A plane has 1 or 8 bits")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is a definition returned by ``read_tokenizer``. ``path`` must not already contain
    an index, and must be accessible to both Spark and PyArrow from every executor.

    Null text is treated as empty and yields only the end id. Null ids sort first. Rows with the same
    id are all written, ordered by text checksum. Long texts span multiple chunks within one file.
    Empty input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} holds token files already")
    planes_uri = qualified_uri(spark, f"{path}/planes")
    get_encoder = broadcast_encoder(spark, tokenizer)

    def write_partition(batches):
        indexed_slices = enumerate(split_text_batches(batches))
        for _, group in groupby(
            indexed_slices, lambda item: item[0] // layout.slices_per_file
        ):
            yield _write_file(
                planes_uri, (batch for _, batch in group), get_encoder(), end_id, layout
            )

    nulls_first_id = coalesce(col("doc_id").cast(KEY_TYPE), expr(f"{-1 << 64}BD"))
    sort_key = nulls_first_id * (1 << 32) + crc32("text")
    texts = docs.select(document_id(), sanitized_text())
    range_partitioned = histogram_sort(texts, sort_key, octet_length("text") + 1)
    ranked_docs = range_partitioned.select("doc_id", "text", "place.rows_before")
    file_entries = ranked_docs.sortWithinPartitions("rows_before").mapInArrow(
        write_partition, FILE_ENTRY_SCHEMA
    )
    sorted_entries = histogram_sort(
        materialize(file_entries), col("first_document"), col("n_ids")
    )
    index = sorted_entries.withColumn("start", col("place.weight_before")).drop(
        "place", "first_document"
    )
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers, including the end id.
    """
    planes_uri = qualified_uri(spark, f"{path}/planes")

    def read_partition(batches):
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _read_documents(
                    planes_uri, batch.slice(row_index, 1).to_pylist()[0]
                )

    index = spark.read.parquet(f"{path}/index").repartition(
        get_shuffle_partitions(spark), "file"
    )
    return index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Return the token ids at stream positions ``[start, stop)``, reading only overlapping chunks."""
    planes_uri = qualified_uri(spark, f"{path}/planes")
    index = spark.read.parquet(f"{path}/index").drop("doc_ids", "doc_lengths")
    overlapping_files = index.filter(
        f"greatest(start, {start}) < least(start + n_ids, {stop})"
    )
    parts = [np.empty(0, "<u4")]
    for entry in overlapping_files.toArrow().sort_by("start").to_pylist():
        bounds = np.clip(
            [start - entry["start"], stop - entry["start"]], 0, entry["n_ids"]
        )
        parts.append(_read_ids(planes_uri, entry, *bounds))
    return np.concatenate(parts)


def _write_file(
    planes_uri: str,
    slices: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    """Write documents to a new token file and return its index entry."""
    file_system, planes_dir = FileSystem.from_uri(planes_uri)
    file_system.create_dir(planes_dir)
    filename = f"{uuid4().hex}.bin"
    chunks = []
    doc_ids = []
    lengths = []
    slice_starts = []
    with file_system.open_output_stream(f"{planes_dir}/{filename}") as file:

        def write_chunks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), layout.chunk_ids):
                chunk = ids[start : start + layout.chunk_ids]
                frames = compress_chunk(
                    chunk, layout.plane_bits, layout.compression_level
                )
                chunks.append(
                    {"offset": file.tell(), "frame_sizes": list(map(len, frames))}
                )
                file.write(b"".join(frames))

        buffer = np.empty(0, np.uint32)
        for batch in slices:
            ids, offsets = encoder.encode(batch["text"], end_id)
            doc_ids += batch["doc_id"].to_pylist()
            lengths += np.diff(offsets).tolist()
            slice_starts.append(batch["rows_before"][0].as_py())
            buffer = np.concatenate([buffer, ids])
            full_chunks, buffer = np.split(
                buffer, [len(buffer) - len(buffer) % layout.chunk_ids]
            )
            write_chunks(full_chunks)
        write_chunks(buffer)

    return pa.record_batch(
        {
            "file": [filename],
            "first_document": slice_starts[:1],
            "n_ids": [sum(lengths)],
            "chunk_ids": [layout.chunk_ids],
            "plane_bits": [layout.plane_bits],
            "chunks": pa.array([chunks], _CHUNK_LIST_TYPE),
            "doc_ids": to_list_array(pa.array(doc_ids, pa.int64()), [0, len(doc_ids)]),
            "doc_lengths": [lengths],
        }
    )


def _read_documents(planes_uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    lengths = np.array(entry["doc_lengths"])
    offsets = lengths_to_offsets(lengths)
    for doc_slice in iter_bounded_slices(lengths, IDS_PER_READ):
        ids = _read_ids(
            planes_uri, entry, offsets[doc_slice.start], offsets[doc_slice.stop]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(entry["doc_ids"][doc_slice], pa.int64()),
                "start": entry["start"] + offsets[doc_slice],
                "n_tokens": lengths[doc_slice],
                "ids": from_raw_bytes(
                    ids, lengths_to_offsets(lengths[doc_slice]), pa.binary()
                ),
            }
        )


def _read_ids(planes_uri: str, entry: dict, start: int, stop: int) -> np.ndarray:
    """Read the token ids at positions ``[start, stop)`` within a single file."""
    file_system, planes_dir = FileSystem.from_uri(planes_uri)
    chunk_size = entry["chunk_ids"]
    parts = []
    with file_system.open_input_file(f"{planes_dir}/{entry['file']}") as file:
        for chunk_start in range(start - start % chunk_size, stop, chunk_size):
            chunk = entry["chunks"][chunk_start // chunk_size]
            frames = file.read_at(sum(chunk["frame_sizes"]), chunk["offset"])
            num_ids = min(chunk_size, entry["n_ids"] - chunk_start)
            parts.append(
                decompress_chunk(
                    frames, chunk["frame_sizes"], num_ids, entry["plane_bits"]
                )
            )
    return np.concatenate(parts)[start % chunk_size :][: stop - start]
