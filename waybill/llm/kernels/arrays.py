"""Utilities for ragged arrays stored as flat values and offsets, including Arrow conversion."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Limits on how much text a task processes at once. An oversized text gets its own slice.
MAX_SLICE_BYTES = 1 << 21
MAX_SLICE_ROWS = 2048


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_values``, or ``len(sorted_values)`` if it is missing."""
    indices = np.searchsorted(sorted_values, keys)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != keys] = len(sorted_values)
    return indices


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_count: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(start + 1, min(max_stop, start + (max_count or len(sizes))))
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_bounded_slices(
        np.diff(to_raw_bytes(texts)[1]), MAX_SLICE_BYTES, MAX_SLICE_ROWS
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row count and ``text`` size to bound kernel memory usage."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array that has no nulls."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by ``data``. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list offsets of a numeric list array that has no nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values, offsets) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
