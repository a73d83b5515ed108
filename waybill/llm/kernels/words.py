"""Vectorized word tokenization and hashing for batches of texts.

A word is a maximal sequence of Unicode letters, marks and digits.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.kernels.arrays import from_raw_bytes, lengths_to_offsets, to_raw_bytes

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans ``data[starts[i]:ends[i]]``. Text ``t`` starts
    at word ``offsets[t]`` and byte ``byte_offsets[t]``. In ``data``, each non-ASCII separator is
    replaced by one space, so code point offsets match the original texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        texts.cast(pa.string()), _NON_ASCII_SEPARATOR, " "
    )
    # Append a newline so that a text's last word does not merge with the next text's first.
    data, byte_offsets = to_raw_bytes(pc.binary_join_element_wise(normalized, "\n", ""))
    in_word = _IS_WORD_BYTE[data]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    words = from_raw_bytes(
        data[in_word], lengths_to_offsets(ends - starts), pa.string()
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    codes = encoded.indices.to_numpy()
    return TokenizedTexts(
        encoded.dictionary, codes, offsets, data, byte_offsets, starts, ends
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits by using it as the state of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    return hash_with_prefixes(words, ())[:, 0]


def hash_with_prefixes(words: pa.Array, prefix_bytes: tuple[int, ...]) -> np.ndarray:
    """Return each word's 64-bit hash, followed by a prefix hash per length in ``prefix_bytes``."""
    data, offsets = to_raw_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = np.arange(len(data)) - np.repeat(starts, lengths)
    # Each (position, byte) adds its own hash, so any prefix is a difference of two cumulative sums.
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(positions << 8 | data))]
    )
    word_hashes = sums[offsets[1:]] - sums[starts]
    prefix_hashes = [
        sums[starts + np.minimum(lengths, n)] - sums[starts] + n for n in prefix_bytes
    ]
    return splitmix64(np.column_stack([word_hashes, *prefix_hashes]))


def bucket_vectors(
    buckets: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the square roots of the relative bucket frequencies for each slice of ``buckets``.

    Each row is a unit vector, or zero if the slice is empty.
    """
    counts = np.zeros((len(offsets) - 1, num_buckets), np.float32)
    for row, (start, stop) in zip(counts, pairwise(offsets)):
        row[:] = np.bincount(buckets[start:stop], minlength=num_buckets)
    counts /= np.maximum(np.diff(offsets), 1)[:, None]
    return np.sqrt(counts, out=counts)
