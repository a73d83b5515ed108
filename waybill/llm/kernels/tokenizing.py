"""Batch tokenization with a cache that avoids re-tokenizing repeated words.

Tokenizers that pre-tokenize on whitespace give a word the same ids regardless of context. Texts are
therefore split into fragments at boundaries no token can span, and cached fragment ids are reused.
If a tokenizer fails a check of this assumption, texts are tokenized without splitting.
"""

import os
from array import array
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.kernels.arrays import (
    expand_ranges,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
)
from waybill.llm.kernels.words import hash_words

# To bound memory use, the cache is cleared once its token ids plus fragments exceed this count.
REMEMBERED_IDS = 8_000_000
# The cache is direct-mapped: a fragment evicted by a hash collision is tokenized again.
SLOT_BITS = 23
FRAGMENTS_PER_CALL = 128

_BYTES = np.arange(256)
_ASCII_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in _BYTES])
_ASCII_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_STARTS_VISIBLE = _ASCII_VISIBLE | (
    (_BYTES > 0xC0) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
)
_CUT_CHECK = "It's  a test,of cuts... In 1,250.50 ways.\n\n Über été,   x.\ny"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Tasks receive the definition itself, so the file only needs to exist on the driver.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def get_id_byte_width(definition: str, eos_id: int) -> int:
    """Return the byte width, 2 or 4, needed to store every vocabulary id and ``eos_id``."""
    max_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    return 2 if max_id < 1 << 16 else 4


class Encoder:
    """A caching tokenizer that adds no special tokens and encodes their strings as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._may_cut = True
        split_ids, _ = self.encode(pa.array([_CUT_CHECK]))
        unsplit_ids = self._tokenize(_CUT_CHECK).ids
        unbatched_ids = [
            token for part in self._known for token in self._tokenize(part.as_py()).ids
        ]
        self._may_cut = (
            split_ids.tolist() == unsplit_ids and self._ids.tolist() == unbatched_ids
        )
        self._forget()

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``eos_id`` to each text if given."""
        data, text_offsets = to_raw_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        fragments = from_raw_bytes(data, boundaries, pa.string()).dictionary_encode()
        cache_indices = self._numbers(fragments.dictionary)[
            fragments.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        ids = self._ids[expand_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        """Clear the cache by pointing every slot at the empty fragment, which no text produces."""
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._known = pa.array([""])
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(2, np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[_STARTS_VISIBLE[data[spaces + 1]]]] = True
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines[_ASCII_VISIBLE[data[newlines - 1]]]] = True
            punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            is_boundary[punctuation[_ASCII_LETTER[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _numbers(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, tokenizing and caching any misses."""
        if len(self._ids) + len(self._known) > REMEMBERED_IDS:
            self._forget()
        slots = hash_words(fragments) >> (64 - SLOT_BITS)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(cache_indices), fragments)
        )

        # A space followed by a visible character always starts a new token. Fragments with that
        # prefix can be concatenated into one call, which is much cheaper than one call each.
        data, offsets = to_raw_bytes(fragments)
        first = offsets[misses]
        second = np.minimum(offsets[misses] + 1, offsets[misses + 1] - 1)
        can_batch = (
            (data[first] == ord(" ")) & _STARTS_VISIBLE[data[second]] & self._may_cut
        )
        ids, ends = self._tokenize_joined(fragments.take(misses[can_batch]))
        for fragment in fragments.take(misses[~can_batch]).to_numpy(
            zero_copy_only=False
        ):
            ids.fromlist(self._tokenize(fragment).ids)
            ends.append(len(ids))

        misses = np.concatenate([misses[can_batch], misses[~can_batch]])
        self._slots[slots[misses]] = cache_indices[misses] = len(
            self._known
        ) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, fragments.take(misses)])
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.array(ends, np.int64)
        )
        self._ids = np.append(self._ids, np.array(ids, np.uint32))
        return cache_indices

    def _tokenize_joined(self, fragments: pa.Array) -> tuple[array, array]:
        """Tokenize fragments in batches and return the ids and each fragment's end offset."""
        data, offsets = to_raw_bytes(fragments)
        char_lengths = pc.utf8_length(fragments).to_numpy()
        ids, ends = array("I"), array("q")
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            stop = min(start + FRAGMENTS_PER_CALL, len(fragments))
            encoding = self._tokenize(
                str(data[offsets[start] : offsets[stop]], "utf-8")
            )
            token_ends = np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
            batch_ends = token_ends.searchsorted(
                char_lengths[start:stop].cumsum(), "right"
            )
            ends.frombytes((len(ids) + batch_ends).tobytes())
            ids.fromlist(encoding.ids)
        return ids, ends

    def _tokenize(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)
