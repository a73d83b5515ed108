"""Graph construction for a skip-chain CRF (Sutton and McCallum, 2004) over a batch of texts.

Nodes are candidate entity tokens: words with an uppercase letter or a digit, and words joined to a
neighbour by a symbol. Other lowercase words are used only as context. Chain edges connect adjacent
nodes, and skip edges connect repeated or similar words at any distance within a text. Mentions of
a word are linked as a binary tree, so the edge count is linear in the number of mentions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.kernels.arrays import offsets_to_segment_ids
from waybill.llm.kernels.words import (
    TokenizedTexts,
    hash_words,
    splitmix64,
    split_words,
)

EDGE_TYPES = ("in one phrase", "across punctuation", "repeated", "similar")
MIN_STEM_LENGTH = 3

_PLAIN, _TITLE, _CAPITALS, _MIXED_CASE = range(4)
_DIGITS, _LETTERS_AND_DIGITS = 10, 40
_MAX_SHAPE_LENGTH = 24


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_CONNECTORS = _byte_class(b"@._+-([{")
_BRACKETS = _byte_class(b"()[]{}")
_PHRASE_DELIMITERS = _byte_class(b".,;:!?\n")

SpanAnnotations = Sequence[Sequence[tuple[int, int, int]]]


@dataclass(frozen=True)
class TokenGraph:
    """A graph whose node ``i`` spans code points ``[starts[i], ends[i])`` of text ``texts[i]``.

    ``features`` has one row of 64-bit hashes per template, and ``edges`` a pair of node arrays for
    each of ``EDGE_TYPES``. ``evidence`` is the label of the annotation overlapping each node, or 0.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    evidence: np.ndarray
    features: np.ndarray
    edges: tuple[np.ndarray, ...]


def build_graph(texts: pa.Array, evidence: SpanAnnotations) -> TokenGraph:
    """Build the token graph for a batch of texts.

    ``evidence`` lists each text's known spans as ``(label, start, end)``, with ``label > 0``.
    """
    words = split_words(texts)
    word_text_ids = offsets_to_segment_ids(words.offsets)
    shapes = _get_word_shapes(words.vocabulary)
    lower_vocab = pc.utf8_lower(words.vocabulary)
    nodes = np.flatnonzero(
        (shapes[words.codes] != _PLAIN) | _has_adjacent_connector(words, word_text_ids)
    )
    text_ids = word_text_ids[nodes]

    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (words.byte_offsets, words.starts[nodes], words.ends[nodes])
    )
    starts = starts - text_starts[text_ids]
    ends = ends - text_starts[text_ids]
    node_evidence = align_annotations(text_ids, starts, ends, evidence)
    features = _extract_features(
        words, nodes, text_ids, hash_words(lower_vocab), shapes, node_evidence
    )
    edges = (
        *_build_chain_edges(words, nodes, text_ids),
        *_build_skip_edges(lower_vocab, words.codes[nodes], text_ids),
    )
    return TokenGraph(text_ids, starts, ends, node_evidence, features, edges)


def align_annotations(
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    annotations: SpanAnnotations,
) -> np.ndarray:
    """Return the label of the last annotation overlapping each node, or 0 if there is none."""
    labels = np.zeros(len(text_ids), np.int64)
    bounds = np.searchsorted(text_ids, np.arange(len(annotations) + 1))
    for node_start, node_end, spans in zip(bounds, bounds[1:], annotations):
        for label, start, end in spans:
            first_overlap = node_start + np.searchsorted(
                ends[node_start:node_end], start, "right"
            )
            labels[
                first_overlap : node_start
                + np.searchsorted(starts[node_start:node_end], end)
            ] = label
    return labels


def _get_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    def to_mask(condition) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    length = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _MAX_SHAPE_LENGTH)
    cases = {
        "digits": (pc.ascii_is_decimal(vocabulary), _DIGITS + length),
        "mixed": (
            pc.match_substring_regex(vocabulary, "[0-9]"),
            _LETTERS_AND_DIGITS + length // 4,
        ),
        "plain": (pc.equal(vocabulary, pc.utf8_lower(vocabulary)), _PLAIN),
        "title": (pc.utf8_is_title(vocabulary), _TITLE),
        "capitals": (pc.utf8_is_upper(vocabulary), _CAPITALS),
    }
    conditions, shapes = zip(*cases.values())
    return np.select(list(map(to_mask, conditions)), shapes, _MIXED_CASE).astype(
        np.uint8
    )


def _has_adjacent_connector(words: TokenizedTexts, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words joined to a neighbour by a bracket or a single unspaced connector."""
    gap_starts = words.ends[:-1]
    gap_ends = words.starts[1:]
    first = words.data[gap_starts]
    last = words.data[gap_ends - 1]
    is_connector = (
        _BRACKETS[first]
        | _BRACKETS[last]
        | (_CONNECTORS[first] & (gap_ends - gap_starts == 1))
    )
    has_connector = np.zeros(len(text_ids), bool)
    left = np.flatnonzero(is_connector & (text_ids[:-1] == text_ids[1:]))
    has_connector[left] = has_connector[left + 1] = True
    return has_connector


def _extract_features(
    words: TokenizedTexts, nodes, text_ids, hashes, shapes, evidence
) -> np.ndarray:
    first = words.offsets[text_ids]
    last = words.offsets[text_ids + 1] - 1

    def get_context_feature(vocab_values: np.ndarray, shift: int) -> np.ndarray:
        positions = np.clip(nodes + shift, first, last)
        return np.where(
            positions == nodes + shift, vocab_values[words.codes[positions]] + 1, 0
        )

    def encode_gap_before(shift: int) -> np.ndarray:
        """Pack the first and last byte between two words, or return 0 at a text boundary."""
        positions = np.clip(nodes + shift, first, last)
        gap_bytes = (
            words.data[words.ends[positions - 1]],
            words.data[words.starts[positions] - 1],
        )
        in_bounds = (positions == nodes + shift) & (positions > first)
        return np.where(
            in_bounds, gap_bytes[0].astype(np.uint16) << 8 | gap_bytes[1], 0
        )

    word = {shift: get_context_feature(hashes, shift) for shift in range(-3, 2)}
    shape = {shift: get_context_feature(shapes, shift) for shift in range(-2, 3)}
    gap = {shift: encode_gap_before(shift) for shift in range(-1, 3)}
    templates = [
        (shape[0], evidence),
        (word[0],),
        (gap[0], shape[0], gap[1]),
        (word[-1], gap[0], shape[0]),
        (word[-1], shape[0] >= _DIGITS),
        (word[-2], word[-1], gap[0]),
        (word[-2], gap[-1], shape[-1], gap[0]),
        (word[-3], word[-2], shape[-1], gap[0]),
        (gap[1], word[1]),
        (shape[-1], gap[0], shape[0]),
        (shape[-2], gap[-1], shape[-1], gap[0], shape[0]),
        (shape[-1], gap[0], shape[0], gap[1], shape[1]),
        (shape[0], gap[1], shape[1], gap[2], shape[2]),
    ]

    def combine_hashes(acc: np.ndarray, part: np.ndarray) -> np.ndarray:
        return acc * np.uint64(0x100000001B3) + part.astype(np.uint64)

    salts = splitmix64(np.arange(len(templates)))[:, None]
    return np.stack(
        [reduce(combine_hashes, parts, salt) for parts, salt in zip(templates, salts)]
    )


def _build_chain_edges(
    words: TokenizedTexts, nodes, text_ids
) -> tuple[np.ndarray, np.ndarray]:
    left = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(text_ids) == 0))
    gap_starts = words.ends[nodes[left]]
    gap_ends = words.starts[nodes[left] + 1]
    first = words.data[gap_starts]
    width = gap_ends - gap_starts
    is_phrase_break = (width > 3) | (
        _PHRASE_DELIMITERS[first] & ((width > 1) | (first == ord("\n")))
    )
    pairs = np.stack([left, left + 1])
    return pairs[:, ~is_phrase_break], pairs[:, is_phrase_break]


def _build_skip_edges(
    lower_vocab: pa.Array, codes, text_ids
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges between repeated words and between similar words.

    Similar words differ only in case or in trailing digits, like ``Mara`` and ``mara85``.
    """
    trimmed = pc.utf8_rtrim(lower_vocab, "0123456789")
    stems = pc.if_else(pc.equal(trimmed, ""), lower_vocab, trimmed)
    candidates = np.flatnonzero(
        pc.utf8_length(stems).to_numpy()[codes] >= MIN_STEM_LENGTH
    )
    keys = (
        text_ids[candidates] << 32
        | stems.dictionary_encode().indices.to_numpy()[codes[candidates]]
    )
    order = np.argsort(keys, kind="stable")
    mentions, keys = candidates[order], keys[order]
    roots = np.searchsorted(keys, keys)
    children = np.flatnonzero(np.arange(len(keys)) > roots)
    pairs = np.stack(
        [
            mentions[roots[children] + (children - roots[children] - 1) // 2],
            mentions[children],
        ]
    )
    is_repeated = codes[pairs[0]] == codes[pairs[1]]
    return pairs[:, is_repeated], pairs[:, ~is_repeated]
