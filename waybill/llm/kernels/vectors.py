"""Hilbert curve keys and exact inner product scoring for blocks of vectors."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.kernels.hilbert import quantize_to_grid, hilbert_keys

KEY_BITS = 56
MAX_CURVES = 64
# Consecutive vectors per tile of a curve. A query is scored against a whole tile or skips it.
TILE_ROWS = 32
# Bounds memory usage during exact scoring, regardless of how many pairs tie.
TERMS_PER_SUM = 1 << 14

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves, each with a grid shift and a projection from unit vectors to z-scores."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, dimensions: int, seed: int
    ) -> "ShiftedCurves":
        """Sample random projection axes, biased towards the sample's high-variance directions."""
        if not (1 <= num_curves <= MAX_CURVES and 2 <= dimensions <= KEY_BITS // 2):
            raise ValueError(
                f"Use 1 to {MAX_CURVES} curves of 2 to {KEY_BITS // 2} dimensions"
            )
        rng = np.random.default_rng(seed)
        centre = _l2_normalize(sample).mean(0)
        centred = _l2_normalize(sample) - centre
        axes = centred.T @ rng.standard_normal((num_curves, len(sample), dimensions))
        stddevs = (centred @ axes).std(1, keepdims=True)
        shifts = rng.integers(
            1 << (KEY_BITS // dimensions - 1), size=(num_curves, dimensions)
        )
        return cls(centre, axes / np.where(stddevs > 0, stddevs, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a Hilbert key per vector and curve, with the curve index in the high bits."""
        centred = _l2_normalize(vectors) - self.centre
        bits = KEY_BITS // self.shifts.shape[1]
        keys = [
            hilbert_keys(quantize_to_grid(centred @ projection, bits - 1) + shift, bits)
            for projection, shift in zip(self.projections, self.shifts)
        ]
        return np.column_stack(keys) | np.arange(len(keys)) << KEY_BITS


def find_top_k_pairs(queries: np.ndarray, vectors: np.ndarray, k: int) -> ScoredPairs:
    """Return query indices, vector indices and scores for a superset of each query's top ``k``.

    Candidates are selected by matrix multiplication, allowing for rounding error. They are then
    rescored by summing in component order, so identical vectors score the same in any block.
    """
    query_idx, row_idx = _select_candidates(
        queries @ vectors.T, _rounding_error_bound(queries, vectors), k
    )
    return _rescore_pairs(queries, vectors, query_idx, row_idx)


def find_top_k_in_tiles(
    queries: np.ndarray, vectors: np.ndarray, k: int, tile_mask: np.ndarray
) -> ScoredPairs:
    """Like ``find_top_k_pairs``, but search only the tiles in each query's ``tile_mask`` row."""
    error_bounds = _rounding_error_bound(queries, vectors)
    query_idx, tile_idx, approx_scores = _find_candidate_tiles(
        queries, vectors, k, tile_mask, error_bounds
    )
    tile_counts = np.bincount(query_idx, minlength=len(queries))
    slot_mask = np.arange(tile_counts.max()) < tile_counts[:, None]
    tiles = _pad_values(tile_idx, slot_mask, 0)
    approx_scores = _pad_values(approx_scores, slot_mask, -np.inf)
    query_idx, col_idx = _select_candidates(
        approx_scores.reshape(len(queries), -1), error_bounds, k
    )
    row_idx = tiles[query_idx, col_idx // TILE_ROWS] * TILE_ROWS + col_idx % TILE_ROWS
    is_valid = (col_idx // TILE_ROWS < tile_counts[query_idx]) & (
        row_idx < len(vectors)
    )
    return _rescore_pairs(queries, vectors, query_idx[is_valid], row_idx[is_valid])


def _find_candidate_tiles(
    queries, vectors, k: int, tile_mask: np.ndarray, error_bounds: np.ndarray
) -> ScoredPairs:
    """Return the selected tiles that may hold a top-k pair, and their scores, ordered by query.

    A tile is pruned if ``k`` other tiles each contain a pair that beats its maximum score.
    """
    query_idx, tile_idx = np.nonzero(tile_mask)
    approx_scores = np.full((len(query_idx), TILE_ROWS), -np.inf)
    tile_order = np.argsort(tile_idx)
    unique_tiles, starts = np.unique(tile_idx[tile_order], return_index=True)
    for tile, pair_idx in zip(unique_tiles, np.split(tile_order, starts[1:])):
        tile_vectors = vectors[tile * TILE_ROWS :][:TILE_ROWS]
        approx_scores[pair_idx, : len(tile_vectors)] = (
            queries[query_idx[pair_idx]] @ tile_vectors.T
        )
    tile_maxima = np.full(tile_mask.shape, -np.inf)
    tile_maxima[query_idx, tile_idx] = approx_scores.max(1)
    is_pruned = (
        tile_maxima[query_idx, tile_idx]
        < (_kth_largest(tile_maxima, k) - error_bounds)[query_idx]
    )
    return query_idx[~is_pruned], tile_idx[~is_pruned], approx_scores[~is_pruned]


def _pad_values(values: np.ndarray, mask: np.ndarray, fill_value: float) -> np.ndarray:
    padded = np.full((*mask.shape, *values.shape[1:]), fill_value, values.dtype)
    padded[mask] = values
    return padded


def _rounding_error_bound(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a per-query upper bound on the floating-point error of the matrix product."""
    return (
        4
        * queries.shape[1]
        * np.finfo(float).eps
        * (abs(queries) @ abs(vectors).max(0))
    )


def _select_candidates(
    approx_scores: np.ndarray, error_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    is_candidate = (
        approx_scores >= (_kth_largest(approx_scores, k) - error_bounds)[:, None]
    )
    return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    kth_idx = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_idx, axis=1)[:, kth_idx]


def _rescore_pairs(
    queries, vectors, query_idx: np.ndarray, row_idx: np.ndarray
) -> ScoredPairs:
    scores = np.zeros(len(query_idx))
    chunk_size = ceil(TERMS_PER_SUM / queries.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        # Unlike sum, cumsum guarantees the order of summation.
        scores[chunk] += (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).cumsum(
            1
        )[:, -1]
    return query_idx, row_idx, scores


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
