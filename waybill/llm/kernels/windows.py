"""Search windows: the ranges of each Hilbert curve that a query is scored against.

Points that are close on a curve are close in space, but points that are close in space can be far
apart on the curve. A query may therefore probe spatially nearby windows as well as the one around
its own key. To find them, each curve is split into a bounded number of segments, and those whose
centroids score highest are selected. Windows expand to tile boundaries and merge if they overlap.
"""

from dataclasses import dataclass, replace

import numpy as np

from waybill.llm.kernels.arrays import expand_ranges
from waybill.llm.kernels.vectors import TILE_ROWS


@dataclass(frozen=True)
class Windows:
    """Per-curve windows: ``reach`` vectors on each side of a query, plus its best segments.

    Each curve has ``size`` vectors in segments of ``stretch_rows``, of which the top ``stretches``
    are probed. ``means`` holds the centroids, with shape (curve, segment, component).
    """

    size: int
    stretch_rows: int
    means: np.ndarray
    reach: int
    stretches: int = 0

    @property
    def products(self) -> int:
        """Estimated number of inner products per query, including those with the centroids."""
        num_curves, num_segments, _ = self.means.shape
        covered_rows = min(
            2 * self.reach + self.stretches * self.stretch_rows, self.size
        )
        return num_curves * (covered_rows + (num_segments if self.stretches else 0))

    def widened_to_find(
        self,
        queries: np.ndarray,
        positions: np.ndarray,
        query_idx: np.ndarray,
        neighbour_positions: np.ndarray,
        target_recall: float,
    ) -> tuple["Windows", float]:
        """Return the cheapest windows that meet ``target_recall``, and the recall they achieve.

        True neighbour ``n`` belongs to query ``query_idx[n]``. Positions have one column per curve.
        """
        distances = abs(neighbour_positions - positions[query_idx]).min(1)
        segment_ranks = np.argsort(self._best_first(queries), axis=2)
        curve_idx = np.arange(len(self.means))
        ranks = segment_ranks[
            query_idx[:, None], curve_idx, neighbour_positions // self.stretch_rows
        ].min(1)

        def build_candidate(num_segments: int) -> Windows:
            required_reach = np.quantile(
                np.where(ranks < num_segments, 0, distances),
                target_recall,
                method="higher",
            )
            return replace(
                self, reach=max(int(required_reach), self.reach), stretches=num_segments
            )

        candidates = map(build_candidate, [0, *np.unique(ranks + 1).tolist()])
        best = min(candidates, key=lambda windows: windows.products)
        return best, float(
            np.mean((ranks < best.stretches) | (distances <= best.reach))
        )

    def visits(
        self, queries: np.ndarray, positions: np.ndarray, tiles_per_block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the (query, curve, block) indices the windows overlap, each with a tile mask."""
        starts, stops = self._tile_ranges(queries, positions)
        shape = (*positions.shape, self.size // (tiles_per_block * TILE_ROWS) + 1)
        first_blocks = starts // tiles_per_block
        block_counts = (stops - 1) // tiles_per_block - first_blocks + 1
        window_idx = np.repeat(np.arange(len(first_blocks)), block_counts)
        block_idx = expand_ranges(first_blocks, block_counts)
        route_keys = window_idx // (1 + self.stretches) * shape[2] + block_idx
        unique_keys, row_idx = np.unique(route_keys, return_inverse=True)

        deltas = np.zeros((len(unique_keys), tiles_per_block + 1), np.int8)
        for bounds, delta in ((starts, 1), (stops, -1)):
            tile_idx = np.clip(
                bounds[window_idx] - block_idx * tiles_per_block, 0, tiles_per_block
            )
            np.add.at(deltas, (row_idx, tile_idx), np.int8(delta))
        return (
            *np.unravel_index(unique_keys, shape),
            deltas[:, :-1].cumsum(1, np.int8) > 0,
        )

    def _tile_ranges(self, queries: np.ndarray, positions: np.ndarray):
        """Return the start and stop tile of each window, ordered by query, curve and window."""
        starts = positions[..., None] - self.reach
        stops = positions[..., None] + self.reach + 1
        if self.stretches:
            segment_starts = (
                self._best_first(queries)[..., : self.stretches] * self.stretch_rows
            )
            starts = np.dstack([starts, segment_starts])
            stops = np.dstack([stops, segment_starts + self.stretch_rows])
        starts, stops = np.clip([starts.ravel(), stops.ravel()], 0, self.size)
        return starts // TILE_ROWS, -(-stops // TILE_ROWS)

    def _best_first(self, queries: np.ndarray) -> np.ndarray:
        """Return all segment indices per query and curve, sorted by descending centroid score."""
        return np.argsort(-np.tensordot(queries, self.means, (1, 2)), axis=2)
