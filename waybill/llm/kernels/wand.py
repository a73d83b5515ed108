"""Block-max WAND (Ding and Suel, 2011) over one shard, using arrays instead of cursors.

WAND advances the short posting lists and lets the long ones lag, using only their upper bounds. A
document becomes a pivot if that sum reaches the threshold (the lowest score in the current top k),
and only pivots are looked up in the long lists. This implementation scores the short lists for a
whole shard in one step and bounds each long list by its maximum in the document's block. Pivots
with the highest bounds are scored first, so the threshold rises early and prunes the rest. Blocks
are document ranges shared by all lists (Dimopoulos, Nepomnyachiy and Suel, 2013).

Impacts must be integer-valued so that sums and ties are exact regardless of summation order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from waybill.llm.kernels.arrays import expand_ranges

BLOCK_DOCS = 16
# A posting list is long (lagging) if it covers at least this fraction of the documents and is among
# the MAX_LAGGING_LISTS longest.
LAGGING_SHARE = 0.2
MAX_LAGGING_LISTS = 256


class BlockMaxIndex:
    """An inverted index over ``size`` documents, with per-block score bounds.

    Posting list ``t`` starts at ``offsets[t]`` in ``docs`` and ``impacts``.
    """

    def __init__(
        self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int
    ):
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._docs = docs.astype(np.intp)
        self._impacts = impacts
        self._padded_size = -(-size // BLOCK_DOCS) * BLOCK_DOCS
        self.scored_docs = 0

        long_lists = np.flatnonzero(self._lengths >= LAGGING_SHARE * size)
        long_lists = long_lists[
            np.argsort(-self._lengths[long_lists], kind="stable")[:MAX_LAGGING_LISTS]
        ]
        self._column_of = np.full(len(self._lengths), -1)
        self._column_of[long_lists] = np.arange(len(long_lists))
        postings = expand_ranges(self._starts[long_lists], self._lengths[long_lists])
        columns = np.repeat(np.arange(len(long_lists)), self._lengths[long_lists])
        self._lagging = np.zeros((self._padded_size, len(long_lists)))
        self._lagging[self._docs[postings], columns] = impacts[postings]
        blocks = self._lagging.reshape(
            self._padded_size // BLOCK_DOCS, BLOCK_DOCS, len(long_lists)
        )
        self._block_maxima = np.ascontiguousarray(blocks.max(1).T)

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top ``k`` documents and their scores for each query, including ties.

        Query ``q`` starts at ``offsets[q]`` in ``list_ids`` and the integer-valued ``weights``. A
        document must score above 0 and at least ``min_scores[q]``. ``min_scores`` is updated in
        place with the final thresholds, for use by the next shard.
        """
        for query_idx, (start, stop) in enumerate(pairwise(offsets)):
            threshold = max(min_scores[query_idx], 1)
            partial_scores, long_weights, bounds = self._bound(
                list_ids[start:stop], weights[start:stop]
            )
            pivots = np.flatnonzero(bounds >= threshold)
            docs = pivots[:0]
            scores = partial_scores[:0]
            batch_size = 4 * k
            while len(pivots):
                if len(pivots) > batch_size:
                    pivots = pivots[np.argpartition(-bounds[pivots], batch_size)]
                batch = pivots[:batch_size]
                pivots = pivots[batch_size:]
                self.scored_docs += len(batch)
                docs = np.concatenate([docs, batch])
                scores = np.append(
                    scores, partial_scores[batch] + self._lagging[batch] @ long_weights
                )
                if len(scores) >= k:
                    threshold = max(threshold, np.partition(scores, -k)[-k])
                pivots = pivots[bounds[pivots] >= threshold]
                batch_size *= 8
            min_scores[query_idx] = threshold
            yield docs[scores >= threshold], scores[scores >= threshold]

    def _bound(self, list_ids: np.ndarray, weights: np.ndarray):
        """Return the short lists' partial scores, the long lists' weights, and the upper bounds."""
        columns = self._column_of[list_ids]
        is_long = columns >= 0
        short_lists = list_ids[~is_long]
        lengths = self._lengths[list_ids[~is_long]]
        postings = expand_ranges(self._starts[short_lists], lengths)
        contributions = self._impacts.take(postings)
        contributions *= np.repeat(weights[~is_long], lengths)
        partial_scores = np.bincount(
            self._docs.take(postings), contributions, self._padded_size
        )

        long_weights = np.zeros(len(self._block_maxima))
        long_weights[columns[is_long]] = weights[is_long]
        block_bounds = weights[is_long] @ self._block_maxima[columns[is_long]]
        return (
            partial_scores,
            long_weights,
            partial_scores + np.repeat(block_bounds, BLOCK_DOCS),
        )
