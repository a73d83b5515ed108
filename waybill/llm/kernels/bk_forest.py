"""A vectorized forest of BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints.

Each edge is labelled with the Hamming distance between parent and child. By the triangle
inequality, a query at distance ``d`` from a node only needs to follow the edges labelled
``d - radius`` to ``d + radius``.

A forest is stored as two flat arrays plus tree offsets. Each tree is in breadth-first order, with
siblings sorted by ascending distance, so it only needs its nodes and one bitmask per node. Bit
``d - 1`` of the mask is set if the node has a child at distance ``d``.
"""

from collections.abc import Iterator

import numpy as np

from waybill.llm.kernels.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

BITS = 64

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(BITS + 1)], np.uint64)


class BkForest:
    def __init__(self, nodes: np.ndarray, edges: np.ndarray, offsets: np.ndarray):
        self.nodes = nodes.view(np.uint64)
        self.edges = edges.view(np.uint64)
        self.offsets = offsets
        # Every non-root node has one parent, and children are stored in their parents' order.
        self._first_child = (
            lengths_to_offsets(np.bitwise_count(self.edges))[:-1]
            + offsets_to_segment_ids(offsets)
            + 1
        )

    @classmethod
    def grow(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "BkForest":
        """Build one tree per segment of distinct fingerprints, as if inserting them in order."""
        values = fingerprints.view(np.uint64)
        edges = np.zeros(len(values), np.uint64)
        tree_ids = offsets_to_segment_ids(offsets)
        levels = [offsets[:-1]]
        pending = np.delete(np.arange(len(values)), levels[0])
        parent_pos = tree_ids[pending]
        while len(pending):
            parent_idx = levels[-1][parent_pos]
            edge_bits = np.bitwise_count(values[pending] ^ values[parent_idx]) - 1
            _, first_idx, child_pos = np.unique(
                parent_pos * BITS + edge_bits, True, True
            )
            np.bitwise_or.at(
                edges, parent_idx[first_idx], np.uint64(1) << edge_bits[first_idx]
            )
            levels.append(pending[first_idx])
            pending = np.delete(pending, first_idx)
            parent_pos = np.delete(child_pos, first_idx)
        level_order = np.concatenate(levels)
        order = level_order[np.argsort(tree_ids[level_order], kind="stable")]
        return cls(values[order], edges[order], offsets)

    def search(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree, yielding (probe, node) indices within ``radius`` per level."""
        probes = probes.view(np.uint64)
        probe_idx = np.arange(len(probes))
        node_idx = self.offsets[tree_ids]
        while len(probe_idx):
            distance = np.bitwise_count(
                probes[probe_idx] ^ self.nodes[node_idx]
            ).astype(np.int16)
            within_radius = distance <= radius
            yield probe_idx[within_radius], node_idx[within_radius]
            edges = self.edges[node_idx]
            child_start, child_stop = (
                np.bitwise_count(edges & _LOW_BIT_MASKS.take(max_distance, mode="clip"))
                for max_distance in (distance - radius - 1, distance + radius)
            )
            probe_idx = np.repeat(probe_idx, child_stop - child_start)
            node_idx = expand_ranges(
                self._first_child[node_idx] + child_start, child_stop - child_start
            )
