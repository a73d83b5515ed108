"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its own edges and labels each with one
member node. A node seen by several tasks connects their labels, and those connections form the
much smaller graph of the next iteration. Since a task holds whole neighbourhoods and labels are
chosen by a reseeded hash, even one long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, first, row_number

from waybill.operators.rows import key_hash
from waybill.runtime.scratch import materialize
from waybill.runtime.session import register_module_by_value

register_module_by_value(__name__)

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
BATCHES_PER_MERGE = 200

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges as two columns of node ids.

    A component is labelled with an arbitrary one of its nodes. Ids must not be null.
    """
    edges = edges.toDF("node", "neighbour")
    levels = []
    for seed in count():
        labels = materialize(_contract_graph(edges, seed))
        levels.append(labels.filter("place = 1").select("node", "component"))
        label_conflicts = labels.filter("name != component")
        if label_conflicts.isEmpty():
            break
        edges = label_conflicts.selectExpr(
            "least(name, component) AS node", "greatest(name, component) AS neighbour"
        ).distinct()

    result = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            result.toDF("component", "merged_into"), "component", "left"
        )
        result = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return result


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's task-local labels (``name``) and the one chosen as its ``component``."""
    symmetric = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    # Rebalancing co-locates a node's edges, unless a high-degree node has too many for one task.
    neighbourhoods = (
        symmetric.hint("rebalance", "node")
        .selectExpr(
            "*",
            f"xxhash64(node, {seed}) AS rank",
            f"xxhash64(neighbour, {seed}) AS neighbour_rank",
        )
        .sortWithinPartitions("rank")
    )
    dtype = dict(edges.dtypes)["node"]
    labels = neighbourhoods.mapInArrow(
        _make_component_labeller(BATCHES_PER_MERGE),
        f"node {dtype}, name {dtype}, at_home boolean",
    )
    # A node has at most one label per merge, regardless of its degree.
    window = Window.partitionBy(key_hash(["node"]), "node").orderBy(
        desc("at_home"), "name"
    )
    return labels.withColumns(
        {"place": row_number().over(window), "component": first("name").over(window)}
    )


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the lowest node id in its connected component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _make_component_labeller(batches_per_merge: int) -> Callable[[Batches], Batches]:
    def label_partition(batches):
        while group := list(islice(batches, batches_per_merge)):
            edges = pa.Table.from_batches(group)
            endpoints = pa.concat_arrays(
                edges["node"].chunks + edges["neighbour"].chunks
            )
            encoded = endpoints.dictionary_encode()
            nodes = encoded.dictionary
            codes = encoded.indices.to_numpy()

            # Renumber nodes by rank, so each component is labelled with its minimum-rank member.
            rank = np.empty(len(nodes), np.int64)
            rank[codes] = np.concatenate([edges["rank"], edges["neighbour_rank"]])
            by_rank = np.argsort(rank)
            left, right = np.split(np.argsort(by_rank)[codes], 2)
            nodes = nodes.take(by_rank)

            labels = nodes.take(label_components(len(nodes), left, right))
            is_source = np.bincount(left, minlength=len(nodes)) > 0
            yield pa.record_batch({"node": nodes, "name": labels, "at_home": is_source})

    return label_partition
