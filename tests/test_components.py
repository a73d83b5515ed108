from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

from tests.support import make_df, settings, values
from waybill.operators import components
from waybill.schemas import TableSpec

EDGES_SPEC = TableSpec("links", {"a": "bigint", "b": "bigint"})

# AQE would coalesce graphs this small into one partition, so they would converge in one iteration.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def find_reference_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_sets, unvisited = set(), set(neighbours)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        unvisited -= members
        component_sets.add(frozenset(members))
    return component_sets


def find_spark_components(spark, edges) -> set[frozenset]:
    members = defaultdict(list)
    for node, component in values(
        components.connected_components(make_edges_df(spark, edges))
    ):
        members[component].append(node)
    assert all(
        len(set(nodes)) == len(nodes) and label in nodes
        for label, nodes in members.items()
    )
    return {frozenset(nodes) for nodes in members.values()}


def make_edges_df(spark, edges):
    return make_df(spark, EDGES_SPEC, [{"a": a, "b": b} for a, b in edges])


def make_mixed_graph() -> list[tuple[int, int]]:
    """Build ordered and shuffled paths, a star, sparse random edges, a self-loop and duplicates."""
    rng = Random(0)
    return [
        *pairwise(range(3000)),
        *pairwise(rng.sample(range(10_000, 13_000), 3000)),
        *((20_000, node) for node in range(20_001, 23_000)),
        *(tuple(rng.sample(range(30_000, 33_000), 2)) for _ in range(1500)),
        (-1, -1),
        *[(-2, -3), (-3, -2)] * 3,
    ]


def test_long_paths_converge_in_few_iterations_across_partitions(spark, monkeypatch):
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    with settings(spark, NO_COALESCE_CONF):
        assert find_spark_components(
            spark, make_mixed_graph()
        ) == find_reference_components(make_mixed_graph())
    assert 1 < materialize_spy.call_count < 25


def test_handles_multiple_arrow_batches_per_partition(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        assert find_spark_components(
            spark, make_mixed_graph()
        ) == find_reference_components(make_mixed_graph())


def test_empty_graph_has_no_components(spark):
    assert find_spark_components(spark, []) == set()
