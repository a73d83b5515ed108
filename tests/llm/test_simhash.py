import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    generate_text,
    table,
    with_conflicting_columns,
)
from waybill.llm import simhash
from waybill.llm.kernels.arrays import lengths_to_offsets
from waybill.llm.kernels.bk_forest import BkForest
from waybill.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FINGERPRINTS = (
    st.integers(0, 255) | st.integers(0, (1 << 64) - 1) | st.just((1 << 64) - 1)
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_groups(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in group_by_node[left]:
            merged = group_by_node[left] | group_by_node[right]
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def compute_expected_groups(fingerprints) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_groups(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= 4],
    )


@pytest.fixture(scope="module")
def rows():
    original = generate_text(77, 900)
    near_duplicates = [
        (200 + n, f"{original} {generate_text(n, n)}") for n in range(25)
    ]
    return [
        *make_edge_case_corpus(),
        *near_duplicates,
        (300, original.upper()),
        (None, original),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return each row's ID, its fingerprint, and the minimum ID in its near-duplicate group."""
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    component_ids = {}
    for group in compute_expected_groups(fingerprints):
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in group and row[0] is not None
        ]
        component_ids.update(dict.fromkeys(group, min(ids, default=None)))
    return [(row[0], fp, component_ids[fp]) for row, fp in zip(rows, fingerprints)]


@given(
    st.lists(
        st.lists(FINGERPRINTS, min_size=1, max_size=40, unique=True),
        min_size=1,
        max_size=4,
    ),
    FINGERPRINTS,
    st.integers(0, 40),
)
def test_bk_forest_radius_search_matches_brute_force(trees, probe, radius):
    values = np.array([value for tree in trees for value in tree], np.uint64)
    forest = BkForest.grow(values, lengths_to_offsets(list(map(len, trees))))
    levels = forest.search(
        np.full(len(trees), probe, np.uint64), np.arange(len(trees)), radius
    )
    actual = [
        pair for tree, node in levels for pair in zip(tree, forest.nodes[node].tolist())
    ]
    nodes = [(tree_id, value) for tree_id, tree in enumerate(trees) for value in tree]
    within_radius = [
        (tree_id, value)
        for tree_id, value in nodes
        if (value ^ probe).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(within_radius)


@given(
    st.sampled_from([0, 10**7, 10**10, 10**13]), st.sets(st.integers(0, 63), max_size=6)
)
def test_at_least_one_block_mask_excludes_all_differing_bits(corpus_size, bits):
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in block_masks(corpus_size, len(bits)))


def test_skewed_buckets_preserve_connected_components(spark, either_join):
    rng = random.Random(5)
    cluster = {sum(1 << bit for bit in rng.sample(range(24), 5)) for _ in range(300)}
    chain = {((1 << 4 * n) - 1) ^ 0x5555555555555555 for n in range(15)}
    fingerprints = (
        cluster | chain | {rng.getrandbits(64) - (1 << 63) for _ in range(300)}
    )
    fingerprints_df = table(
        spark, zip(fingerprints), pa.schema({"fingerprint": pa.int64()})
    )
    edges = link_fingerprints(fingerprints_df, 4, tree_nodes=16).collect()
    assert find_connected_groups(fingerprints, edges) == compute_expected_groups(
        fingerprints
    )


def test_only_outliers_of_dense_cluster_are_probed_in_second_search(spark, monkeypatch):
    rng = random.Random(6)
    cluster = {rng.getrandbits(12) for _ in range(800)}
    outliers = {
        value | 0b1111 << 12 + 4 * n for n, value in enumerate(sorted(cluster)[::80])
    }
    original_search = simhash._search_trees
    probes_per_call = []

    def search_spy(probes, trees, radius):
        probes_per_call.append(
            {probe for row in probes.collect() for probe in row.probes}
        )
        return original_search(probes, trees, radius)

    monkeypatch.setattr(simhash, "_search_trees", search_spy)
    fingerprints = cluster | outliers
    fingerprints_df = table(
        spark, zip(fingerprints), pa.schema({"fingerprint": pa.int64()})
    )
    edges = link_fingerprints(fingerprints_df, 4, tree_nodes=32).collect()
    assert (
        find_connected_groups(fingerprints, edges)
        == compute_expected_groups(fingerprints)
        == {frozenset(fingerprints)}
    )
    assert set() < probes_per_call[1] <= outliers


def test_near_duplicate_groups_match_brute_force(spark, rows, expected):
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in result
    ]
    assert Counter(unsigned) == Counter(expected)
    assert len({fp for _, fp, component_id in expected if component_id == 200}) > 1


def test_deduplication_keeps_one_full_row_per_group(spark, rows, expected, either_join):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        {row[2] for row in expected}
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
