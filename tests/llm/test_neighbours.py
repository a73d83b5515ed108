from collections import defaultdict
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from waybill.llm.distributed.top_k import build_hit_lists
from waybill.llm.kernels.hilbert import hilbert_keys
from waybill.llm.kernels.vectors import TILE_ROWS, find_top_k_in_tiles
from waybill.llm.kernels.windows import Windows
from waybill.llm.neighbours import CurveSettings, find_nearest_neighbours

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def collect_ranked_ids(hits) -> dict[int, list[int]]:
    ids_by_query = defaultdict(list)
    for hit in sorted(hits):
        ids_by_query[hit.query_id].append(hit.vec_id)
        assert hit.rank == len(ids_by_query[hit.query_id])
    return ids_by_query


def compute_recall(hits, vectors: np.ndarray, query_ids, k: int) -> float:
    ids_by_query = collect_ranked_ids(hits)
    recalls = []
    for query_id in query_ids:
        true_neighbours = [
            n for n in np.argsort(-(vectors @ vectors[query_id])) if n != query_id
        ][:k]
        recalls.append(len(set(true_neighbours) & set(ids_by_query[query_id])) / k)
    return np.mean(recalls)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize(("spread", "widest_reach"), [(0.05, 150), (50.0, 3000)])
def test_window_adapts_to_meet_target_recall(spark, spread, widest_reach):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))
    vectors = centroids[rng.integers(60, size=3000)] + spread * rng.normal(
        size=(3000, 24)
    )
    vectors = vectors.astype(np.float32).astype(float)
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = CurveSettings(sample_queries=100, block_rows=200)
    result = find_nearest_neighbours(df, df.filter("vec_id % 5 = 0"), 10, settings)
    hits = result.hits.collect()

    assert len(hits) == 600 * 10
    assert compute_recall(hits, vectors, range(0, 3000, 5), 10) >= 0.93
    assert result.reach <= widest_reach
    exact_scores = [vectors[hit.query_id] @ vectors[hit.vec_id] for hit in hits]
    assert np.allclose([hit.score for hit in hits], exact_scores, rtol=1e-12)


def test_unclustered_vectors_need_fewer_dot_products_than_full_scan(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(12_000, 32))
        .astype(np.float32)
        .astype(float)
    )
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10)

    assert (
        compute_recall(result.hits.collect(), vectors, range(0, 12_000, 20), 10) >= 0.93
    )
    assert result.products < 0.8 * len(vectors)


def test_windows_are_merged_split_by_block_and_clipped_to_curve_bounds():
    centroids = np.eye(5)[None]
    windows = Windows(
        9 * TILE_ROWS - 1, 2 * TILE_ROWS, centroids, reach=TILE_ROWS, stretches=1
    )
    positions = np.array([[0], [3 * TILE_ROWS]])
    tiles_by_query = defaultdict(list)
    for query, _, block, tile_mask in zip(
        *windows.visits(centroids[0, [4, 2]], positions, 4)
    ):
        tiles_by_query[query] += (4 * block + np.flatnonzero(tile_mask)).tolist()
    assert tiles_by_query == {0: [0, 1, 8], 1: [2, 3, 4, 5]}


def test_query_searches_only_selected_tiles():
    vectors = np.arange(2.0 * TILE_ROWS + 2)[:, None]
    tile_mask = np.array([[True, True, False], [False, False, True]])
    query_indices, row_indices, scores = find_top_k_in_tiles(
        np.ones((2, 1)), vectors, 3, tile_mask
    )
    assert query_indices.tolist() == [0, 0, 0, 1, 1]
    assert (
        row_indices.tolist()
        == scores.tolist()
        == list(range(2 * TILE_ROWS - 3, 2 * TILE_ROWS + 2))
    )


def test_one_wide_window_does_not_make_all_queries_rank_the_whole_block(monkeypatch):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(10, 8))
    vectors = rng.normal(size=(64 * TILE_ROWS, 8))
    tile_mask = rng.random((10, 64)) < 0.2
    tile_mask[0] = True
    monkeypatch.setattr(np, "partition", Mock(wraps=np.partition))
    find_top_k_in_tiles(queries, vectors, 3, tile_mask)
    ranked_count = sum(call.args[0].size for call in np.partition.call_args_list)
    assert 0 < ranked_count <= tile_mask.size + len(queries) * 3 * TILE_ROWS


@pytest.mark.parametrize("k", [1, 5, 400])
@pytest.mark.parametrize("distinct", [1, 12, 5000])
def test_tiled_top_k_matches_brute_force_with_duplicates(k, distinct):
    rng = np.random.default_rng(4)
    ids = rng.permutation(9 * TILE_ROWS + 3)
    vectors = rng.normal(size=(distinct, 40))[rng.integers(distinct, size=len(ids))]
    queries = rng.normal(size=(6, 40))
    tile_mask = rng.random((6, 10)) < 0.7
    tile_mask[0], tile_mask[1] = np.arange(10) == 9, False
    query_indices, row_indices, scores = find_top_k_in_tiles(
        queries, vectors, k, tile_mask
    )
    hit_lists = build_hit_lists(query_indices, ids[row_indices], scores, k).to_pydict()

    assert hit_lists["query_id"] == [0, 2, 3, 4, 5]
    for query_id, hits in zip(hit_lists["query_id"], hit_lists["hits"]):
        candidates = [n for n in range(len(ids)) if tile_mask[query_id, n // TILE_ROWS]]
        expected = sorted(
            (-[*accumulate(queries[query_id] * vectors[n])][-1], ids[n])
            for n in candidates
        )
        assert [(hit["negated_score"], hit["id"]) for hit in hits] == expected[:k]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, either_join):
    valid_rows = [
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [1, 0]),
        (4, [5, 1]),
        (4, [5, 1]),
        (5, [-1, 0]),
    ]
    nan, inf = float("nan"), float("inf")
    invalid_rows = enumerate(
        [None, [], [0, 0], [9, None], [9, nan], [inf, 1], [9, 9, 9]], 10
    )
    df = with_conflicting_columns(
        table(spark, [*valid_rows, *invalid_rows, (None, [9, 9])], VECTOR_SCHEMA)
    )
    assert collect_ranked_ids(find_nearest_neighbours(df, df, 20).hits.collect()) == {
        1: [4, 2, 3, 5],
        2: [4, 1, 3, 5],
        3: [4, 1, 2, 5],
        4: [1, 2, 3, 5],
        5: [1, 2, 3, 4],
    }


def test_identical_vectors_return_lowest_ids(spark):
    df = table(spark, [(n, [1, 2, 3]) for n in range(1000)], VECTOR_SCHEMA)
    hits = find_nearest_neighbours(
        df, df, 3, CurveSettings(block_rows=64)
    ).hits.collect()
    assert collect_ranked_ids(hits) == {
        n: [m for m in range(4) if m != n][:3] for n in range(1000)
    }


def test_empty_corpus_or_query_set_returns_no_hits(spark):
    single_row_df = table(spark, [(1, [1, 2])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(single_row_df, empty_df, 3).hits.collect() == []
    assert find_nearest_neighbours(empty_df, single_row_df, 3).hits.collect() == []
