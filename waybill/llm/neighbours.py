"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

For each curve, normalized vectors are projected to a few dimensions and the grid is shifted so that
cell boundaries differ between curves (Liao, Lopez and Leutenegger, 2001). Vectors and queries are
range-sorted by key. On each curve, a query is scored against the window around its position and
other spatially nearby windows. The top hits from each are merged and ranked by exact score.

The required window size depends on the data: small for clustered vectors, and a large part of the
curve for unstructured ones. A sample of the queries is therefore searched by brute force first, and
the cheapest windows that meet the target recall on that sample are used.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    mode,
    size,
    sort_array,
    transform,
    when,
)

from waybill.llm.distributed.histogram_sort import composite_key, histogram_sort
from waybill.llm.distributed.joins import KeySalter, salted_left_join
from waybill.llm.distributed.sampling import uniform_sample
from waybill.llm.distributed.top_k import (
    HIT_LISTS,
    build_hit_lists,
    merge_hits,
    explode_ranked_hits,
)
from waybill.llm.kernels.arrays import (
    flatten,
    from_raw_bytes,
    to_list_array,
    to_raw_bytes,
)
from waybill.llm.kernels.vectors import (
    TILE_ROWS,
    ShiftedCurves,
    as_matrix,
    find_top_k_in_tiles,
    find_top_k_pairs,
)
from waybill.llm.kernels.windows import Windows
from waybill.runtime.scratch import materialize

# These two limits bound task memory, regardless of the number of queries or the window size.
QUERIES_PER_MATMUL = 256
TILES_PER_ROUTING_BATCH = 1 << 20


@dataclass(frozen=True)
class CurveSettings:
    """Search settings. Projections are fitted on ``sample_vectors``, windows on ``sample_queries``.

    Each task scores about ``block_rows`` vectors against at most roughly as many queries. Each
    curve has at most ``max_stretches`` segment centroids, which bounds the data sent to every task.
    """

    curves: int = 4
    dimensions: int = 8
    recall: float = 0.97
    min_reach: int = 32
    sample_vectors: int = 4096
    sample_queries: int = 256
    max_stretches: int = 2048
    block_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class Neighbours:
    """Search results. ``hits`` has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    ``reach`` is the number of vectors searched on each side of a query's position. ``products`` is
    the estimated number of inner products per query across all its windows, and ``recall`` is
    measured on the query sample.
    """

    hits: DataFrame
    reach: int
    products: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CurveSettings = CurveSettings(),
) -> Neighbours:
    """Find each query's approximate ``k`` nearest neighbours in ``vectors``, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are double-precision inner
    products, and ties are broken by the lower id.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common length. Rows are deduplicated by id, keeping
    the greatest vector. If either input is then empty there are no hits. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    points = materialize(_clean_vectors(vectors))
    embedding_dim = points.agg(mode(size("vector"), True)).first()[0]
    points = points.filter(size("vector") == lit(embedding_dim))
    valid_queries = materialize(
        _clean_vectors(queries).filter(size("vector") == lit(embedding_dim))
    )
    if valid_queries.isEmpty():
        empty_hits = vectors.sparkSession.createDataFrame([], HIT_LISTS)
        return Neighbours(explode_ranked_hits(empty_hits, "vec_id"), 0, 0, 1.0)

    # Deduplicate identical queries, and fetch one extra hit in case one is a self-match.
    valid_queries = valid_queries.selectExpr(
        "id AS own_id", "xxhash64(vector) AS id", "vector"
    )
    num_points = points.count()
    positioned = _with_curve_positions(
        points, valid_queries.drop("own_id").distinct(), num_points, settings
    )
    index = positioned.filter("NOT is_query")
    unique_queries = positioned.filter("is_query")
    segment_rows = TILE_ROWS * ceil(num_points / (TILE_ROWS * settings.max_stretches))
    centroids = _compute_segment_means(
        index, num_points, segment_rows, settings.curves, embedding_dim
    )
    min_windows = Windows(
        num_points, segment_rows, centroids, max(settings.min_reach, k + 1)
    )
    windows, recall = _calibrate_windows(
        index, unique_queries, min_windows, k + 1, settings
    )
    hit_lists = materialize(
        _search_windows(index, unique_queries, windows, k + 1, settings)
    )

    query_hits = salted_left_join(
        valid_queries.drop("vector"), hit_lists.toDF("id", "hits"), ["id"], "own_id"
    )
    non_self_hits = query_hits.selectExpr(
        "own_id AS query_id",
        f"slice(filter(hits, hit -> hit.id != own_id), 1, {k}) AS hits",
    )
    return Neighbours(
        explode_ranked_hits(non_self_hits, "vec_id"),
        windows.reach,
        windows.products,
        recall,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    valid_df = typed_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _with_curve_positions(
    points: DataFrame, queries: DataFrame, num_points: int, settings: CurveSettings
) -> DataFrame:
    """Union points and queries, adding ``places``: the number of preceding points on each curve."""
    sample = uniform_sample(points.select("vector"), settings.sample_vectors)
    curves = ShiftedCurves.fit(
        as_matrix(sample["vector"]), settings.curves, settings.dimensions, settings.seed
    )

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(as_matrix(vectors))
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * settings.curves)

    combined = points.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    keyed = combined.withColumn(
        "keys", arrow_udf(compute_curve_keys, "array<long>")("vector")
    )
    keys = materialize(keyed.select("id", "is_query", explode("keys").alias("key")))
    # Within a grid cell, sort queries first and then points by id, since the lowest ids win ties.
    tiebreaker = when(col("is_query"), lit(-(1 << 63))).otherwise(col("id"))
    weight = expr("int(NOT is_query)")
    sorted_keys = histogram_sort(keys, composite_key(col("key"), tiebreaker), weight)
    # Curves are consecutive in the global sort order, so subtract the points on earlier curves.
    global_positions = sort_array(collect_list("place.weight_before"))
    curve_positions = transform(
        global_positions,
        lambda position, curve: position - curve.cast("long") * num_points,
    )
    positions = sorted_keys.groupBy("id", "is_query").agg(
        curve_positions.alias("places")
    )
    return materialize(combined.join(positions, ["id", "is_query"]))


def _curve_position_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows["places"]).astype(np.int64)


def _compute_segment_means(
    index: DataFrame,
    num_points: int,
    segment_rows: int,
    num_curves: int,
    embedding_dim: int,
) -> np.ndarray:
    """Compute the centroid of every curve segment, pre-aggregating within each partition."""
    segment_sizes = np.diff([*range(0, num_points, segment_rows), num_points])

    def sum_partition(batches):
        sums = np.zeros((num_curves * len(segment_sizes), embedding_dim))
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            for segment_ids in as_matrix(batch["stretches"]).astype(np.intp).T:
                np.add.at(sums, segment_ids, vectors)
        nonzero_ids = np.flatnonzero(sums.any(1))
        offsets = np.arange(len(nonzero_ids) + 1)
        yield pa.record_batch(
            {
                "stretches": to_list_array(nonzero_ids, offsets),
                "vector": to_list_array(
                    sums[nonzero_ids].ravel(), offsets * embedding_dim
                ),
            }
        )

    segment_ids_expr = f"transform(places, (place, n) -> n * {len(segment_sizes)} + place DIV {segment_rows})"
    schema = "stretches array<long>, vector array<double>"
    partial_sums = index.selectExpr(
        f"{segment_ids_expr} AS stretches", "vector"
    ).mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.repartition("stretches")
        .mapInArrow(sum_partition, schema)
        .toArrow()
    )
    segment_ids, values = (
        flatten(column.combine_chunks())[0] for column in totals.columns
    )
    sums = np.zeros((num_curves * len(segment_sizes), embedding_dim))
    sums[segment_ids] = values.reshape(-1, embedding_dim)
    return sums.reshape(num_curves, -1, embedding_dim) / segment_sizes[:, None]


def _calibrate_windows(
    index: DataFrame,
    queries: DataFrame,
    min_windows: Windows,
    k: int,
    settings: CurveSettings,
) -> tuple[Windows, float]:
    """Return windows that meet the target recall on a query sample, and the recall they achieve."""
    sample = uniform_sample(queries.select("vector", "places"), settings.sample_queries)
    query_vectors = as_matrix(sample["vector"])

    def brute_force_search(batches):
        for batch in batches:
            query_idx, row_idx, scores = find_top_k_pairs(
                query_vectors, as_matrix(batch["vector"]), k
            )
            yield build_hit_lists(query_idx, batch["id"].to_numpy()[row_idx], scores, k)

    hit_lists = index.select("id", "vector").mapInArrow(brute_force_search, HIT_LISTS)
    ground_truth = explode_ranked_hits(
        merge_hits(hit_lists, k, min_windows.size // settings.block_rows), "id"
    )
    neighbours = (
        index.join(broadcast(ground_truth), "id").select("query_id", "places").toArrow()
    )
    return min_windows.widened_to_find(
        query_vectors,
        _curve_position_matrix(sample),
        neighbours["query_id"].to_numpy(),
        _curve_position_matrix(neighbours),
        settings.recall,
    )


def _search_windows(
    index: DataFrame,
    queries: DataFrame,
    windows: Windows,
    k: int,
    settings: CurveSettings,
) -> DataFrame:
    """Score each query against the curve blocks that its windows overlap, and merge the hits."""
    tiles_per_block = ceil(settings.block_rows / TILE_ROWS)
    block_rows = tiles_per_block * TILE_ROWS
    routed_queries = _route_queries_to_blocks(queries, windows, tiles_per_block)
    block_points = index.selectExpr(
        "id AS point_id", "vector AS point", "posexplode(places) AS (curve, place)"
    ).withColumn("block", expr(f"place DIV {block_rows}"))

    def score_block(points: pa.Table, block_queries: pa.Table) -> pa.Table:
        hit_lists = [
            build_hit_lists(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k
            )
        ]
        points = points.sort_by("place")
        ids = points["point_id"].to_numpy()
        vectors = as_matrix(points["point"])
        for batch in filter(len, block_queries.to_batches(QUERIES_PER_MATMUL)):
            tile_mask = np.unpackbits(to_raw_bytes(batch["tiles"])[0]).reshape(
                len(batch), -1
            )
            query_idx, row_idx, scores = find_top_k_in_tiles(
                as_matrix(batch["query"]), vectors, k, tile_mask
            )
            hit_lists.append(
                build_hit_lists(
                    batch["query_id"].to_numpy()[query_idx], ids[row_idx], scores, k
                )
            )
        return pa.Table.from_batches(hit_lists)

    salter = KeySalter(routed_queries, ["curve", "block"], block_rows)
    grouped_points = salter.copy_to_all(block_points).groupBy("curve", "block", "lane")
    grouped_queries = salter.deal(routed_queries, "query_id").groupBy(
        "curve", "block", "lane"
    )
    hit_lists = grouped_points.cogroup(grouped_queries).applyInArrow(
        score_block, HIT_LISTS
    )
    boundary_blocks = 2 * settings.curves * (1 + windows.stretches)
    total_blocks = settings.curves * ceil(windows.size / block_rows)
    lists_per_query = min(
        windows.products // block_rows + boundary_blocks, total_blocks
    )
    return merge_hits(hit_lists, k, lists_per_query, repeats=settings.curves)


def _route_queries_to_blocks(
    queries: DataFrame, windows: Windows, tiles_per_block: int
) -> DataFrame:
    """Return one row per query and block that its windows overlap, with a ``tiles`` bitmask."""
    chunk_size = min(
        ceil(TILES_PER_ROUTING_BATCH * TILE_ROWS / windows.products), QUERIES_PER_MATMUL
    )

    def route(batches):
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                query_vectors = as_matrix(chunk["vector"])
                query_idx, curve_idx, block_idx, tile_mask = windows.visits(
                    query_vectors, _curve_position_matrix(chunk), tiles_per_block
                )
                bits = np.packbits(tile_mask, axis=1)
                offsets = np.arange(len(bits) + 1) * bits.shape[1]
                yield pa.record_batch(
                    {
                        "query_id": chunk["id"].take(query_idx),
                        "query": chunk["vector"].take(query_idx),
                        "curve": curve_idx.astype(np.int32),
                        "block": block_idx,
                        "tiles": from_raw_bytes(bits.ravel(), offsets, pa.binary()),
                    }
                )

    vector_type = dict(queries.dtypes)["vector"]
    schema = f"query_id long, query {vector_type}, curve int, block long, tiles binary"
    return queries.select("id", "vector", "places").mapInArrow(route, schema)
