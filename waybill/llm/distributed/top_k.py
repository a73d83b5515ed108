"""Merge per-task search results into the global top-k hits for each query."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from waybill.llm.kernels.arrays import to_list_array

HIT_LISTS = "query_id long, hits array<struct<negated_score: double, id: long>>"
LISTS_PER_MERGE = 1000


def build_hit_lists(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Group scored pairs into one ``HIT_LISTS`` row per query, keeping the top ``k`` hits."""
    order = np.lexsort((ids, -scores, query_ids))
    sorted_queries = query_ids[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
    queries, starts = np.unique(query_ids[order], return_index=True)
    hits = pa.StructArray.from_arrays(
        [0.0 - scores[order], ids[order]], ["negated_score", "id"]
    )
    return pa.record_batch(
        {
            "query_id": queries,
            "hits": to_list_array(hits, np.append(starts, len(order))),
        }
    )


def merge_hits(
    hit_lists: DataFrame, k: int, lists_per_query: int, repeats: int = 1
) -> DataFrame:
    """Merge hit lists into one top-``k`` ``HIT_LISTS`` row per query, breaking ties by lowest ID.

    When there are many lists per query, tree aggregation keeps the group size bounded.
    A hit that appears in up to ``repeats`` lists is deduplicated.
    """
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k * repeats)
    if repeats > 1:
        # array_distinct compares structs pairwise, so deduplicate only the truncated list.
        top_hits = F.slice(array_distinct(top_hits), 1, k)
    num_groups = lists_per_query
    while (num_groups := ceil(num_groups / LISTS_PER_MERGE)) > 1:
        group_id = pmod(xxhash64("hits"), lit(num_groups))
        hit_lists = hit_lists.groupBy("query_id", group_id).agg(top_hits.alias("hits"))
    return hit_lists.groupBy("query_id").agg(top_hits.alias("hits"))


def explode_ranked_hits(hit_lists: DataFrame, id_col: str) -> DataFrame:
    """Return one row per hit: ``query_id``, 1-based ``rank``, ID (as ``id_col``) and ``score``."""
    return hit_lists.select(
        "query_id", posexplode("hits").alias("place", "hit")
    ).selectExpr(
        "query_id",
        "place + 1 AS rank",
        f"hit.id AS {id_col}",
        "0 - hit.negated_score AS score",
    )
