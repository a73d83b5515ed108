"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-tree search.

A single tree over all fingerprints would prune poorly, so they are sharded first. When the bits are
split into blocks, two fingerprints within the Hamming radius differ in at most that many blocks
(Manku, Jain and Das Sarma, 2007). Fingerprints that agree on a combination of blocks share a bucket
(``cell``). Oversized cells are salted into sub-buckets (``lane``), and one tree is built per lane.
Trees are joined to their cell's fingerprints with a broadcast join if their measured size allows,
and a shuffle join otherwise. Sharding does not reduce recall.

To avoid an all-pairs search across lanes, each lane first searches its own tree, which connects
most of a dense near-duplicate cluster. Only fingerprints left outside the cell's largest connected
component then probe the other lanes' trees, since links within that component are redundant.

Fingerprints are deduplicated before searching. Each task emits only a spanning forest of its
matches, and neither fingerprints nor links are collected to the driver.
"""

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from waybill.llm.distributed.joins import (
    KeySalter,
    broadcast_if_small,
    fits_broadcast,
    salted_left_join,
)
from waybill.llm.distributed.texts import document_id, apply_text_udf, temp_column_name
from waybill.llm.kernels.arrays import (
    iter_bounded_slices,
    flatten,
    to_list_array,
    offsets_to_segment_ids,
)
from waybill.llm.kernels.bk_forest import BITS, BkForest
from waybill.operators.components import connected_components, label_components
from waybill.runtime.scratch import materialize
from waybill.runtime.session import get_shuffle_partitions

HASH_SEED = 42
MAX_TREE_NODES = 1024
# More blocks give smaller cells, but each block combination replicates all fingerprints.
WANTED_CELL_SIZE = 128
MAX_BLOCK_CHOICES = 128
# These two limits bound task memory regardless of text length or fingerprint similarity.
SHINGLES_PER_COUNT = 1 << 16
VISITS_PER_SEARCH = 1 << 21


def simhash(shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full ``text`` as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text with fewer than ``shingle_size`` words forms a single
    shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        buffer = b"".join(_fingerprint(text, shingle_size) for text in encoded)
        return pa.array(np.frombuffer(buffer, "<i8"))

    return apply_text_udf(compute_fingerprints, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component forms a
    group, so null and empty texts share one group. Duplicate rows are preserved. ``component_id`` is
    null only if all ids in the group are. Empty input produces empty output. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(document_id(), simhash(shingle_size).alias("fingerprint"))
    )
    grouped = _with_group_minimum(fingerprints, "doc_id", radius)
    return grouped.selectExpr("doc_id", "fingerprint", "lowest AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` group, preserving all columns.

    Keeps the row with the lowest ``doc_id``, nulls last. Ties on both id and text are broken
    arbitrarily. Texts are shuffled only if there are too many rows to drop to broadcast their keys.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        coalesce(document_id(), lit(0)).alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        docs.select(row_key.alias("row"), simhash(shingle_size).alias("fingerprint"))
    )
    grouped = _with_group_minimum(fingerprints, "row", radius)
    key_counts = grouped.groupBy("row", expr("row = lowest AS stays")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("row.*", "stays")
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        aliases = {
            field: temp_column_name() for field in ("unnamed", "doc_id", "text_hash")
        }
        join_keys = broadcast_if_small(
            keys_df.select(*aliases).withColumnsRenamed(aliases)
        )
        join_condition = [
            row_key[field] == join_keys[alias] for field, alias in aliases.items()
        ]
        return docs.join(join_keys, join_condition, how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if retained_keys.isEmpty():
        return unique_docs
    key_col = temp_column_name()
    deduplicated = (
        filter_by_keys(retained_keys, "left_semi")
        .withColumn(key_col, row_key)
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return ``left, right`` edges that span each connected component of ``fingerprint`` values.

    ``fingerprints`` must be materialized and contain no duplicate fingerprints.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1} bits")
    masks = np.array(block_masks(fingerprints.count(), radius), np.uint64).view(
        np.int64
    )
    masked = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    cells = masked.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS cell"
    )
    # Salt each cell differently so that links within one cell's lanes connect another cell's lanes.
    with_salt_hash = cells.withColumn("draw", xxhash64("cell", "fingerprint"))
    salted = KeySalter(cells, ["cell"], tree_nodes).deal(with_salt_hash, "draw")
    lane_nodes = salted.groupBy("cell", "lane", "lanes").agg(
        sort_array(collect_set("fingerprint")).alias("nodes")
    )
    trees = materialize(
        lane_nodes.filter("size(nodes) > 1 OR lanes > 1").mapInArrow(
            _build_bk_trees,
            "cell long, lane long, lanes long, nodes array<long>, edges array<long>",
        )
    )
    intra_lane_probes = trees.selectExpr("cell", "lane", "nodes AS probes")
    intra_lane_links = _search_trees(intra_lane_probes, trees, radius)
    salted_trees = trees.filter("lanes > 1")
    if salted_trees.isEmpty():
        return intra_lane_links
    other_lanes = "explode(array_remove(sequence(0, lanes - 1), lane)) AS lane"
    cross_lane_probes = _find_unlinked_probes(
        salted_trees, intra_lane_links
    ).selectExpr("cell", other_lanes, "probes")
    return intra_lane_links.union(
        _search_trees(cross_lane_probes, salted_trees, radius)
    )


def block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one."""
    for num_blocks in count(radius + 1):
        cell_size = num_fingerprints / 2 ** (BITS * (num_blocks - radius) / num_blocks)
        at_limit = (
            num_blocks == BITS or comb(num_blocks + 1, radius) > MAX_BLOCK_CHOICES
        )
        if cell_size <= WANTED_CELL_SIZE or at_limit:
            break
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(masks, num_blocks - radius)]


def _search_trees(probes: DataFrame, trees: DataFrame, radius: int) -> DataFrame:
    """Search the tree of each cell and lane for its ``probes`` and materialize the resulting links."""

    def search_batches(batches):
        for batch in batches:
            yield from _spanning_links(batch, radius)

    num_nodes = trees.agg(F.sum(size("nodes"))).first()[0] or 0
    if fits_broadcast(trees.sparkSession, 2 * num_nodes):
        trees = broadcast(trees)
    joined = probes.join(trees, ["cell", "lane"])
    return materialize(joined.mapInArrow(search_batches, "left long, right long"))


def _find_unlinked_probes(trees: DataFrame, links: DataFrame) -> DataFrame:
    """Return, as ``probes``, each tree's nodes outside their cell's largest component of ``links``.

    An additional link can merge components only if one of its endpoints is among these nodes.
    """
    nodes = trees.selectExpr(
        "cell", "struct(lane, lanes) AS home", "explode(nodes) AS node"
    )
    with_components = nodes.join(connected_components(links), "node", "left")
    grouped = materialize(
        with_components.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = grouped.groupBy("cell", "component").count()
    largest = component_sizes.groupBy("cell").agg(
        max_by("component", "count").alias("largest")
    )
    unlinked = salted_left_join(grouped, materialize(largest), ["cell"], "node").filter(
        "component != largest"
    )
    # Pin the partition count, or Spark would coalesce these small partitions and lose search parallelism.
    repartitioned = unlinked.repartition(
        get_shuffle_partitions(trees.sparkSession), "cell", "home"
    )
    probe_lists = repartitioned.groupBy("cell", "home").agg(
        collect_list("node").alias("probes")
    )
    return probe_lists.select("cell", "home.*", "probes")


def _with_group_minimum(fingerprints: DataFrame, column: str, radius: int) -> DataFrame:
    """Add ``lowest``, the minimum of ``column`` within each row's near-duplicate group."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("first"))
    )
    components = connected_components(link_fingerprints(distinct, radius))
    with_components = distinct.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    groups = materialize(
        with_components.withColumn("group", coalesce("group", "fingerprint"))
    )
    minima = materialize(groups.groupBy("group").agg(F.min("first").alias("lowest")))
    min_by_fingerprint = salted_left_join(
        groups, minima, ["group"], "fingerprint"
    ).select("fingerprint", "lowest")
    return salted_left_join(
        fingerprints, materialize(min_by_fingerprint), ["fingerprint"], column
    )


def _fingerprint(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = BkForest.grow(*flatten(batch["nodes"]))
        tree_batch = batch.select(["cell", "lane", "lanes"])
        for name, values in {"nodes": forest.nodes, "edges": forest.edges}.items():
            tree_batch = tree_batch.append_column(
                name, to_list_array(values.view(np.int64), forest.offsets)
            )
        yield tree_batch


def _spanning_links(batch: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its probes and link each match to its component's root."""
    nodes, offsets = flatten(batch["nodes"])
    forest = BkForest(nodes, flatten(batch["edges"])[0], offsets)
    probes, probe_offsets = flatten(batch["probes"])
    tree_ids = offsets_to_segment_ids(probe_offsets)
    fingerprints, inverse = np.unique(
        np.concatenate([probes, nodes]), return_inverse=True
    )
    probe_ids, node_ids = np.split(inverse, [len(probes)])

    root = np.arange(len(fingerprints))
    for probe_slice in iter_bounded_slices(
        np.diff(offsets)[tree_ids], VISITS_PER_SEARCH
    ):
        probe, node = map(
            np.concatenate,
            zip(*forest.search(probes[probe_slice], tree_ids[probe_slice], radius)),
        )
        left = root[probe_ids[probe_slice][probe]]
        right = root[node_ids[node]]
        if (needs_merge := left != right).any():
            root = label_components(
                len(fingerprints), left[needs_merge], right[needs_merge]
            )[root]
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    yield pa.record_batch(
        {"left": fingerprints[non_roots], "right": fingerprints[root[non_roots]]}
    )
