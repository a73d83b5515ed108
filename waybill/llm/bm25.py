"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning.

Each task indexes its own partition, so no text is shuffled. Shards store raw counts and are scored
with corpus-wide document frequencies and mean document length, which makes scores comparable
across shards and the merged top k exact. Queries run against the shards in blocks of bounded size.

A term is the 64-bit hash of a lowercased sequence of letters, marks and digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from waybill.llm.distributed.texts import document_id, sanitized_text
from waybill.llm.distributed.top_k import (
    HIT_LISTS,
    build_hit_lists,
    merge_hits,
    explode_ranked_hits,
)
from waybill.llm.kernels.arrays import (
    find_sorted,
    flatten,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_text_batches,
)
from waybill.llm.kernels.wand import BlockMaxIndex
from waybill.llm.kernels.words import hash_words, split_lowercase_words
from waybill.runtime.files import list_directory
from waybill.runtime.scratch import materialize, create_scratch_dir

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, frequencies array<int>, "
    "docs binary, counts binary"
)
TERM_COUNTS_SCHEMA = "id long, terms array<long>, counts array<int>"
# Shard-local document IDs are 16-bit, and a shard may exceed this limit by one slice.
MAX_SHARD_DOCS = 30_000
# Each term's score contribution is quantized to a multiple of this so that sums are exact.
SCORE_UNIT = 2.0**-32
# Each shard is one large row. By default, Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class InvertedIndex:
    """A sharded inverted index with corpus statistics.

    ``shards`` follows ``SHARD_SCHEMA``, and ``vocabulary`` maps each ``term`` to its document
    ``frequency``.
    """

    shards: DataFrame
    vocabulary: DataFrame
    shard_count: int
    doc_count: int
    mean_length: float


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries in compressed sparse row (CSR) layout.

    The ``codes`` and ``counts`` of query ``q`` start at ``offsets[q]``. Codes are indices into the
    sorted ``terms``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    terms: np.ndarray
    idf: np.ndarray


def build_index(docs: DataFrame, shard_postings: int = 3_000_000) -> InvertedIndex:
    """Build an inverted index on ``text``, with about ``shard_postings`` postings per shard.

    Null text is treated as empty: it counts as a document but never matches. Rows with a null
    ``doc_id`` are dropped, and duplicate rows are indexed separately. Long texts are not truncated,
    and empty input produces an empty index. Other columns are ignored.
    """

    def index_partition(batches):
        buffer, num_postings = [], 0
        for term_counts in _count_terms(batches):
            buffer.append(term_counts)
            num_postings += len(term_counts["terms"].values)
            if (
                num_postings >= shard_postings
                or sum(map(len, buffer)) >= MAX_SHARD_DOCS
            ):
                yield _build_shard(pa.concat_batches(buffer))
                buffer, num_postings = [], 0
        if buffer:
            yield _build_shard(pa.concat_batches(buffer))

    shards = materialize(
        _select_texts(docs).mapInArrow(index_partition, SHARD_SCHEMA),
        _LARGE_ROW_PARQUET_OPTIONS,
    )
    shard_terms = shards.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "docs"
    )
    vocabulary = materialize(
        shard_terms.groupBy("term").agg(F.sum("docs").alias("frequency"))
    )
    shard_count, doc_count, word_count = shards.selectExpr(
        "count(*)", "sum(size(lengths))", "sum(aggregate(lengths, 0L, (a, b) -> a + b))"
    ).first()
    mean_length = word_count / doc_count if word_count else 1.0
    return InvertedIndex(shards, vocabulary, shard_count, doc_count or 0, mean_length)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top ``k`` hits for each query as ``query_id, rank, doc_id, score``.

    Each occurrence of a query term is weighted by ``ln(1 + (N - df + 0.5) / (df + 0.5))``. A hit
    must share a term with the query, and ties are broken by lowest ID. Each query block scans the
    index once and holds about ``block_terms`` terms, which bounds the broadcast size.

    ``queries`` must have ``doc_id`` and ``text``; other columns are ignored. Queries are
    deduplicated by ID. A query with a null ID or no indexed terms returns no rows.
    """
    if k < 1:
        raise ValueError("At least one hit must be asked for")
    term_counts = _select_texts(queries).mapInArrow(_count_terms, TERM_COUNTS_SCHEMA)
    deduped_df = term_counts.groupBy("id").agg(
        F.max(struct("terms", "counts")).alias("query")
    )
    query_terms = materialize(deduped_df.select("id", "query.*"))
    total_size = query_terms.agg(F.sum(size("terms") + k)).first()[0] or 1
    blocks_df = query_terms.withColumn(
        "block", pmod(xxhash64("id"), lit(ceil(total_size / block_terms)))
    )
    terms_df = blocks_df.select("block", explode("terms").alias("term")).distinct()
    queries_dir = _write_partitioned_by_block(blocks_df, "id")
    terms_dir = _write_partitioned_by_block(
        terms_df.join(index.vocabulary, "term"), "term"
    )

    spark = queries.sparkSession
    hits_dir = create_scratch_dir(spark)
    for partition in (
        name for name in list_directory(spark, terms_dir) if name.startswith("block=")
    ):
        block_queries = spark.read.schema(TERM_COUNTS_SCHEMA).parquet(
            f"{queries_dir}/{partition}"
        )
        block_vocabulary = spark.read.schema(index.vocabulary.schema).parquet(
            f"{terms_dir}/{partition}"
        )
        block = _build_query_block(
            block_queries.toArrow(), block_vocabulary.toArrow(), index.doc_count
        )
        _search_block(index, block, f"{hits_dir}/{partition}", k, k1, b)
    return explode_ranked_hits(spark.read.schema(HIT_LISTS).parquet(hits_dir), "doc_id")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), sanitized_text()).filter("doc_id IS NOT NULL")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_lowercase_words(batch["text"])
        pairs, counts = np.unique(
            offsets_to_segment_ids(words.offsets) << 32 | words.codes,
            return_counts=True,
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(batch) + 1))
        terms = hash_words(words.vocabulary).view(np.int64)[pairs & 0xFFFFFFFF]
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "terms": to_list_array(terms, offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )


def _build_shard(term_counts: pa.RecordBatch) -> pa.RecordBatch:
    """Build one ``SHARD_SCHEMA`` row, ordering documents by length for tight block-max bounds."""
    terms, offsets = flatten(term_counts["terms"])
    counts, _ = flatten(term_counts["counts"])
    lengths = np.diff(lengths_to_offsets(counts)[offsets])
    length_order = np.argsort(lengths, kind="stable")
    local_doc_ids = np.repeat(np.argsort(length_order).astype("<u2"), np.diff(offsets))
    term_order = np.argsort(terms)
    unique_terms, frequencies = np.unique(terms, return_counts=True)
    list_columns = {
        "doc_ids": term_counts["id"].to_numpy()[length_order],
        "lengths": lengths[length_order],
        "terms": unique_terms,
        "frequencies": frequencies.astype(np.int32),
    }
    postings = {
        "docs": local_doc_ids[term_order],
        "counts": counts[term_order].astype("<u4"),
    }
    return pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }
        | {
            name: pa.array([values.tobytes()], pa.binary())
            for name, values in postings.items()
        }
    )


def _write_partitioned_by_block(df: DataFrame, range_col: str) -> str:
    """Write to a scratch directory partitioned by ``block``, so each pass reads one partition."""
    output_dir = f"{create_scratch_dir(df.sparkSession)}/blocks"
    df.repartitionByRange("block", range_col).write.partitionBy("block").parquet(
        output_dir
    )
    return output_dir


def _search_block(
    index: InvertedIndex,
    query_block: QueryBlock,
    output_dir: str,
    k: int,
    k1: float,
    b: float,
) -> None:
    """Search all shards for one query block and write the merged ``HIT_LISTS`` rows."""
    # Broadcast a plain dict because broadcasts do not ship class definitions to executors.
    block_broadcast = index.shards.sparkSession.sparkContext.broadcast(
        vars(query_block)
    )
    mean_length = index.mean_length

    def search_shards(batches):
        block = QueryBlock(**block_broadcast.value)
        thresholds = np.zeros(len(block.ids))
        for batch in batches:
            for row in range(len(batch)):
                yield _search_shard(
                    batch.slice(row, 1), block, thresholds, k, k1, b, mean_length
                )

    hit_lists = index.shards.mapInArrow(search_shards, HIT_LISTS)
    merge_hits(hit_lists, k, index.shard_count).write.parquet(output_dir)
    block_broadcast.destroy()


def _build_query_block(
    queries: pa.Table, vocabulary: pa.Table, doc_count: int
) -> QueryBlock:
    all_terms, offsets = flatten(queries["terms"].combine_chunks())
    terms, codes = np.unique(all_terms, return_inverse=True)
    doc_freq = np.zeros(len(terms))
    doc_freq[np.searchsorted(terms, vocabulary["term"].to_numpy())] = vocabulary[
        "frequency"
    ].to_numpy()
    idf = np.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    counts, _ = flatten(queries["counts"].combine_chunks())
    return QueryBlock(
        queries["id"].to_numpy(), offsets, codes.astype(np.int32), counts, terms, idf
    )


def _search_shard(
    shard, block: QueryBlock, thresholds, k, k1, b, mean_length
) -> pa.RecordBatch:
    doc_ids, lengths, terms, frequencies = (
        flatten(column)[0] for column in shard.columns[:4]
    )
    local_doc_ids = np.frombuffer(shard["docs"][0].as_buffer(), "<u2")
    counts = np.frombuffer(shard["counts"][0].as_buffer(), "<u4")
    idf = np.append(block.idf, 0)[find_sorted(block.terms, terms)]
    saturation = k1 * (1 - b + b * lengths / mean_length)
    impacts = (
        np.repeat(idf, frequencies)
        * (k1 + 1)
        * counts
        / (counts + saturation[local_doc_ids])
    )
    quantized_impacts = np.ceil(impacts / SCORE_UNIT, out=impacts)
    wand_index = BlockMaxIndex(
        lengths_to_offsets(frequencies), local_doc_ids, quantized_impacts, len(lengths)
    )

    posting_list_ids = find_sorted(terms, block.terms)[block.codes]
    in_shard = posting_list_ids < len(terms)
    weights = block.counts[in_shard].astype(float)
    offsets = lengths_to_offsets(in_shard)[block.offsets]
    local_hit_ids, scores = zip(
        *wand_index.search(posting_list_ids[in_shard], weights, offsets, k, thresholds)
    )
    query_ids = np.repeat(block.ids, list(map(len, local_hit_ids)))
    hit_ids = doc_ids[np.concatenate(local_hit_ids)]
    return build_hit_lists(query_ids, hit_ids, np.concatenate(scores) * SCORE_UNIT, k)
