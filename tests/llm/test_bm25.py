from collections import Counter
from math import fsum, log

import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.bm25 import build_index, search
from waybill.llm.distributed import top_k
from waybill.llm.kernels.arrays import lengths_to_offsets
from waybill.llm.kernels.wand import BlockMaxIndex


def count_terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(rows, queries, k: int) -> list[tuple]:
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freq = Counter(term for _, terms in docs for term in terms)
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)

    def score(query: Counter, doc: Counter) -> float:
        saturation = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        return fsum(
            query[term]
            * log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (2.2 * doc[term] / (doc[term] + saturation))
            for term in query.keys() & doc.keys()
        )

    hits = []
    for query_id, text in sorted({row for row in queries if row[0] is not None}):
        query = count_terms(text)
        top_docs = sorted((-score(query, terms), doc_id) for doc_id, terms in docs)[:k]
        hits += [
            (query_id, rank, doc_id, pytest.approx(-negated_score, rel=1e-7))
            for rank, (negated_score, doc_id) in enumerate(top_docs, 1)
            if negated_score
        ]
    return hits


def test_single_shard_matches_brute_force(spark):
    rows = make_edge_case_corpus(300)
    index = build_index(with_conflicting_columns(documents(spark, rows, partitions=1)))
    queries = [*rows[::9], *rows[-16:], (5000, "nowhere seen")]
    hits = search(
        index, with_conflicting_columns(documents(spark, queries)), 5
    ).collect()
    assert sorted(map(tuple, hits)) == brute_force_search(rows, queries, 5)


def test_merge_across_shards_and_blocks_matches_brute_force_with_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "LISTS_PER_MERGE", 3)
    rows = [(n, generate_text(n if n % 3 else 0, 60)) for n in range(240)]
    index = build_index(documents(spark, rows, partitions=8), shard_postings=1)
    hits = search(index, documents(spark, rows[::10]), 10, block_terms=500).collect()
    assert index.shard_count == 8
    assert sorted(map(tuple, hits)) == brute_force_search(rows, rows[::10], 10)


def test_block_max_pruning_skips_full_scoring_for_most_documents():
    rng = np.random.default_rng(3)
    term_probs = np.array([0.9] * 5 + [0.02] * 20)[:, None]
    has_term = rng.random((25, 4000)) < term_probs
    impacts = has_term * np.ceil(rng.uniform(1, 9, (25, 4000)) / term_probs)
    term_ids, doc_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        lengths_to_offsets(np.bincount(term_ids)),
        doc_ids,
        impacts[term_ids, doc_ids],
        4000,
    )

    single_query = np.arange(25), np.ones(25), np.array([0, 25])
    ((hit_ids, scores),) = index.search(*single_query, 10, np.zeros(1))
    exact_scores = impacts.sum(0)
    assert sorted(hit_ids) == list(
        np.flatnonzero(exact_scores >= np.sort(exact_scores)[-10])
    )
    assert list(scores) == list(exact_scores[hit_ids])
    assert index.scored_docs < 200


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_corpus_without_terms_returns_no_hits(spark, rows):
    index = build_index(documents(spark, rows))
    assert search(index, documents(spark, [(1, "word")])).collect() == []


def test_empty_query_set_returns_no_hits(spark):
    index = build_index(documents(spark, [(1, "word")]))
    assert search(index, documents(spark, [])).collect() == []
