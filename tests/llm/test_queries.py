"""Test the named queries on realistic data against reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_reference_encoder
from tests.llm.test_bm25 import brute_force_search
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_simhash import compute_reference_fingerprint
from waybill.llm import queries
from waybill.llm.kernels.tokenizing import read_tokenizer


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return read_column_by_id(tiny_tables, "documents", "text")


def test_document_shards(spark, tiny_tables, texts):
    rows = queries.document_shards(spark, tiny_tables).collect()
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in rows} == expected


def test_toxicity_scores(spark, small_tables):
    labels = read_column_by_id(small_tables, "labels", "toxic")
    rows = queries.toxicity_scores(spark, small_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.9
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) >= 0.5


def test_url_verdicts(spark, tiny_tables):
    urls = read_column_by_id(tiny_tables, "pages", "url")
    rows = queries.url_verdicts(spark, tiny_tables).collect()
    assert sorted(row.page_id for row in rows) == list(urls)
    assert all(
        row.host + row.path in urls[row.page_id] and 0 < row.purity < 1 for row in rows
    )


def test_embedding_neighbours(spark, tiny_tables):
    vectors = read_column_by_id(tiny_tables, "embeddings", "embedding")
    hits = queries.embedding_neighbours(spark, tiny_tables).collect()
    assert (
        compute_recall(hits, np.array(list(vectors.values())), list(vectors)[::20], 20)
        >= 0.9
    )


def test_mixing_rates(spark, small_tables):
    original_tokens = Counter()
    mixed_tokens = Counter()
    for row in queries.mixing_rates(spark, small_tables).collect():
        original_tokens[row.source] += row.tokens
        mixed_tokens[row.source] += row.tokens * row.rate
    weights = {
        source: tokens**queries.MIXING_EXPONENT
        for source, tokens in original_tokens.items()
    }
    for source, weight in weights.items():
        share = weight / sum(weights.values())
        assert mixed_tokens[source] / original_tokens.total() == pytest.approx(
            share, abs=0.002
        )


def test_simhash_groups(spark, tiny_tables, texts):
    rows = queries.simhash_groups(spark, tiny_tables).collect()
    expected = {
        doc_id: f"{compute_reference_fingerprint(text):016x}"
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.fingerprint for row in rows} == expected


def test_token_file_contents(spark, tiny_tables, texts):
    encode = make_reference_encoder(read_tokenizer(queries.FILE_TOKENIZER))
    rows = queries.token_file_contents(spark, tiny_tables).orderBy("start").collect()
    expected = [
        (doc_id, checksum(encode(text) + [0])) for doc_id, text in texts.items()
    ]
    assert [(row.doc_id, row.ids_crc32) for row in rows] == expected


def test_similar_documents(spark, tiny_tables, texts):
    hits = queries.similar_documents(spark, tiny_tables).collect()
    query_docs = [row for row in texts.items() if row[0] % 50 == 0]
    assert sorted(map(tuple, hits)) == brute_force_search(texts.items(), query_docs, 10)


def test_packed_pieces(spark, tiny_tables, texts):
    encode = make_reference_encoder(read_tokenizer(queries.PACKING_TOKENIZER))
    token_ids = {doc_id: encode(text) + [1] for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, tiny_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        p.ids_crc32 == checksum(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_personal_data(spark, tiny_tables, texts):
    for row in queries.personal_data(spark, tiny_tables).collect():
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(serialized_spans.split(",")) <= set(row.spans.split(","))
