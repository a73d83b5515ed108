from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    make_reference_encoder,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.kernels.tokenizing import read_tokenizer
from waybill.llm.packing import assemble_sequences, pack_documents
from waybill.llm.queries import PACKING_TOKENIZER
from waybill.runtime.scratch import materialize

SEQUENCE_LENGTH = 128


def collect_sorted(pieces) -> list:
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces(spark, tokenizer):
    docs = with_conflicting_columns(documents(spark, make_edge_case_corpus()))
    return materialize(pack_documents(docs, tokenizer, 1, SEQUENCE_LENGTH))


def test_packs_every_token_exactly_once_without_gaps(pieces, tokenizer):
    position, rebuilt_docs = 0, []
    for piece in collect_sorted(pieces):
        assert divmod(position, SEQUENCE_LENGTH) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= SEQUENCE_LENGTH - piece.offset
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length

    encode = make_reference_encoder(tokenizer)
    expected = Counter(
        (doc_id, *encode(text), 1) for doc_id, text in make_edge_case_corpus()
    )
    assert (
        Counter((doc_id, *token_ids) for doc_id, _, token_ids in rebuilt_docs)
        == expected
    )
    assert all(
        token_count == len(token_ids) for _, token_count, token_ids in rebuilt_docs
    )


def test_output_is_independent_of_partitioning(spark, pieces, tokenizer):
    docs = documents(spark, make_edge_case_corpus()[::-1], partitions=7)
    assert collect_sorted(
        pack_documents(docs, tokenizer, 1, SEQUENCE_LENGTH)
    ) == collect_sorted(pieces)


def test_only_the_last_sequence_is_padded(pieces):
    token_stream = b"".join(piece.ids for piece in collect_sorted(pieces))
    sequences = (
        assemble_sequences(pieces, SEQUENCE_LENGTH, 0).orderBy("sequence_id").collect()
    )
    assert {len(row.ids) for row in sequences[:-1]} == {4 * SEQUENCE_LENGTH}
    assert (len(sequences[-1].ids) // 4).bit_count() == 1
    padded_stream = b"".join(row.ids for row in sequences)
    assert padded_stream == token_stream.ljust(len(padded_stream), b"\0")


def test_adjacent_packed_documents_mostly_share_a_topic(spark, tokenizer):
    alphabets = ["abcd", "efgh", "klmn", "wxyz"]
    docs = documents(
        spark, [(n, generate_text(n, 150, alphabets[n % 4])) for n in range(200)]
    )
    first_pieces = collect_sorted(
        pack_documents(docs, tokenizer, 1, SEQUENCE_LENGTH).filter("start = 0")
    )
    assert (
        np.mean([a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(first_pieces)]) > 0.8
    )


def test_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 1).collect() == []
