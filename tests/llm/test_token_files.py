import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    make_reference_encoder,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.kernels import tokenizing
from waybill.llm.kernels.planes import compress_chunk, decompress_chunk
from waybill.llm.kernels.tokenizing import Encoder, read_tokenizer
from waybill.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from waybill.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1aZé東😀 ́ \x1c\x85Σİ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def encoders(request):
    definition = read_tokenizer(request.param)
    return Encoder(definition), make_reference_encoder(definition)


@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    token_ids, offsets = encoder.encode(pa.array(texts), 7)
    ids_per_text = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert ids_per_text == [reference_encode(text) + [7] for text in texts]


def test_fragments_are_reencoded_after_cache_collision_or_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 500)
    definition = read_tokenizer(FILE_TOKENIZER)
    encoder = Encoder(definition)
    reference_encode = make_reference_encoder(definition)
    for text in (generate_text(seed, 60) for seed in range(30)):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


@given(st.lists(st.integers(0, (1 << 32) - 1), min_size=1), st.sampled_from([1, 8]))
def test_chunk_compression_round_trip(token_ids, plane_bits):
    frames = compress_chunk(np.array(token_ids, np.uint32), plane_bits, 1)
    sizes = list(map(len, frames))
    assert (
        decompress_chunk(b"".join(frames), sizes, len(token_ids), plane_bits).tolist()
        == token_ids
    )


def test_corrupted_chunk_raises_error():
    (frame,) = compress_chunk(np.arange(200, dtype=np.uint32), 8, 1)
    corrupted = frame[:50] + bytes([frame[50] ^ 1]) + frame[51:]
    with pytest.raises(zstandard.ZstdError):
        decompress_chunk(corrupted, [len(corrupted)], 200, 8)


@pytest.mark.parametrize(
    "layout", [TokenFileLayout(), TokenFileLayout(chunk_ids=100, plane_bits=1)]
)
def test_token_file_round_trip_preserves_ids_and_order(spark, tmp_path, layout):
    rows = [*make_edge_case_corpus(), (3, "another text")]
    definition = read_tokenizer(FILE_TOKENIZER)
    out_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)), out_dir, definition, 0, layout
    )

    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        )
    )
    encode = make_reference_encoder(definition)
    token_stream = []
    expected = []
    for doc_id, text in rows:
        token_ids = encode(text) + [0]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += token_ids
    assert (
        list(map(tuple, read_token_files(spark, out_dir).orderBy("start").collect()))
        == expected
    )
    assert (
        read_token_range(spark, out_dir, 150, 9000).tolist() == token_stream[150:9000]
    )


def test_empty_input_writes_empty_index_that_is_not_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), read_tokenizer(FILE_TOKENIZER), 0
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
