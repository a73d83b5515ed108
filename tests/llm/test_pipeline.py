"""End-to-end tests for the corpus pipeline. All toxic text and PII are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    make_reference_encoder,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.kernels.tokenizing import read_tokenizer
from waybill.llm.queries import PACKING_END_ID, PACKING_TOKENIZER

CLEAN_IDS = range(1000, 1300)
TOXIC_IDS = range(2000, 2060)
DUPLICATE_IDS = range(3000, 3040)


def write_tables(spark, tables_dir, rows, labels) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{tables_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    with_conflicting_columns(labels_df).write.parquet(f"{tables_dir}/labels.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    clean = [
        (
            n,
            generate_text(n, 80) + " mail a@b.example" * (n % 10 == 0),
            "en",
            "web" if n % 6 else "books",
        )
        for n in CLEAN_IDS
    ]
    toxic = [
        (n, f"{generate_text(n, 40)} zorkhead {generate_text(-n, 40)}", "en", "web")
        for n in TOXIC_IDS
    ]
    duplicates = [(n, clean[n % 2][1].upper(), "en", "web") for n in DUPLICATE_IDS]
    labels = (
        [(n, 1, 0) for n in CLEAN_IDS[:200]]
        + [(n, 1, 1) for n in TOXIC_IDS[:40]]
        + [(0, None, None)]
    )
    rows = [*clean, *toxic, *duplicates, *make_edge_case_corpus(10)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def output(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.run(spark, tables, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def after(spark, output):
    return {
        name: spark.read.parquet(f"{output}/{name}/attempt-1").collect()
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }


def get_doc_ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_toxicity_stage_drops_only_toxic_documents(after):
    assert get_doc_ids(after["toxicity"]) == {
        *CLEAN_IDS,
        *DUPLICATE_IDS,
        *(row[0] for row in make_edge_case_corpus(10)),
    }


def test_deduplication_drops_near_duplicates_and_duplicate_rows(after):
    deduped_rows = after["near_duplicates"]
    assert set(CLEAN_IDS) <= get_doc_ids(deduped_rows) and not get_doc_ids(
        deduped_rows
    ) & set(DUPLICATE_IDS)
    assert len(deduped_rows) == len(get_doc_ids(deduped_rows))


def test_redaction_replaces_only_pii(after):
    texts = {row.doc_id: row.text for row in after["near_duplicates"]}
    expected = {
        n: text and text.replace("a@b.example", "<EMAIL>") for n, text in texts.items()
    }
    assert {row.doc_id: row.text for row in after["personal_data"]} == expected != texts


def test_mixing_favours_smaller_source_without_duplicating_documents(after):
    def get_retention_rate(source: str) -> float:
        input_ids = get_doc_ids(
            row for row in after["personal_data"] if row.source == source
        )
        return len(input_ids & get_doc_ids(after["mixing"])) / len(input_ids)

    assert get_retention_rate("books") > get_retention_rate("web") + 0.2
    assert len(after["mixing"]) == len(get_doc_ids(after["mixing"]))


def test_packing_preserves_all_tokens_of_sampled_documents(after):
    tokens_by_doc = defaultdict(list)
    for piece in sorted(after["packing"], key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    encode = make_reference_encoder(read_tokenizer(PACKING_TOKENIZER))
    assert tokens_by_doc == {
        row.doc_id: encode(row.text) + [PACKING_END_ID] for row in after["mixing"]
    }


def test_stages_before_packing_preserve_input_columns(spark, tables, after):
    columns = spark.read.parquet(f"{tables}/documents.parquet").columns
    for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert list(after[name][0].asDict()) == columns
        assert {(row.score, row.rate, row.row) for row in after[name]} == {
            ("extra",) * 3
        }


def test_resume_reruns_only_incomplete_stage(spark, tables, output, after):
    (output / "packing/attempt-1/_SUCCESS").unlink()
    assert set(corpus_pipeline.run(spark, tables, str(output)).collect()) == set(
        after["packing"]
    )
    assert [path.parent.name for path in output.glob("*/attempt-2")] == ["packing"]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
