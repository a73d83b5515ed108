import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.distributed.joins import join_labels
from waybill.llm.distributed.sampling import SampleLimit, balanced_sample
from waybill.llm.kernels.text_cnn import TrainingConfig, train
from waybill.llm.toxicity import calibrate_thresholds, fit_toxicity, classify_toxicity

# Synthetic insults used as test data.
INSULTS = ["zorkhead", "plonkface", "grubwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insert_words(text: str, phrase: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    texts = (generate_text(n, 40) for n in range(400))
    rows = [
        (
            n,
            text if n % 5 else insert_words(text, INSULTS[n % 3], n),
            ["en", "de", None][n % 3],
        )
        for n, text in enumerate(texts)
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(n, int(n % 5 == 0)) for n in range(300)]
    return spark.createDataFrame(
        [*valid_labels, valid_labels[0], (301, None), (302, 7), (None, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_toxicity(docs, labels)


def test_held_out_documents_are_classified_correctly(docs, model):
    classified = classify_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert {row.doc_id for row in classified if row.rejected} == set(range(300, 400, 5))


def test_model_is_identical_without_broadcast_joins(
    docs, labels, model, without_broadcasts
):
    retrained = fit_toxicity(docs.repartition(5), labels)
    assert np.array_equal(retrained.network.embeddings, model.network.embeddings)
    assert set(retrained.thresholds.collect()) == set(model.thresholds.collect())


def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(spark, model):
    rows = [
        *make_edge_case_corpus(),
        (999, f"{generate_text(1, 50_000)} {INSULTS[0]}", "unseen"),
    ]
    classified = classify_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    assert len(classified) == len(rows)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in classified)
    assert [(row.doc_id, row.threshold) for row in classified if row.rejected] == [
        (999, 0.5)
    ]
    assert len({row.score for row in classified if not row.text}) == 1


def test_classification_evaluates_udf_once_without_shuffle(spark, model):
    docs = spark.range(9).selectExpr("string(id) AS text", "string(id) AS lang")
    plan = physical_plan(classify_toxicity(docs, model).filter("NOT rejected"))
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


def test_wide_convolution_filters_learn_word_order():
    phrases = ["grub wit", "wit grub"]
    texts = pa.array(
        [insert_words(generate_text(n, 12), phrases[n % 2], n) for n in range(600)]
    )
    labels = np.arange(600) % 2
    network = train(texts[:500], labels[:500], TrainingConfig(epochs=40))
    assert np.mean((network.probabilities(texts[500:]) >= 0.5) == labels[500:]) >= 0.95


def test_calibration_adjusts_thresholds_minimally_and_only_with_enough_data(spark):
    low_scoring = [("shy", 1, 0.315)] * 30 + [("shy", 0, 0.1)] * 30
    high_scoring = [(None, 1, 0.95)] * 30 + [(None, 0, 0.705)] * 30
    rows = [*low_scoring, *high_scoring, ("scarce", 1, 0.2)]
    scored = spark.createDataFrame(rows, "lang string, label int, score double")
    assert dict(calibrate_thresholds(scored).collect()) == {
        "shy": 0.31,
        None: 0.71,
        "scarce": 0.5,
    }


def test_sample_respects_limits_and_balances_classes(docs, labels):
    valid_labels = labels.selectExpr("doc_id", "toxic AS label").filter(
        "label IN (0, 1)"
    )
    sample = balanced_sample(
        docs, valid_labels, 2, SampleLimit(rows=80, text_bytes=8000)
    )
    assert 40 <= len(sample.labels) <= 80
    assert sum(map(len, sample.texts.to_pylist())) <= 8000
    assert 0.35 <= sample.labels.mean() <= 0.65


def test_label_join_deduplicates_ids_repeated_on_both_sides(spark, either_join):
    docs = documents(spark, [(1, "same")] * 50 + [(2, "same"), (None, "same")])
    labels = spark.createDataFrame(
        [(1, 1)] * 50 + [(2, 1), (None, 1)], "doc_id long, label int"
    )
    assert join_labels(docs, labels, size=length("text")).collect() == [(1, 4), (1, 4)]


def test_model_fitted_on_empty_input_rejects_nothing(spark, docs):
    untrained_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classify_toxicity(docs, untrained_model).filter("rejected").isEmpty()
    assert classify_toxicity(documents(spark, []), untrained_model).collect() == []
