from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm import mixing
from waybill.llm.mixing import (
    assign_rates,
    fit_domain_classifier,
    fit_mixture,
    resample,
    temperature_weights,
)

ALPHABETS = {"law": "abcdef", "code": "klmnop", "poems": "uvwxyz"}
DOMAIN_LABEL_SCHEMA = "doc_id long, domain string"
WEIGHTS = {"law": 0.3, "code": 0.4, "poems": 0.3}


def get_domain(doc_id: int) -> str:
    return (["law"] * 7 + ["code"] * 2 + ["poems"])[doc_id % 10]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web", "web", "web", "web", "books", "books", None]
    single_domain = [
        generate_text(n, 20 + n % 50, ALPHABETS[get_domain(n)]) for n in range(900)
    ]
    mixed_domain = [
        f"{generate_text(n, 30, 'abcdef')} {generate_text(n, 30, 'klmnop')}"
        for n in range(100)
    ]
    return documents(
        spark,
        [
            (n, t, "en", sources[n % 7])
            for n, t in enumerate(single_domain + mixed_domain)
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(n, get_domain(n)) for n in range(300)] + [(300, None), (None, "law")]
    return fit_domain_classifier(
        with_conflicting_columns(docs),
        spark.createDataFrame(labels, DOMAIN_LABEL_SCHEMA),
    )


@pytest.fixture(scope="module")
def mixture(docs, classifier):
    return fit_mixture(
        docs, classifier, WEIGHTS, {"web": 2, "books": 2, None: 1}, budget=0.8
    )


@pytest.fixture(scope="module")
def rated(docs, mixture):
    return assign_rates(docs, mixture).collect()


def test_classifies_held_out_documents_and_splits_mixed_domain_posteriors(rated):
    for row in rated:
        if 300 <= row.doc_id < 900:
            assert row.posteriors[get_domain(row.doc_id)] > 0.9
    mixed_posteriors = [row.posteriors["code"] for row in rated if row.doc_id >= 900]
    assert 0.05 < sum(mixed_posteriors) / len(mixed_posteriors) < 0.95


def test_expected_and_sampled_tokens_match_target_weights(rated):
    budget = 0.8 * sum(row.tokens for row in rated)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rated)
    for domain, weight in WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.tokens * row.posteriors[domain] for row in rated
        )
        sampled_tokens = sum(
            row.copies * row.tokens * row.posteriors[domain] for row in rated
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.002)
        assert sampled_tokens / budget == pytest.approx(weight, abs=0.05)
    for source, weight in {"web": 0.4, "books": 0.4, None: 0.2}.items():
        expected_tokens = sum(
            row.rate * row.tokens for row in rated if row.source == source
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.002)


def test_meets_per_source_targets_at_high_cardinality(docs, classifier):
    many_sources_df = docs.selectExpr(
        "doc_id", "text", "concat('site ', doc_id DIV 2) AS source"
    )
    mixture = fit_mixture(
        many_sources_df,
        classifier,
        temperature_weights(1),
        temperature_weights(0),
        tolerance=1e-4,
    )
    expected_tokens = Counter()
    for row in assign_rates(many_sources_df, mixture).collect():
        expected_tokens[row.source] += row.rate * row.tokens
    assert list(expected_tokens.values()) == pytest.approx(
        [expected_tokens.total() / 500] * 500, rel=0.05
    )


def test_rates_are_clipped_when_targets_are_infeasible(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"poems": 1}, max_rate=2)
    rates = {row.doc_id: row.rate for row in assign_rates(docs, mixture).collect()}
    expected_rates = [2 * (get_domain(n) == "poems") for n in range(900)]
    assert [rates[n] for n in range(900)] == pytest.approx(expected_rates, abs=0.05)
    poems_index = classifier.domains.index("poems")
    assert mixture.expected[poems_index] < 0.3 * mixture.targets[poems_index]


def test_resampling_replicates_whole_rows_regardless_of_partitioning(
    docs, mixture, rated
):
    input_df = with_conflicting_columns(docs.repartition(7))
    resampled_df = resample(input_df, mixture)
    assert resampled_df.columns == input_df.columns
    row_counts = Counter((row.doc_id, row.rate) for row in resampled_df.collect())
    assert row_counts == Counter({(row.doc_id, "extra"): row.copies for row in rated})


def test_assigns_rates_to_edge_case_rows_and_sources_over_limit(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    rows = [
        (*row, None, f"source {n % 9}") for n, row in enumerate(make_edge_case_corpus())
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = fit_mixture(
        docs, classifier, temperature_weights(1), temperature_weights(1), budget=0.5
    )
    assert len(mixture.sources) == 4
    assert [row.rate for row in assign_rates(docs, mixture).collect()] == [0.5] * len(
        rows
    )


def test_rejects_weights_with_no_known_domain(docs, classifier):
    with pytest.raises(ValueError, match="positive"):
        fit_mixture(docs, classifier, {"recipes": 1})


def test_empty_documents_and_labels(spark):
    empty_df = documents(spark, [])
    classifier = fit_domain_classifier(
        empty_df, spark.createDataFrame([], DOMAIN_LABEL_SCHEMA)
    )
    assert classifier.domains == (mixing.OTHER,)
    assert (
        resample(
            empty_df,
            fit_mixture(
                empty_df, classifier, temperature_weights(0), temperature_weights(0)
            ),
        ).collect()
        == []
    )
