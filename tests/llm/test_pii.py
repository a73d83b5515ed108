"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.kernels.arrays import find_sorted
from waybill.llm.kernels.crf import DEFAULT_LABEL_SCORE
from waybill.llm.kernels.patterns import PII_TYPES, pattern_spans
from waybill.llm.kernels.pii_examples import generate_synthetic_examples
from waybill.llm.kernels.token_graph import build_graph
from waybill.llm.pii import LABELS, find_pii, fit_pii_tagger, redact_pii, tag_texts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ ()a_é😀٣01",
    "256",
    "0255",
    "x@y.z",
    "@b.c",
    "1.2.3",
    "4111 1111",
    "+1 555 0100",
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PII_TYPES
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def extract_entities(text: str, tagger) -> list[tuple[str, str]]:
    (spans,) = tag_texts(pa.array([text]), tagger, 0.8)
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        with_conflicting_columns(documents(spark, make_edge_case_corpus()))
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "a@", "+1(", "7" * 5000 + "."])
def test_long_near_matches_avoid_catastrophic_backtracking(unit):
    assert pattern_spans(unit * (1_000_000 // len(unit))) == []


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    text = f"É😀 my name is Orla Venn and {generate_text(1, 3000)} then Venn left Lisbon {generate_text(2, 9)}"
    assert extract_entities(text, tagger) == [("name", "Orla Venn"), ("name", "Venn")]
    assert extract_entities(text.replace("my name is", "so"), tagger) == []
    chain_edge_mask = np.float32([1, 1, 0, 0])[:, None, None]
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * chain_edge_mask
    )
    assert ("name", "Venn") not in extract_entities(text, linear_chain_tagger)


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("write to tomas.reyl85@post.example if Reyl is away", [("name", "Reyl")]),
        (
            "call me at 555-0142 or not, as 555-0142 is new",
            [("telephone", "555-0142")] * 2,
        ),
        ("it was 078-05-1120 in version 3.12.1", [("identifier", "078-05-1120")]),
        (
            "ask kira [at] post [dot] com today",
            [("mailbox", "kira [at] post [dot] com")],
        ),
        ("The end. " * 2000 + "WOW!! " * 2000, []),
    ],
    ids=["name from address", "telephone", "identifier", "mailbox", "many repeats"],
)
def test_crf_detects_entities_missed_by_patterns(tagger, text, added):
    assert [
        entity
        for entity in extract_entities(text, tagger)
        if entity[0] not in PII_TYPES
    ] == added


def test_labels_do_not_leak_across_documents(tagger):
    texts = pa.array(["we met Mr. Venn and Mrs.", "Venn came later"])
    assert tag_texts(texts, tagger, 0.8)[1] == []


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(400, seed=99)
    predictions = tag_texts(
        pa.array([example.text for example in examples]), tagger, 0.8
    )
    true_spans = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    predicted_spans = {
        (n, span)
        for n, spans in enumerate(predictions)
        for span in spans
        if span.kind in LABELS
    }
    assert len(true_spans & predicted_spans) / len(predicted_spans) >= 0.95
    assert len(true_spans & predicted_spans) / len(true_spans) >= 0.8


def test_marginals_are_exact_on_acyclic_graph(tagger):
    graph = build_graph(pa.array(["dear Orla Venn, as VENN says"]), [[]])
    scores = tagger.weights[:, find_sorted(tagger.features, graph.features)].sum(1)
    scores[0] += DEFAULT_LABEL_SCORE
    labels = np.indices([len(LABELS)] * 3)
    joint = sum(scores[labels[node], node] for node in range(3))
    for potential, edges in zip(tagger.potentials, graph.edges):
        joint = joint + sum(potential[labels[a], labels[b]] for a, b in edges.T)
    joint = np.exp(joint) / np.exp(joint).sum()
    exact_marginals = np.column_stack(
        [joint.sum((1, 2)), joint.sum((0, 2)), joint.sum((0, 1))]
    )
    assert np.allclose(tagger.marginals(graph), exact_marginals, atol=1e-4)


def test_redacts_pii_and_preserves_edge_case_rows(spark, tagger):
    pii_text = "é😀 a@b.cd at 10.0.0.1 and +4111 1111 1117 for Mr. Venn"
    rows = [*make_edge_case_corpus(), (999, pii_text)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(0).cast("long")
    )

    pii_rows = [row for row in find_pii(docs, tagger).collect() if row.spans != []]
    assert [row.doc_id for row in pii_rows] == [999]
    assert [span.kind for span in pii_rows[0].spans] == [
        "email",
        "ip",
        "phone",
        "card",
        "name",
    ]

    redacted_df = redact_pii(docs, tagger)
    rows[-1] = (999, "é😀 <EMAIL> at <IP> and <PHONE> for Mr. <NAME>")
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    ]
    result = [(row.doc_id, row.text, row.n_chars) for row in redacted_df.collect()]
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_empty_input_or_text_without_words(spark, tagger):
    assert find_pii(documents(spark, []), tagger).collect() == []
    assert tag_texts(pa.array(["", "?!"]), tagger, 0.8) == [[], []]
