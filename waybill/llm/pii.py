"""Detect and redact PII using fixed patterns and a skip-chain conditional random field (CRF).

The patterns match email addresses, IP addresses, card numbers and international phone numbers. The
CRF detects entities with no fixed format: a ``name``, an obfuscated ``mailbox``, a national
``telephone`` number, or an account or document ``identifier``. Its skip edges propagate a label
from a mention identified by a context cue or pattern to other mentions in the same document.
Tagging runs in a single pass with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, octet_length

from waybill.llm.distributed.sampling import uniform_sample
from waybill.llm.distributed.texts import apply_text_udf, sanitized_text
from waybill.llm.kernels.crf import SkipChainCrf, train
from waybill.llm.kernels.patterns import Span, pattern_spans
from waybill.llm.kernels.pii_examples import AnnotatedText, generate_synthetic_examples
from waybill.llm.kernels.token_graph import build_graph, align_annotations

LABELS = ("outside", "name", "mailbox", "telephone", "identifier")
PATTERN_LABELS = {
    "email": "mailbox",
    "ip": "identifier",
    "card": "identifier",
    "phone": "telephone",
}
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
SYNTHETIC_EXAMPLE_COUNT = 2400
MAX_BACKGROUND_BYTES = 4096
TRAINING_BATCHES = 24

# An email's domain is part of the match, but is not evidence that its words are PII elsewhere.
_DOMAIN_MARK = len(LABELS)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_pii_tagger(
    docs: DataFrame,
    examples: Sequence[AnnotatedText] | None = None,
    max_background_docs: int = 400,
) -> SkipChainCrf:
    """Train the CRF on annotated ``examples``, which default to synthetic data.

    Up to ``max_background_docs`` short documents, labelled by the patterns only, are added to the
    training set so that the corpus's ordinary capitalization, numbers and symbols are not flagged.
    """
    short_docs = docs.select(sanitized_text()).filter(
        octet_length("text") <= MAX_BACKGROUND_BYTES
    )
    background_texts = uniform_sample(short_docs, max_background_docs)[
        "text"
    ].to_pylist()
    annotated = (
        generate_synthetic_examples(SYNTHETIC_EXAMPLE_COUNT)
        if examples is None
        else examples
    )
    return train_tagger(
        [*annotated, *(AnnotatedText(text, []) for text in background_texts)]
    )


def train_tagger(examples: Sequence[AnnotatedText]) -> SkipChainCrf:
    """Train the CRF on texts annotated with span kinds from ``LABELS``."""
    graphs, labels = [], []
    for batch_index in range(TRAINING_BATCHES):
        batch = examples[batch_index::TRAINING_BATCHES]
        evidence = [_pattern_marks(text, pattern_spans(text)) for text, _ in batch]
        annotations = [
            [
                *((LABELS.index(kind), start, end) for kind, start, end in spans),
                *pattern_annotations,
            ]
            for (_, spans), pattern_annotations in zip(batch, evidence)
        ]
        graphs.append(
            graph := build_graph(pa.array([t for t, _ in batch], pa.string()), evidence)
        )
        token_labels = align_annotations(
            graph.texts, graph.starts, graph.ends, annotations
        )
        labels.append(np.where(token_labels == _DOMAIN_MARK, 0, token_labels))
    return train(graphs, labels, len(LABELS))


def find_pii(
    docs: DataFrame, tagger: SkipChainCrf, min_confidence: float = 0.8
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` (in code points) of each PII match.

    Spans are sorted by start offset. Matches from different patterns may overlap. The CRF adds
    tokens that it labels with at least ``min_confidence``, and never alters a pattern match.

    Null or empty text has no spans, and long texts are not truncated. Duplicate rows are preserved,
    and empty input produces empty output. Other columns are kept; an existing ``spans`` is replaced.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tag_texts(texts, tagger, min_confidence), _ARROW_SPANS_TYPE)

    return docs.withColumn("spans", apply_text_udf(detect_spans, SPANS_TYPE))


def redact_pii(
    docs: DataFrame, tagger: SkipChainCrf, min_confidence: float = 0.8
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and take the first span's kind. Null text and text without spans are
    unchanged. All rows and other columns are preserved, but ``n_chars`` is recomputed if present.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        tagged = zip(texts, tag_texts(texts, tagger, min_confidence))
        redacted = [
            _redact(text.as_py(), spans) if spans else None for text, spans in tagged
        ]
        return pa.array(redacted, pa.string())

    redacted = docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tag_texts(
    texts: pa.Array, tagger: SkipChainCrf, min_confidence: float
) -> list[list[Span]]:
    """Return the PII spans for each text, as described in ``find_pii``."""
    strings = texts.to_pylist()
    spans_by_text = list(map(pattern_spans, strings))
    graph = build_graph(texts, list(map(_pattern_marks, strings, spans_by_text)))
    marginals = tagger.marginals(graph)
    use_prediction = (marginals.max(0) >= min_confidence) & (graph.evidence == 0)
    labels = np.where(use_prediction, marginals.argmax(0), 0)

    left, right = graph.edges[0]
    same_as_next = left[labels[left] == labels[right]]
    first_tokens = np.setdiff1d(
        np.flatnonzero(labels), same_as_next + 1, assume_unique=True
    )
    last_tokens = np.setdiff1d(np.flatnonzero(labels), same_as_next, assume_unique=True)
    for first, last in zip(first_tokens, last_tokens):
        span = Span(
            LABELS[labels[first]], int(graph.starts[first]), int(graph.ends[last])
        )
        spans_by_text[graph.texts[first]].append(span)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _pattern_marks(text: str, spans: Sequence[Span]) -> list[tuple[int, int, int]]:
    annotations = [
        (LABELS.index(PATTERN_LABELS[kind]), start, end) for kind, start, end in spans
    ]
    emails = (span for span in spans if span.kind == "email")
    return annotations + [
        (_DOMAIN_MARK, text.index("@", start), end) for _, start, end in emails
    ]


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
