"""Deterministic, size-bounded sampling for model training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from waybill.llm.distributed.joins import join_labels
from waybill.llm.distributed.texts import sanitized_text
from waybill.runtime.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of labelled rows and total text bytes in a training sample."""

    rows: int = 6000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with their integer class labels.

    Add ``prior_shift`` to the logits of a model trained on them to restore the true class priors.
    """

    texts: pa.Array
    labels: np.ndarray
    prior_shift: np.ndarray


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def uniform_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows, independently of how ``df`` is partitioned."""
    sample_key = deterministic_uniform(*df.columns)
    fraction = 2 * max_rows / max(df.count(), 1)
    # With many duplicates, a small fraction may select no rows, so retry with a larger one.
    while True:
        sample = (
            df.filter(sample_key < fraction)
            .distinct()
            .orderBy(sample_key)
            .limit(max_rows)
            .toArrow()
        )
        if len(sample) or fraction >= 1:
            return sample
        fraction *= 16


def balanced_sample(
    docs: DataFrame, labels: DataFrame, num_classes: int, limit: SampleLimit
) -> LabelledSample:
    """Return a roughly class-balanced sample of texts, with ``label`` in ``[0, num_classes)``.

    Duplicate texts count once, and texts larger than an eighth of the byte limit are excluded. The
    sample is independent of partitioning, and only sampled texts are shuffled.
    """
    text_id = xxhash64(sanitized_text())
    labelled_df = join_labels(
        docs, labels, id=text_id, size=octet_length(sanitized_text())
    )
    sizes_df = materialize(labelled_df.distinct())
    counts_by_label = dict(sizes_df.groupBy("label").count().collect())
    class_counts = [counts_by_label.get(label, 0) for label in range(num_classes)]

    approx_rank = deterministic_uniform("id") * lit(class_counts)[col("label")]
    eligible_df = sizes_df.filter(
        (col("size") <= limit.text_bytes // 8) & (approx_rank < 2 * limit.rows)
    )
    candidates = (
        eligible_df.orderBy(approx_rank, "id", "label").limit(limit.rows).toArrow()
    )
    cutoff = np.searchsorted(
        candidates["size"].to_numpy().cumsum(), limit.text_bytes, "right"
    )
    selected_df = broadcast(docs.sparkSession.createDataFrame(candidates[:cutoff]))
    texts_df = (
        docs.select(text_id.alias("id"), sanitized_text())
        .join(selected_df, "id")
        .distinct()
    )
    sample = texts_df.toArrow().sort_by([("id", "ascending"), ("label", "ascending")])

    sample_labels = sample["label"].to_numpy().astype(np.int64)
    prior_shift = np.log1p(class_counts) - np.log1p(
        np.bincount(sample_labels, minlength=num_classes)
    )
    return LabelledSample(sample["text"].combine_chunks(), sample_labels, prior_shift)
