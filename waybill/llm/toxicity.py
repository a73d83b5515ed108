"""Score toxicity with a convolutional classifier and apply per-language rejection thresholds.

The network is trained on a bounded sample using only the text. Thresholds are then calibrated on
all labelled documents. Inference runs in a single pass and does not shuffle the text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, min_by, struct

from waybill.llm.distributed.joins import broadcast_if_small, join_labels
from waybill.llm.distributed.sampling import SampleLimit, balanced_sample
from waybill.llm.distributed.texts import apply_text_udf, temp_column_name
from waybill.llm.kernels.text_cnn import TextCnn, TrainingConfig, train
from waybill.runtime.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Regularization: moving a threshold from the default to 0 or 1 must avoid this many errors.
THRESHOLD_SHIFT_PENALTY = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and ``thresholds``, with a ``lang, threshold`` row per labelled language."""

    network: TextCnn
    thresholds: DataFrame


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    training_config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on documents joined by ``doc_id`` to ``labels`` where ``toxic`` is 0 or 1.

    Null and other label values are ignored, and duplicate labels and rows count once. With a single
    class or no labels, the network gives all texts the same score: below 0.5 unless most are toxic.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    sample = balanced_sample(docs, valid_labels, 2, sample_limit)
    network = train(sample.texts, sample.labels, training_config)
    network.bias += sample.prior_shift[1] - sample.prior_shift[0]
    scored = join_labels(
        docs, valid_labels, lang=col("lang"), score=toxicity_score(network)
    )
    return ToxicityModel(network, materialize(calibrate_thresholds(scored)))


def toxicity_score(network: TextCnn) -> Column:
    """Return the predicted probability that the full ``text`` is toxic."""
    return apply_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes errors against ``label`` for each ``lang``.

    Languages with few labels stay at or near the default threshold.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "label", score_bin).count()
    candidates = histogram.withColumn(
        "cut", expr(f"explode(sequence(1, {THRESHOLD_STEPS - 1}))")
    )
    errors = candidates.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(expr("sum(if((step >= cut) = (label = 1), 0, count))").alias("errors"))
    cost = col("errors") + 2 * THRESHOLD_SHIFT_PENALTY * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    best_threshold = min_by("threshold", struct(cost, "threshold"))
    return errors.groupBy("lang").agg(best_threshold.alias("threshold"))


def classify_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's ``score``, its language's ``threshold``, and a ``rejected`` flag.

    Null text is scored as an empty string, and long texts are not truncated. A null ``lang`` is
    treated as a separate language, and languages without labels use the default threshold. Duplicate
    rows are preserved, and empty input produces empty output. Other columns are preserved unless
    their names collide with the added columns.
    """
    lang_col = temp_column_name()
    threshold_col = temp_column_name()
    thresholds = broadcast_if_small(model.thresholds.toDF(lang_col, threshold_col))
    scored = docs.withColumn("score", toxicity_score(model.network))
    threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    return (
        scored.join(thresholds, col("lang").eqNullSafe(col(lang_col)), "left")
        .withColumns({"threshold": threshold, "rejected": col("score") >= threshold})
        .drop(lang_col, threshold_col)
    )
