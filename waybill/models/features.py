"""Numeric booking features and the linear models fitted on them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from waybill.operators.hot_keys import hot_key_hashes, salted_lookup
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import cached, materialize

# A delivery estimate that implies a higher mean speed than this is treated as implausible.
MAX_PLAUSIBLE_KMH = 150

# Target encoding adds this many pseudo-rows at the base rate, shrinking small groups towards it.
PRIOR_ROWS = 20
FOLDS = 5

RIDGE_PENALTY = 0.001

# Missing and negative amounts are imputed as 0 and flagged by an indicator feature.
AMOUNTS = {
    "km": "double(greatest(distance_km, 0))",
    "kg": "double(greatest(weight_kg, 0))",
    "promised": "double(greatest(estimated_delivery_hours, 0))",
}
IMPLAUSIBLE = f"double(promised = 0 OR km > {MAX_PLAUSIBLE_KMH} * promised)"
BOOKING_FEATURES = (
    "km",
    "log1p(km)",
    "promised",
    "log1p(promised)",
    "double(promised = 0)",
    "log1p(kg)",
    "double(kg = 0)",
    "double(km = 0)",
    "double(km = 0) * promised",
    "double(km = 0) * log1p(promised)",
    IMPLAUSIBLE,
    f"{IMPLAUSIBLE} * km",
    f"(1 - {IMPLAUSIBLE}) * km / greatest(promised, 1)",
)


@dataclass(frozen=True)
class FeatureSet:
    """Rows with a ``features`` array. Those with a non-null ``label`` form the training set.

    Attributes:
        labelled: The number of training rows.
        positives: The number of training rows with a true label.
    """

    rows: DataFrame
    labelled: int
    positives: int

    def probability(self) -> Column:
        """Fit a logistic regression on the label and return the probability expression."""
        if self.positives in (0, self.labelled):
            return lit(_base_rate(self.labelled, self.positives))
        # Iteratively reweighted least squares takes a few passes; gradient methods take dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_PENALTY, tol=0.01
        )
        with cached(self._training("label")) as (training_set, _):
            model = estimator.fit(training_set)
        return 1 / (1 + exp(-_linear_predictor(model.intercept, model.coefficients)))

    def expectation(self, target: str) -> Column:
        """Fit a ridge regression on ``target`` in one pass and return the prediction expression."""
        if not self.labelled:
            return lit(0.0)
        estimator = GeneralizedLinearRegression(
            family="gaussian", regParam=RIDGE_PENALTY
        )
        model = estimator.fit(self._training(target))
        return _linear_predictor(model.intercept, model.coefficients)

    def _training(self, target: str) -> DataFrame:
        return self.rows.filter("label IS NOT NULL").select(
            array_to_vector("features").alias("features"),
            col(target).cast("double").alias("label"),
        )


def build_feature_set(
    bookings: DataFrame, group_columns: Sequence[str], fold_by: str
) -> FeatureSet:
    """Build features from the booking amounts and a target encoding of each of ``group_columns``.

    ``bookings`` has a boolean ``label``: the outcome on training rows, and null on all others. A
    group is encoded as the log odds of its labels relative to the overall log odds. This adds two
    features per column regardless of cardinality, and an unseen group is encoded as 0.

    Training rows are assigned to folds by hashing ``fold_by`` and encoded out of fold, because
    including a row's own label would cause target leakage.
    """
    rows = bookings.selectExpr(
        "*",
        f"if(label IS NULL, NULL, int(pmod(xxhash64({fold_by}), {FOLDS}))) AS fold",
        *(f"{expr} AS {name}" for name, expr in AMOUNTS.items()),
    )
    count_tasks = [partial(_label_counts, rows, name) for name in group_columns]
    count_tables = run_concurrently(rows.sparkSession, count_tasks)
    hot_hashes_by_column = run_concurrently(
        rows.sparkSession, [partial(hot_key_hashes, rows, [g]) for g in group_columns]
    )
    totals = count_tables[0].selectExpr(
        "zeroifnull(sum(positives))", "zeroifnull(sum(negatives))"
    )
    positives, negatives = totals.first()
    base_rate = _base_rate(positives + negatives, positives)

    def log_ratio_to_prior(count_column: str, prior_rate: float) -> str:
        out_of_fold_count = (
            f"zeroifnull({count_column}) - zeroifnull({count_column}_by_fold[fold])"
        )
        return f"log1p(({out_of_fold_count}) / {PRIOR_ROWS * prior_rate}D)"

    encoding_expr = f"{log_ratio_to_prior('positives', base_rate)} - {log_ratio_to_prior('negatives', 1 - base_rate)}"
    features = list(BOOKING_FEATURES)
    for name, counts, hot_hashes in zip(
        group_columns, count_tables, hot_hashes_by_column, strict=True
    ):
        joined = salted_lookup(rows, counts, [name], hot_hashes)
        rows = joined.selectExpr(*rows.columns, f"{encoding_expr} AS {name}_odds")
        features += [f"{name}_odds", f"{name}_odds * sqrt(km)"]
    feature_rows = rows.selectExpr(
        *bookings.columns, f"array({', '.join(features)}) AS features"
    )
    return FeatureSet(feature_rows, positives + negatives, positives)


def _label_counts(rows: DataFrame, group: str) -> DataFrame:
    """Count positive and negative labels per value of ``group``, in total and per fold.

    The result is materialized so that Spark knows its size and can broadcast it if it is small.
    """
    count_exprs = []
    for name, condition in {"positives": "label", "negatives": "NOT label"}.items():
        by_fold = ", ".join(
            f"count_if({condition} AND fold = {fold})" for fold in range(FOLDS)
        )
        count_exprs += [
            f"count_if({condition}) AS {name}",
            f"array({by_fold}) AS {name}_by_fold",
        ]
    return materialize(
        rows.filter("label IS NOT NULL").groupBy(group).agg(*map(F.expr, count_exprs))
    )


def _base_rate(labelled_count: int, positive_count: int) -> float:
    """Return the positive rate, with Laplace smoothing so that it is never 0 or 1."""
    return (positive_count + 1) / (labelled_count + 2)


def _linear_predictor(intercept: float, weights: Sequence[float]) -> Column:
    terms = [
        f"({float(weight)}D) * features[{index}]"
        for index, weight in enumerate(weights)
    ]
    return F.expr(" + ".join(terms)) + intercept
