"""Estimate how much each manually weighted risk factor raises the odds of an SLA violation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from waybill.functions.delays import exceeds_grace_period
from waybill.models.predictions import LABELLED
from waybill.operators.risk import UNREALISTIC_SLA, WAREHOUSE_HISTORY

# The risk rule conditions that can be evaluated on a delivered shipment.
FACTORS = {
    "long_haul": "distance_km > 1000",
    "warehouse_history": WAREHOUSE_HISTORY.condition,
    "north_region": "lower(region) = 'north'",
    "unrealistic_sla": UNREALISTIC_SLA.condition,
}

# L2 penalty: the fit minimises mean log loss plus this times the sum of squared factor weights.
WEIGHT_PENALTY = 0.0005


def odds_ratios(shipments: DataFrame, warehouse_health: DataFrame) -> DataFrame:
    """Fit a logistic regression of violations; return a row per factor and one for the intercept.

    The factors are binary, so the counts per combination and outcome are sufficient statistics.
    One aggregation reduces any number of shipments to at most 32 counts, which are fitted exactly.
    Odds ratios are null unless both outcomes occur.
    """
    delay_rates = warehouse_health.select("warehouse_id", "delay_rate")
    indicators = [
        expr(f"int(({condition}) <=> true) AS {name}")
        for name, condition in FACTORS.items()
    ]
    combinations = (
        shipments.filter(LABELLED)
        .join(delay_rates, "warehouse_id", "left")
        .select(
            lit(1).alias("intercept"),
            *indicators,
            exceeds_grace_period().cast("int").alias("violated"),
        )
        .groupBy("intercept", *FACTORS, "violated")
        .count()
    )
    table = np.array(combinations.collect(), dtype=float).reshape(
        -1, len(combinations.columns)
    )
    design = table[:, :-2]
    labels = table[:, -2]
    counts = table[:, -1]

    names = ["intercept", *FACTORS]
    ratios = [None] * len(names)
    if len(set(labels)) == 2:
        ratios = np.exp(_fit_logistic_regression(design, labels, counts)).tolist()
    rows = [
        struct(lit(name), lit(int(count)).cast("bigint"), lit(ratio).cast("double"))
        for name, count, ratio in zip(names, counts @ design, ratios, strict=True)
    ]
    result = shipments.sparkSession.range(1, numPartitions=1).select(
        inline(array(*rows))
    )
    return result.toDF("factor", "shipment_count", "odds_ratio")


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weights using Newton's method, with damped steps to avoid overshooting."""
    sample_weights = counts / counts.sum()
    penalty = np.diag([0.0] + [2 * WEIGHT_PENALTY] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weights * (predicted - labels)) + penalty @ weights
        )
        hessian = (
            design.T * sample_weights * predicted * (1 - predicted)
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1)
        if max_logit_change < 1e-8:
            return weights
    raise ArithmeticError("The logistic regression did not converge")
