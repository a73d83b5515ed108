"""Predictions for newly booked shipments, from models trained on deliveries booked earlier."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when, zeroifnull

from waybill.functions.delays import overrun_hours, exceeds_grace_period
from waybill.functions.times import timestamp_literal
from waybill.models.features import FeatureSet, build_feature_set

# Predicate for shipments whose outcome is known.
LABELLED = """status = 'delivered'
    AND estimated_delivery_hours IS NOT NULL AND actual_delivery_hours IS NOT NULL"""


def predict_violations(shipments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the SLA violation probability of each shipment created at or after ``cutoff``.

    ``violated`` holds the actual outcome, where known, for evaluating the prediction.
    """
    feature_set = _build_booking_features(shipments, cutoff)
    probability = feature_set.probability().alias("violation_probability")
    return feature_set.rows.filter("is_new").select(
        "shipment_id", "violated", probability
    )


def predict_delivery_hours(shipments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the delivery hours of each shipment created at or after ``cutoff``.

    The prediction is the shipment's estimate plus its expected overrun. ``actual_hours`` holds
    the actual outcome, where known, for evaluating the prediction.
    """
    feature_set = _build_booking_features(shipments, cutoff)
    predicted_hours = zeroifnull("estimated_delivery_hours") + feature_set.expectation(
        "overrun"
    )
    return feature_set.rows.filter("is_new").select(
        "shipment_id",
        expr("estimated_delivery_hours AS estimated_hours"),
        expr(f"CASE WHEN {LABELLED} THEN actual_delivery_hours END AS actual_hours"),
        greatest(predicted_hours, lit(0.0)).alias("predicted_hours"),
    )


def _build_booking_features(shipments: DataFrame, cutoff: datetime) -> FeatureSet:
    is_new = col("created_at") >= timestamp_literal(cutoff)
    violated = when(expr(LABELLED), exceeds_grace_period())
    outcome_columns = {
        "is_new": is_new,
        "violated": violated,
        "overrun": overrun_hours(),
        "label": when(~is_new, violated),
    }
    group_columns = ["region", "warehouse_id", "vehicle_id"]
    return build_feature_set(
        shipments.withColumns(outcome_columns), group_columns, fold_by="shipment_id"
    )
