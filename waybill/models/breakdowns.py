"""Predict each vehicle's near-term breakdown probability from its service records.

The model is trained on point-in-time features from one horizon ago, labelled by whether the
vehicle broke down afterwards. It is then applied to the fleet's current features.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lower, trim

from waybill.functions.times import (
    DAY,
    WEEK,
    timestamp_literal,
    to_micros,
    micros_between,
)
from waybill.models.features import FeatureSet
from waybill.models.maintenance import hauls
from waybill.runtime.scratch import materialize

# Older service records are either irrelevant to a vehicle's condition or incorrectly dated.
HISTORY_DAYS = 90
FEATURES = "log1p(breakdowns), log1p(days_since_service), log1p(hauls), log1p(tonne_km)"


def build_vehicle_features(
    events: DataFrame, services: DataFrame, as_of: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Build per-vehicle features at ``as_of`` from service history and usage in the last horizon.

    Breakdowns are deduplicated by day, because the same one is sometimes logged twice.
    """
    age_days = micros_between("occurred_at", timestamp_literal(as_of)) / to_micros(DAY)
    records = _service_records_between(
        services, as_of - HISTORY_DAYS * DAY, as_of
    ).withColumn("age", age_days)
    history = records.groupBy("vehicle_id").agg(
        expr("count(DISTINCT if(kind = 'breakdown', ceil(age), NULL)) AS breakdowns"),
        expr("min(if(kind = 'service', age, NULL)) AS days_since_service"),
    )
    recent_hauls = hauls(
        events.filter(_in_time_range("received_at", as_of - horizon, as_of))
    )
    usage = recent_hauls.groupBy("vehicle_id").agg(
        expr("count(*) AS hauls"),
        expr(
            "double(sum(greatest(weight_kg, 0) * greatest(distance_km, 0)) / 1000) AS tonne_km"
        ),
    )
    vehicle_stats = history.join(usage, "vehicle_id", "full").fillna(
        HISTORY_DAYS, "days_since_service"
    )
    return vehicle_stats.fillna(0).selectExpr("*", f"array({FEATURES}) AS features")


def build_training_set(
    events: DataFrame, services: DataFrame, as_of: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return features one horizon before ``as_of``, with ``label`` true if a breakdown followed."""
    breakdowns = _service_records_between(services, as_of - horizon, as_of).filter(
        "kind = 'breakdown'"
    )
    labels = breakdowns.selectExpr("vehicle_id", "true AS label").distinct()
    past_features = build_vehicle_features(events, services, as_of - horizon, horizon)
    return past_features.join(labels, "vehicle_id", "left").fillna(False, "label")


def fit_breakdown_model(training_set: DataFrame) -> Column:
    """Fit a logistic regression and return a probability expression over the vehicle features."""
    training_set = materialize(training_set)
    labelled_count, positive_count = training_set.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    return FeatureSet(training_set, labelled_count, positive_count).probability()


def breakdown_risk(
    events: DataFrame, services: DataFrame, as_of: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return each vehicle's statistics and its ``breakdown_probability`` for the next horizon."""
    probability = fit_breakdown_model(
        build_training_set(events, services, as_of, horizon)
    )
    current_features = build_vehicle_features(events, services, as_of, horizon)
    return current_features.withColumn("breakdown_probability", probability).drop(
        "features"
    )


def _service_records_between(
    services: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    records = services.filter(
        _in_time_range("occurred_at", start, end) & isnotnull("vehicle_id")
    )
    return records.withColumn("kind", lower(trim("kind")))


def _in_time_range(time_column: str, start: datetime, end: datetime) -> Column:
    return (col(time_column) >= timestamp_literal(start)) & (
        col(time_column) < timestamp_literal(end)
    )
