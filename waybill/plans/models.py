"""Queries that fit a model to the tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import WEEK
from waybill.models import breakdowns, maintenance, predictions, risk_weights, zones
from waybill.plans.base import FEED_AS_OF, named_query
from waybill.schemas import (
    SHIPMENT_EVENTS,
    SHIPMENTS,
    VEHICLE_SERVICES,
    WAREHOUSE_HEALTH,
)
from waybill.sources.folders import read_table, read_tables

# By default, models train on shipments created before this cutoff and score the rest.
TRAINING_CUTOFF = datetime(2025, 3, 12, tzinfo=UTC)


@named_query
def violation_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of an SLA violation for each newly booked shipment."""
    return predictions.predict_violations(
        read_table(spark, data_dir, SHIPMENTS), cutoff
    )


@named_query
def delivery_hours_prediction(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict delivery hours for each newly booked shipment, improving on the sender's estimate."""
    return predictions.predict_delivery_hours(
        read_table(spark, data_dir, SHIPMENTS), cutoff
    )


@named_query
def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the SLA violation odds ratio for each manually weighted risk factor."""
    return risk_weights.odds_ratios(
        *read_tables(spark, data_dir, SHIPMENTS, WAREHOUSE_HEALTH)
    )


@named_query
def delivery_zones(
    spark: SparkSession, data_dir: str, *, count: int = zones.ZONES
) -> DataFrame:
    """Cluster actual delivery locations into compact service zones."""
    return zones.delivery_zones(read_table(spark, data_dir, SHIPMENT_EVENTS), count)


@named_query
def vehicle_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and unexplained delays per vehicle and flag those likely to need maintenance."""
    return maintenance.assess_vehicles(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def vehicle_breakdown_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FEED_AS_OF,
    horizon: timedelta = WEEK
) -> DataFrame:
    """Predict each vehicle's breakdown probability within ``horizon`` from the service history."""
    tables = read_tables(spark, data_dir, SHIPMENT_EVENTS, VEHICLE_SERVICES)
    return breakdowns.breakdown_risk(*tables, as_of, horizon)
