"""Delivery delay metrics, with one row per shipment."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from waybill.functions.delays import is_delayed_by_status_or_hours, overrun_hours
from waybill.functions.times import timestamp_literal
from waybill.operators.rows import first_per_key
from waybill.operators.shipments import filter_with_shipment_id
from waybill.schemas import DELIVERY_METRICS

REFRESHED_COLUMNS = (
    "status",
    "actual_delivery_hours",
    "delay_hours",
    "is_delayed",
    "on_time",
)


def metric_rows(flagged: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Convert shipments or events with an ``is_delayed`` flag to rows of the metrics table."""
    derived_cols = {
        "delay_hours": overrun_hours(),
        "on_time": ~col("is_delayed"),
        "processed_at": timestamp_literal(as_of),
    }
    return DELIVERY_METRICS.conform(flagged.withColumns(derived_cols))


def outcome_reports(events: DataFrame) -> DataFrame:
    return filter_with_shipment_id(events).filter("status IN ('delivered', 'delayed')")


def first_outcome_metrics(
    events: DataFrame, as_of: datetime | Column, order_by: str = "ingest_seq"
) -> DataFrame:
    """Compute metrics from each shipment's first event with a delivered or delayed status."""
    first_events = first_per_key(
        outcome_reports(events), DELIVERY_METRICS.key, order_by
    )
    return metric_rows(
        first_events.withColumn("is_delayed", is_delayed_by_status_or_hours()), as_of
    )


def missing_metrics(
    shipments: DataFrame, metrics: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute metrics for shipments of any status that are not yet in the metrics table."""
    return metric_rows(shipments.join(metrics, "shipment_id", "left_anti"), as_of)


def refreshed_metrics(
    shipments: DataFrame, metrics: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the full metrics table after upserting the shipments, with each row's ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. An existing row keeps its region and
    estimate, and its ``processed_at`` is updated only if another column changed.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select("shipment_id", struct(*df.columns[1:]).alias(alias))

    def build_merge_expr(name: str) -> str:
        condition = (
            "= 'inserted'" if name in DELIVERY_METRICS.fixed else "!= 'unchanged'"
        )
        return f"if(outcome {condition}, fresh.{name}, stored.{name}) AS {name}"

    stored = pack_values(DELIVERY_METRICS.conform(metrics), "stored")
    fresh = pack_values(metric_rows(shipments, as_of), "fresh")
    is_unchanged = " AND ".join(
        f"stored.{name} <=> fresh.{name}" for name in REFRESHED_COLUMNS
    )
    outcome = f"""CASE WHEN stored IS NULL THEN 'inserted'
                       WHEN fresh IS NULL OR ({is_unchanged}) THEN 'unchanged'
                       ELSE 'updated' END"""
    join_key, *value_cols = DELIVERY_METRICS.columns
    return (
        stored.join(fresh, join_key, "full")
        .withColumn("outcome", expr(outcome))
        .selectExpr(join_key, *map(build_merge_expr, value_cols), "outcome")
    )
