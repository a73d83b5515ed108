"""Delay risk scoring: weighted rules, scores, risk levels and reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from waybill.functions.columns import fill_template, join_reasons
from waybill.functions.delays import is_delayed_by_hours
from waybill.functions.grades import HIGH_RISK_SCORE, RISK_LEVELS, severity_rank
from waybill.functions.times import timestamp_literal
from waybill.operators.rows import top_n
from waybill.operators.shipments import get_last_arrived_events
from waybill.schemas import SHIPMENT_RISK

MAX_RISK_SCORE = 100
NO_RISK = "No risk factors detected"

# Event fields required by the default rules.
RULE_INPUTS = (
    "warehouse_id",
    "region",
    "status",
    "distance_km",
    "estimated_delivery_hours",
    "actual_delivery_hours",
)


@dataclass(frozen=True)
class RiskRule:
    """A rule that adds ``points`` to rows matching ``condition``. Null is treated as false.

    Attributes:
        condition: A Column or SQL expression over the columns returned by ``risk_context``.
        label: A Column, or a template in which ``{name}`` is replaced by that column's value.
    """

    condition: Column | str
    points: int
    label: Column | str

    def fires(self) -> Column:
        return (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )

    def text(self) -> Column:
        return fill_template(self.label) if isinstance(self.label, str) else self.label


# Default rules, with their points and report labels.
LONG_HAUL = RiskRule(
    "distance_km > 1000 AND status = 'in_transit'",
    30,
    "Long-distance shipment in transit",
)
WAREHOUSE_HISTORY = RiskRule(
    "delay_rate > 20", 25, "Warehouse {warehouse_id} delay rate {delay_rate}%"
)
REGION_VOLUME = RiskRule(
    "lower(region) = 'north' AND region_volume > 100", 20, "High volume in north region"
)
ALREADY_DELAYED = RiskRule("is_delayed", 35, "Shipment already delayed")
UNREALISTIC_SLA = RiskRule(
    "estimated_delivery_hours < 5 AND distance_km > 800",
    25,
    "Unrealistic SLA (short time, long distance)",
)
DEFAULT_RULES = (
    LONG_HAUL,
    WAREHOUSE_HISTORY,
    REGION_VOLUME,
    ALREADY_DELAYED,
    UNREALISTIC_SLA,
)

# Rules that do not depend on a snapshot table.
STATIC_RULES = (LONG_HAUL, ALREADY_DELAYED, UNREALISTIC_SLA)


def with_region_metrics(events: DataFrame, region_performance: DataFrame) -> DataFrame:
    """Add region volume and on-time rate to each event, joining on the lowercased region name."""
    regions = region_performance.selectExpr(
        "region AS _region",
        "total_shipments AS region_volume",
        "on_time_rate AS region_rate",
    )
    return events.join(regions, expr("lower(region) = _region"), "left").drop("_region")


def risk_context(
    events: DataFrame, warehouse_health: DataFrame, region_performance: DataFrame
) -> DataFrame:
    """Enrich events with ``is_delayed``, the warehouse ``delay_rate`` and region metrics.

    Spark broadcasts the snapshots as long as they are below the auto-broadcast join threshold.
    """
    delay_rates = warehouse_health.select("warehouse_id", "delay_rate")
    flagged = events.withColumn("is_delayed", is_delayed_by_hours())
    return with_region_metrics(
        flagged.join(delay_rates, "warehouse_id", "left"), region_performance
    )


def apply_rules(
    context: DataFrame, rules: Sequence[RiskRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``risk_score``, ``risk_level``, ``reason`` and ``rules_triggered``, in rule order."""
    rule_conditions = [(rule.fires(), rule) for rule in rules]
    points = [
        when(condition, rule.points).otherwise(0) for condition, rule in rule_conditions
    ]
    labels = [when(condition, rule.text()) for condition, rule in rule_conditions]
    # Unlike array_compact, concatenating empty or single-element arrays supports codegen.
    empty_array = array().cast("array<string>")
    label_arrays = [
        when(isnotnull(label), array(label)).otherwise(empty_array) for label in labels
    ]
    score = least(sum(points, lit(0)), lit(MAX_RISK_SCORE))
    return context.withColumn("risk_score", score).withColumns(
        {
            "risk_level": RISK_LEVELS.grade("risk_score"),
            "reason": join_reasons(*labels, otherwise=NO_RISK),
            "rules_triggered": concat(empty_array, *label_arrays),
        }
    )


def score_events(
    events: DataFrame,
    warehouse_health: DataFrame,
    region_performance: DataFrame,
    rules: Sequence[RiskRule] = DEFAULT_RULES,
) -> DataFrame:
    """Score each event independently against the warehouse and region snapshots."""
    return apply_rules(
        risk_context(events, warehouse_health, region_performance), rules
    )


def risk_updates(
    events: DataFrame,
    warehouse_health: DataFrame,
    region_performance: DataFrame,
    as_of: datetime | Column,
    order_by: str = "ingest_seq",
    rules: Sequence[RiskRule] = DEFAULT_RULES,
) -> DataFrame:
    """Score each shipment's last event and return the rows to upsert into the risk table."""
    scored = score_events(
        get_last_arrived_events(events, order_by),
        warehouse_health,
        region_performance,
        rules,
    )
    return as_assessments(scored.withColumn("last_seq", col(order_by)), as_of)


def as_assessments(scored: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add audit timestamps and conform scored shipments to the risk table schema."""
    as_of_ts = timestamp_literal(as_of)
    return SHIPMENT_RISK.stored.conform(
        scored.withColumns({"created_at": as_of_ts, "updated_at": as_of_ts})
    )


def count_by_level(risk: DataFrame) -> DataFrame:
    """Count stored assessments per risk level, most severe first."""
    counts = risk.groupBy("risk_level").agg(count("*").alias("shipment_count"))
    ranked = counts.withColumn("severity_rank", severity_rank("risk_level"))
    return ranked.orderBy("severity_rank", "risk_level")


def top_risk_shipments(
    risk: DataFrame,
    shipments: DataFrame,
    limit: int = 20,
    min_score: int = HIGH_RISK_SCORE,
) -> DataFrame:
    """Return the highest-risk shipments, with their region and warehouse where available."""
    high_risk = risk.filter(col("risk_score") >= min_score)
    top_risk = top_n(high_risk, limit, desc("risk_score"), "shipment_id")
    # Semi join on the few selected IDs first to avoid shuffling the shipments table.
    locations = shipments.select("shipment_id", "region", "warehouse_id").join(
        top_risk, "shipment_id", "left_semi"
    )
    return top_risk.join(locations, "shipment_id", "left").select(
        "shipment_id",
        "risk_score",
        "risk_level",
        "reason",
        "region",
        "warehouse_id",
        "row_rank",
    )
