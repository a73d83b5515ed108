"""Queries for delay risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import register_functions, register_view
from waybill.functions.columns import fill_unknown
from waybill.operators import history, risk
from waybill.plans.base import STORED_AS_OF, named_query
from waybill.schemas import (
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENT_RISK,
    SHIPMENTS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.folders import open_existing_store, read_table, read_tables

SCORING_TABLES = (SHIPMENT_EVENTS, WAREHOUSE_HEALTH, REGION_PERFORMANCE)


@named_query
def risk_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot metrics used to score each event, to help explain its score."""
    return risk.risk_context(*read_tables(spark, data_dir, *SCORING_TABLES)).select(
        "ingest_seq",
        "shipment_id",
        "warehouse_id",
        "delay_rate",
        "region",
        "region_volume",
        "region_rate",
    )


@named_query
def event_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[risk.RiskRule] = risk.DEFAULT_RULES,
) -> DataFrame:
    """Score each event's delay risk using weighted rules and the stored snapshots."""
    scored_df = risk.score_events(*read_tables(spark, data_dir, *SCORING_TABLES), rules)
    return scored_df.select(
        "ingest_seq", fill_unknown("shipment_id"), "risk_score", "risk_level", "reason"
    )


@named_query
def static_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shipment with SQL functions, using the three snapshot-independent rules."""
    register_functions(spark)
    score_expr = "calculate_risk_score(distance_km, status, estimated_delivery_hours, is_delayed)"
    scored_df = read_table(spark, data_dir, SHIPMENTS).selectExpr(
        "shipment_id", f"{score_expr} AS risk_score"
    )
    return scored_df.selectExpr("*", "get_risk_level(risk_score) AS risk_level")


@named_query
def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored assessments per risk level, also offered as the view ``v_risk_distribution``."""
    return register_view(
        open_existing_store(spark, data_dir), "v_risk_distribution", STORED_AS_OF
    )


@named_query
def high_risk_shipments(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the highest-risk shipments with their region and warehouse."""
    return risk.top_risk_shipments(
        *read_tables(spark, data_dir, SHIPMENT_RISK, SHIPMENTS), limit
    )


@named_query
def point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical events against the daily warehouse snapshot as of their arrival."""
    return history.score_as_of_arrival(*read_tables(spark, data_dir, *SCORING_TABLES))


@named_query
def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well in-transit risk levels predicted SLA violations at delivery."""
    return history.backtest_risk_levels(*read_tables(spark, data_dir, *SCORING_TABLES))


@named_query
def delay_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two delay definitions and the three on-time rates used in the reports."""
    return history.compare_delay_rules(read_table(spark, data_dir, SHIPMENT_EVENTS))
