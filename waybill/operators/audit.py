"""Check that the stored tables are consistent with each other and with the current rules.

Each table is written by a separate job on its own schedule, so they drift apart when a job stalls
or a rule changes. The audit measures that drift, which tells an operator what to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from waybill.functions.delays import is_delayed_by_hours, exceeds_grace_period
from waybill.functions.grades import CRITICAL_RISK_SCORE, RISK_LEVELS
from waybill.functions.numbers import rounded_percent
from waybill.operators.alerts import open_alerts
from waybill.operators.rows import aggregate_by, union_by_name
from waybill.operators.shipments import filter_with_shipment_id

# Per check: a filter for the shipments in scope, and the condition that each must satisfy.
CHECKS = {
    "flag_matches_hours": ("known", "flag_is_right"),
    "shipment_has_metrics": ("known", "measured IS NOT NULL"),
    "metrics_have_shipment": ("measured IS NOT NULL", "known"),
    "metrics_are_current": ("known AND measured IS NOT NULL", "measured = outcome"),
    "shipment_has_risk": ("known", "assessed"),
    "risk_has_shipment": ("assessed", "known"),
    "level_matches_score": ("assessed", "level_is_right"),
    "violation_is_logged": ("violates", "times_logged > 0"),
    "logged_violation_holds": ("times_logged > 0", "violates"),
    "violation_is_logged_once": ("times_logged > 0", "times_logged = 1"),
    "critical_risk_has_alert": ("critical", "open_alerts > 0"),
    "risk_alert_still_holds": ("open_alerts > 0", "critical"),
}


def audit_tables(
    shipments: DataFrame,
    metrics: DataFrame,
    risk: DataFrame,
    violations: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Return one row per check, with the counts of ``checked`` and ``failed`` shipments.

    The five tables are unioned and aggregated by shipment in a single shuffle.
    """
    outcome = struct("status", "actual_delivery_hours", "is_delayed")
    risk_alerts = open_alerts(alerts).filter("alert_type = 'critical_risk'")
    check_inputs = union_by_name(
        shipments.select(
            "shipment_id",
            lit(True).alias("known"),
            outcome.alias("outcome"),
            (col("is_delayed") == is_delayed_by_hours()).alias("flag_is_right"),
            exceeds_grace_period().alias("violates"),
        ),
        metrics.select("shipment_id", outcome.alias("measured")),
        risk.select(
            "shipment_id",
            lit(True).alias("assessed"),
            (col("risk_level") == RISK_LEVELS.grade("risk_score")).alias(
                "level_is_right"
            ),
            (col("risk_score") >= CRITICAL_RISK_SCORE).alias("critical"),
        ),
        violations.selectExpr("shipment_id", "1 AS times_logged"),
        filter_with_shipment_id(risk_alerts).selectExpr(
            "shipment_id", "1 AS open_alerts"
        ),
    )
    aggregations = [
        (F.sum if name in ("times_logged", "open_alerts") else F.max)(name).alias(name)
        for name in check_inputs.columns[1:]
    ]
    count_exprs = ", ".join(
        f"'{name}', count_if({scope}), count_if(({scope}) AND ({condition}) IS NOT TRUE)"
        for name, (scope, condition) in CHECKS.items()
    )
    return (
        aggregate_by(check_inputs, ["shipment_id"], *aggregations)
        .selectExpr(
            f"stack({len(CHECKS)}, {count_exprs}) AS (check_name, checked, failed)"
        )
        .withColumn("failure_rate", rounded_percent("failed", "checked"))
    )
