"""Network-wide executive KPIs, aggregated from several tables into a single row."""

from datetime import datetime
from string import capwords

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, min_by, struct, to_json

from waybill.functions.times import timestamp_literal
from waybill.operators import kpis
from waybill.operators.alerts import get_latest_open_alerts
from waybill.operators.rows import cross_join_all, union_by_name
from waybill.schemas import EXECUTIVE_SNAPSHOTS


def portal_kpis(
    shipments: DataFrame, violations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the portal KPIs. With no shipments, the delayed count and on-time rate are null."""
    kpi_df = cross_join_all(
        kpis.shipment_totals(shipments), kpis.recent_violation_count(violations, as_of)
    )
    return kpi_df.selectExpr(
        "total_shipments",
        "if(total_shipments > 0, delayed, NULL) AS delayed_shipments",
        "on_time_rate",
        "sla_violations AS sla_violations_24h",
    )


def dashboard_kpis(
    shipments: DataFrame,
    risk: DataFrame,
    warehouse_health: DataFrame,
    violations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute the six dashboard KPIs. Each defaults to 0 when there is no data."""
    return cross_join_all(
        kpis.shipment_totals(shipments).selectExpr(
            "total_shipments", "delayed", "zeroifnull(on_time_rate) AS on_time_rate"
        ),
        kpis.critical_risk_count(risk),
        kpis.bottleneck_count(warehouse_health),
        kpis.recent_violation_count(violations, as_of),
    )


def with_summary_json(kpi_df: DataFrame) -> DataFrame:
    """Add ``summary_json``, containing all KPIs as one JSON object."""
    cast_df = kpi_df.withColumn("on_time_rate", col("on_time_rate").cast("double"))
    return cast_df.withColumn("summary_json", to_json(struct(*kpi_df.columns)))


def snapshot(
    kpi_df: DataFrame,
    warehouse_health: DataFrame,
    region_performance: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Combine the KPIs with the open alert count, worst region and least delayed warehouse."""

    def argmin(
        df: DataFrame, rate_col: str, key_col: str, output_col: str
    ) -> DataFrame:
        non_null = df.filter(isnotnull(rate_col))
        return non_null.agg(
            min_by(key_col, struct(rate_col, key_col)).alias(output_col)
        )

    row = cross_join_all(
        kpi_df,
        argmin(region_performance, "on_time_rate", "region", "worst_region"),
        argmin(warehouse_health, "delay_rate", "warehouse_id", "top_warehouse"),
        kpis.active_alert_count(alerts),
    ).withColumnsRenamed(
        {
            "delayed": "delayed_shipments",
            "critical_risk": "critical_risk_shipments",
            "bottlenecks": "bottleneck_warehouses",
        }
    )
    return EXECUTIVE_SNAPSHOTS.conform(
        row.withColumn("calculated_at", timestamp_literal(as_of))
    )


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    return history.orderBy(desc("calculated_at")).limit(1)


def summary_lines(kpi_df: DataFrame) -> DataFrame:
    """Unpivot a KPI row into numbered lines, each with a readable ``label`` and its ``content``."""
    line_exprs = [
        f"{line_no}, '{capwords(name.replace('_', ' '))}', string({name})"
        for line_no, name in enumerate(kpi_df.columns, start=1)
    ]
    stack_expr = f"stack({len(line_exprs)}, {', '.join(line_exprs)})"
    return kpi_df.selectExpr(f"{stack_expr} AS (line_no, label, content)")


def report_lines(snapshot_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build the executive report: a KPI ``summary`` section, then the latest open ``alerts``."""
    summary = summary_lines(snapshot_df.drop("calculated_at"))
    return union_by_name(
        summary.selectExpr("'summary' AS section", "*"),
        get_latest_open_alerts(alerts).selectExpr(
            "'alerts' AS section",
            "row_rank AS line_no",
            "alert_type AS label",
            "message AS content",
            "severity",
            "created_at",
        ),
    )
