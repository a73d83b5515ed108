"""Jobs that build the management reports and the executive snapshot."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from waybill.operators import executive, listings
from waybill.operators.alerts import get_latest_open_alerts
from waybill.operators.regions import rank_by_on_time_rate
from waybill.operators.rows import union_by_name
from waybill.runtime.concurrency import run_concurrently
from waybill.schemas import (
    ALERTS,
    EXECUTIVE_SNAPSHOTS,
    REGION_PERFORMANCE,
    SHIPMENT_RISK,
    SHIPMENTS,
    SLA_VIOLATIONS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.exports import export_csv, read_csv
from waybill.sources.store import Store


class Report(NamedTuple):
    """A report's rows and the key column whose min and max appear in the export summary."""

    name: str
    rows: DataFrame
    key: str


def build_management_reports(store: Store, as_of: datetime) -> list[Report]:
    shipments = store.read(SHIPMENTS)
    return [
        Report("daily", listings.recently_reported(shipments, as_of), "shipment_id"),
        Report(
            "daily_brief",
            listings.preview_recent_shipments(shipments, as_of),
            "shipment_id",
        ),
        Report("delays", listings.recently_delayed(shipments, as_of), "shipment_id"),
        Report("warehouse", store.read(WAREHOUSE_HEALTH), "warehouse_id"),
        Report(
            "regional", rank_by_on_time_rate(store.read(REGION_PERFORMANCE)), "region"
        ),
        Report("executive", get_latest_open_alerts(store.read(ALERTS)), "alert_type"),
    ]


def export_reports(store: Store, output_dir: str, as_of: datetime) -> DataFrame:
    """Export each report as CSV under ``output_dir``, then read it back and return a summary."""

    def export_report(report: Report) -> DataFrame:
        df = report.rows.drop("row_rank")
        csv_df = read_csv(
            store.spark, export_csv(df, f"{output_dir}/{report.name}"), df.schema
        )
        return csv_df.selectExpr(
            f"'{report.name}' AS report",
            "count(*) AS row_count",
            f"min({report.key}) AS min_key",
            f"max({report.key}) AS max_key",
        )

    tasks = [
        partial(export_report, report)
        for report in build_management_reports(store, as_of)
    ]
    return union_by_name(*run_concurrently(store.spark, tasks))


def compute_kpis(store: Store, as_of: datetime) -> DataFrame:
    tables = map(
        store.read, (SHIPMENTS, SHIPMENT_RISK, WAREHOUSE_HEALTH, SLA_VIOLATIONS)
    )
    return executive.dashboard_kpis(*tables, as_of)


def build_current_snapshot(store: Store, as_of: datetime) -> DataFrame:
    tables = map(store.read, (WAREHOUSE_HEALTH, REGION_PERFORMANCE, ALERTS))
    return executive.snapshot(compute_kpis(store, as_of), *tables, as_of)


def record_snapshot(store: Store, as_of: datetime) -> DataFrame:
    """Upsert the executive snapshot for ``as_of`` into the history and return the latest one."""
    store.upsert(EXECUTIVE_SNAPSHOTS, build_current_snapshot(store, as_of))
    return executive.get_latest_snapshot(store.read(EXECUTIVE_SNAPSHOTS))
