"""Explicit schemas for the feeds and tables. Schema inference is never used."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Ingest sequence numbers of the first and last event merged into a row. Null is treated as oldest.
SEQUENCE_COLUMNS = {"first_seq": "bigint", "last_seq": "bigint"}


class DatePartitioning(NamedTuple):
    """Names of a timestamp column and the partition column that holds its UTC date."""

    time: str
    date: str


BY_EVENT_DATE = DatePartitioning("event_timestamp", "event_date")
BY_CREATION_DATE = DatePartitioning("created_at", "created_date")
BY_WINDOW_DATE = DatePartitioning("window_start", "window_date")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partitioning and upsert behavior.

    Attributes:
        columns: Column names and their Spark SQL types, in order.
        key: Primary key columns. Empty for append-only logs.
        fixed: Insert-only columns, which later upserts do not update.
        dated_by: Date partitioning used when the table is stored as files.
        sequenced: Whether upserts are ordered by ``SEQUENCE_COLUMNS`` instead of write order. If
            so, the earliest event sets the fixed columns and the latest event sets the rest.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    dated_by: DatePartitioning | None = None
    sequenced: bool = False

    @classmethod
    def of(cls, name: str, df: DataFrame) -> "TableSpec":
        """Build a spec from the schema of a derived DataFrame, such as a dashboard panel."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def stored(self) -> "TableSpec":
        """The storage spec, including any sequence columns needed for upserts."""
        sequence_columns = SEQUENCE_COLUMNS if self.sequenced else {}
        return replace(self, columns={**self.columns, **sequence_columns})

    def narrowed(self, column_names: Sequence[str]) -> "TableSpec":
        """Return a spec with only the given columns, which must include the key."""
        return replace(
            self, columns={name: self.columns[name] for name in column_names}
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        if self.sequenced and (missing_columns := SEQUENCE_COLUMNS.keys() - df.columns):
            df = df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {col}" for col, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {nulls} WHERE false")


STATUSES = ("created", "in_transit", "delayed", "delivered")

# Fields of a shipment tracking event.
EVENT_FIELDS = {
    "shipment_id": "string",
    "vehicle_id": "string",
    "warehouse_id": "string",
    "region": "string",
    "latitude": "double",
    "longitude": "double",
    "status": "string",
    "weight_kg": "decimal(10,2)",
    "distance_km": "decimal(10,2)",
    "created_at": "timestamp",
    "estimated_delivery_hours": "int",
    "actual_delivery_hours": "int",
    "event_timestamp": "timestamp",
}
REQUIRED_FIELDS = ("shipment_id", "vehicle_id", "status")

# Wide enough for the difference of any two 32-bit hour values.
HOURS_TYPE = "decimal(12,2)"
PERCENT_TYPE = "decimal(5,2)"

# Feeds

SHIPMENT_MESSAGES = TableSpec(
    "shipment_messages",
    {
        "message_seq": "bigint",
        "message_key": "string",
        "payload": "string",
        "received_at": "timestamp",
    },
)

SHIPMENT_EVENTS = TableSpec(
    "shipment_events",
    {"ingest_seq": "bigint", **EVENT_FIELDS, "received_at": "timestamp"},
)

VEHICLE_SERVICES = TableSpec(
    "vehicle_services",
    {
        "service_id": "bigint",
        "vehicle_id": "string",
        "occurred_at": "timestamp",
        "kind": "string",
    },
)

# Current state, snapshots and analysis results

SHIPMENTS = TableSpec(
    "shipments",
    {**EVENT_FIELDS, "is_delayed": "boolean", "processed_at": "timestamp"},
    key=("shipment_id",),
    fixed=(
        "vehicle_id",
        "warehouse_id",
        "region",
        "latitude",
        "longitude",
        "weight_kg",
        "distance_km",
        "created_at",
        "estimated_delivery_hours",
        "event_timestamp",
    ),
    dated_by=BY_CREATION_DATE,
    sequenced=True,
)

DELIVERY_METRICS = TableSpec(
    "delivery_metrics",
    {
        "shipment_id": "string",
        "region": "string",
        "status": "string",
        "estimated_delivery_hours": "int",
        "actual_delivery_hours": "int",
        "delay_hours": HOURS_TYPE,
        "is_delayed": "boolean",
        "on_time": "boolean",
        "processed_at": "timestamp",
    },
    key=("shipment_id",),
    fixed=("region", "estimated_delivery_hours"),
)

SHIPMENT_RISK = TableSpec(
    "shipment_risk",
    {
        "shipment_id": "string",
        "risk_score": "int",
        "risk_level": "string",
        "reason": "string",
        "rules_triggered": "array<string>",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("shipment_id",),
    fixed=("created_at",),
    dated_by=BY_CREATION_DATE,
    sequenced=True,
)

WAREHOUSE_HEALTH = TableSpec(
    "warehouse_health",
    {
        "warehouse_id": "string",
        "bottleneck": "boolean",
        "severity": "string",
        "reason": "string",
        "avg_processing_hours": HOURS_TYPE,
        "delay_rate": PERCENT_TYPE,
        "total_shipments": "bigint",
        "capacity": "int",
        "volume_ratio": "decimal(18,2)",
        "last_checked": "timestamp",
    },
    key=("warehouse_id",),
    fixed=("capacity",),
)

# Baseline rate and comparison time for a region's trend. Null when read from older files.
TREND_BASELINE_COLUMNS = {"previous_rate": PERCENT_TYPE, "compared_at": "timestamp"}

REGION_PERFORMANCE = TableSpec(
    "region_performance",
    {
        "region": "string",
        "total_shipments": "bigint",
        "delivered": "bigint",
        "delayed": "bigint",
        "in_transit": "bigint",
        "on_time_rate": PERCENT_TYPE,
        "avg_delivery_hours": HOURS_TYPE,
        "trend": "string",
        "calculated_at": "timestamp",
        **TREND_BASELINE_COLUMNS,
    },
    key=("region",),
)

SLA_VIOLATIONS = TableSpec(
    "sla_violations",
    {
        "violation_id": "bigint",
        "shipment_id": "string",
        "warehouse_id": "string",
        "region": "string",
        "estimated_hours": "int",
        "actual_hours": "int",
        "violation_hours": HOURS_TYPE,
        "severity": "string",
        "created_at": "timestamp",
    },
    key=("violation_id",),
)

ALERTS = TableSpec(
    "alerts",
    {
        "alert_id": "bigint",
        "alert_type": "string",
        "severity": "string",
        "message": "string",
        "shipment_id": "string",
        "warehouse_id": "string",
        "region": "string",
        "created_at": "timestamp",
        "resolved": "boolean",
        "resolved_at": "timestamp",
    },
    key=("alert_id",),
)

EXECUTIVE_SNAPSHOTS = TableSpec(
    "executive_snapshots",
    {
        "total_shipments": "bigint",
        "delayed_shipments": "bigint",
        "on_time_rate": PERCENT_TYPE,
        "critical_risk_shipments": "bigint",
        "bottleneck_warehouses": "bigint",
        "worst_region": "string",
        "top_warehouse": "string",
        "sla_violations": "bigint",
        "active_alerts": "bigint",
        "calculated_at": "timestamp",
    },
    key=("calculated_at",),
)

# Ingestion outputs

# The log extends the event schema by one column, so any reader of events can also read it.
EVENT_LOG = TableSpec(
    SHIPMENT_EVENTS.name,
    {**SHIPMENT_EVENTS.columns, "is_delayed": "boolean"},
    dated_by=BY_EVENT_DATE,
)

QUARANTINE = TableSpec(
    "quarantine", {**SHIPMENT_MESSAGES.columns, "failed_fields": "string"}
)

ROUTE_PERFORMANCE = TableSpec(
    "route_performance",
    {
        "region": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "total_shipments": "bigint",
        "delayed_shipments": "bigint",
        "delivered_shipments": "bigint",
        "avg_delivery_hours": HOURS_TYPE,
        "avg_distance_km": "decimal(10,2)",
        "on_time_rate": PERCENT_TYPE,
        # Sums and counts let a window's averages be recomputed exactly when a late event arrives.
        "hours_sum": "bigint",
        "hours_count": "bigint",
        "distance_sum": "decimal(20,2)",
        "distance_count": "bigint",
    },
    key=("region", "window_start"),
    dated_by=BY_WINDOW_DATE,
)

CORE_TABLES = (
    SHIPMENT_MESSAGES,
    SHIPMENT_EVENTS,
    VEHICLE_SERVICES,
    SHIPMENTS,
    DELIVERY_METRICS,
    SHIPMENT_RISK,
    WAREHOUSE_HEALTH,
    REGION_PERFORMANCE,
    SLA_VIOLATIONS,
    ALERTS,
    EXECUTIVE_SNAPSHOTS,
    QUARANTINE,
    ROUTE_PERFORMANCE,
)
