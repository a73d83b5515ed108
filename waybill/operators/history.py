"""Point-in-time daily snapshots and rule backtests over the event history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from waybill.functions.delays import (
    is_delayed_by_hours,
    is_delayed_by_status_or_hours,
    exceeds_grace_period,
)
from waybill.functions.grades import RISK_LEVELS
from waybill.functions.numbers import percent, rounded_percent
from waybill.functions.times import DAY, utc_date
from waybill.operators.risk import apply_rules, score_events, with_region_metrics
from waybill.operators.rows import aggregate_by, key_hash, union_by_name
from waybill.operators.shipments import filter_with_shipment_id, get_last_arrived_events
from waybill.operators.warehouses import (
    classify_bottlenecks,
    warehouse_metrics,
    with_capacity,
)
from waybill.runtime.scratch import materialize


def _daily_first_and_last_events(
    events: DataFrame, first_cols: list[str], last_cols: list[str]
) -> DataFrame:
    """Return ``first`` and ``last`` event structs per shipment and ``day``, sortable by arrival.

    This pre-aggregation limits downstream windows to one row per shipment and day.
    """
    return aggregate_by(
        filter_with_shipment_id(events),
        ["shipment_id", "day"],
        F.min(struct("ingest_seq", *first_cols)).alias("first"),
        F.max(struct("ingest_seq", *last_cols)).alias("last"),
    )


def daily_warehouse_health(events: DataFrame) -> DataFrame:
    """Compute warehouse health from each day's new shipments, as of the end of that day."""
    flagged = events.withColumns(
        {"day": utc_date("received_at"), "is_delayed": is_delayed_by_hours()}
    )
    booking_cols = ["warehouse_id", "created_at", "estimated_delivery_hours"]
    shipment_window = Window.partitionBy("_hash", "shipment_id")
    end_of_day_state = (
        _daily_first_and_last_events(flagged, booking_cols, ["is_delayed"])
        .withColumn("_hash", key_hash(["shipment_id"]))
        .withColumn("first", F.min("first").over(shipment_window))
        .withColumn("snapshot_date", utc_date("first.created_at"))
        .filter("day <= snapshot_date")
        .groupBy("_hash", "shipment_id")
        .agg(F.max(struct("last", "first", "snapshot_date")).alias("state"))
        .select("state.first.*", "state.last.is_delayed", "state.snapshot_date")
    )
    metrics = with_capacity(warehouse_metrics(end_of_day_state, "snapshot_date"))
    return classify_bottlenecks(metrics).select(
        "warehouse_id",
        "snapshot_date",
        "total_shipments",
        "delay_rate",
        "avg_processing_hours",
        "severity",
    )


def point_in_time_delay_rates(
    events: DataFrame, warehouse_health: DataFrame
) -> DataFrame:
    """Return the latest delay rate from an earlier day for each warehouse and ``day`` with events.

    If there is none, ``snapshot_date`` is null and the stored rate is used. The as-of lookup runs
    at warehouse-day grain, so the events themselves only need an equi-join.
    """
    warehouse_days = (
        events.filter("warehouse_id IS NOT NULL")
        .select("warehouse_id", utc_date("received_at").alias("day"))
        .distinct()
    )
    snapshots = daily_warehouse_health(events).selectExpr(
        "warehouse_id",
        "snapshot_date AS day",
        "struct(snapshot_date, delay_rate) AS snapshot",
    )
    # Sort each day before its own end-of-day snapshot, so it only sees earlier snapshots.
    as_of_window = Window.partitionBy("warehouse_id").orderBy(
        "day", isnotnull("snapshot")
    )
    return (
        union_by_name(warehouse_days, snapshots)
        .withColumn("newest", last("snapshot", ignorenulls=True).over(as_of_window))
        .filter("snapshot IS NULL")
        .join(
            warehouse_health.select("warehouse_id", "delay_rate"),
            "warehouse_id",
            "left",
        )
        .selectExpr(
            "warehouse_id",
            "day",
            "newest.snapshot_date",
            "coalesce(newest.delay_rate, delay_rate) AS delay_rate",
        )
    )


def score_as_of_arrival(
    events: DataFrame, warehouse_health: DataFrame, region_performance: DataFrame
) -> DataFrame:
    """Score each distinct event with the delay rate as of its arrival, assuming a daily refresh."""
    # Materialize the rates so Spark knows their size and can broadcast them if they are small.
    rates = materialize(point_in_time_delay_rates(events, warehouse_health))
    flagged = events.withColumns(
        {"day": utc_date("received_at"), "is_delayed": is_delayed_by_hours()}
    )
    enriched = flagged.join(rates, ["warehouse_id", "day"], "left")
    scored = apply_rules(with_region_metrics(enriched, region_performance))
    return scored.select(
        "ingest_seq",
        "warehouse_id",
        "snapshot_date",
        "delay_rate",
        "risk_score",
        "risk_level",
    ).distinct()


def status_backlog(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count shipments by status and region at the end of each day in an inclusive date range."""
    day = greatest(utc_date("received_at"), lit(start_date))
    received = events.withColumn("day", day).filter(col("day") <= end_date)
    shipment_window = Window.partitionBy(
        key_hash(["shipment_id"]), "shipment_id"
    ).orderBy("day")
    running_window = shipment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = _daily_first_and_last_events(received, ["region"], ["status"]).select(
        F.min("first").over(running_window)["region"].alias("region"),
        F.max("last").over(running_window)["status"].alias("status"),
        "day",
        coalesce(lead("day").over(shipment_window), lit(end_date + DAY)).alias("until"),
    )
    # Pre-aggregate identical intervals before exploding them into days.
    return (
        intervals.groupBy(*intervals.columns)
        .count()
        .selectExpr("explode(sequence(day, until - 1)) AS snapshot_date", "*")
        .groupBy("snapshot_date", "region", "status")
        .agg(F.sum("count").alias("shipment_count"))
    )


def backtest_risk_levels(
    events: DataFrame, warehouse_health: DataFrame, region_performance: DataFrame
) -> DataFrame:
    """Count eventual SLA violations by the risk level of each shipment's first in-transit event."""
    relevant = filter_with_shipment_id(events).filter(
        "status IN ('in_transit', 'delivered')"
    )
    in_transit_seq = expr("CASE WHEN status = 'in_transit' THEN ingest_seq END")
    delivered_seq = expr("CASE WHEN status = 'delivered' THEN ingest_seq END")
    outcomes = (
        score_events(relevant, warehouse_health, region_performance)
        .groupBy("shipment_id")
        .agg(
            min_by("risk_score", in_transit_seq).alias("risk_score"),
            max_by(exceeds_grace_period(), delivered_seq).alias("violated"),
            (F.min(in_transit_seq) < F.max(delivered_seq)).alias("scored_in_time"),
        )
        .filter("scored_in_time AND violated IS NOT NULL")
    )
    level_counts = outcomes.groupBy(
        RISK_LEVELS.grade("risk_score").alias("risk_level")
    ).agg(expr("count(*) AS shipment_count"), expr("count_if(violated) AS violations"))
    total_violations = F.sum("violations").over(Window.partitionBy())
    return level_counts.withColumns(
        {
            "violation_rate": percent("violations", "shipment_count"),
            "share_of_violations": percent("violations", total_violations),
        }
    )


def compare_delay_rules(events: DataFrame) -> DataFrame:
    """Compare the two delay definitions per region, using each shipment's last event."""
    flags = {
        "by_ingest": is_delayed_by_status_or_hours(),
        "by_rules": is_delayed_by_hours(),
        "delivered": col("status") == "delivered",
    }
    rate_conditions = {
        "ingest_on_time_rate": "NOT by_ingest",
        "rules_on_time_rate": "NOT by_rules",
        "delivered_rate": "delivered",
    }
    rates = [
        rounded_percent(count_if(expr(condition)), count("*")).alias(name)
        for name, condition in rate_conditions.items()
    ]
    return (
        get_last_arrived_events(events.withColumns(flags))
        .groupBy("region")
        .agg(
            expr("count(*) AS shipment_count"),
            expr("count_if(by_ingest) AS delayed_by_ingest"),
            expr("count_if(by_rules) AS delayed_by_rules"),
            expr("count_if(by_ingest != by_rules) AS disputed"),
            *rates,
        )
    )
