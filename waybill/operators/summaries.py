"""Multi-grain rollups: drill-down subtotals, percentiles and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from waybill.functions.columns import fill_unknown
from waybill.functions.grades import CRITICAL_RISK_SCORE
from waybill.functions.numbers import rounded_percent
from waybill.functions.times import utc_date
from waybill.operators.alerts import open_alerts
from waybill.operators.rows import union_by_name
from waybill.operators.shipments import get_last_arrived_events
from waybill.schemas import TableSpec

PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

ACTIVITY_SKETCHES = TableSpec(
    "activity_sketches",
    {
        "region": "string",
        "received_date": "date",
        "event_count": "bigint",
        "shipments": "binary",
        "vehicles": "binary",
    },
    key=("region", "received_date"),
)


def rollup_by_grain(
    df: DataFrame, grains: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Compute a grand total and hierarchical subtotals, labelling each row with its ``grain``.

    ``grains`` maps each grain name to the grouping column it adds. Unlike a plain rollup, this
    returns the ``total`` row even for empty input. Aggregates must ignore an all-null row.
    """
    group_columns = list(grains.values())
    placeholder_row = df.sparkSession.sql("SELECT true AS _blank")
    grain_names = lit(["total", *grains])
    grain = grain_names[len(group_columns) - bit_count(grouping_id())].alias("grain")
    rolled_up = (
        union_by_name(df, placeholder_row)
        .rollup(*group_columns)
        .agg(grain, expr("count_if(_blank IS NULL) AS _rows"), *aggregates)
        .filter("grain = 'total' OR _rows > 0")
    )
    return rolled_up.select("grain", *rolled_up.drop("grain", "_rows").columns)


def _sum_or_zero(name: str) -> Column:
    return expr(f"zeroifnull(sum({name})) AS {name}")


def drill_down(
    shipments: DataFrame, risk: DataFrame, violations: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Roll up shipment, risk, violation and alert counts by region, warehouse and day."""
    flag_sources = {
        "critical_risk": risk.filter(col("risk_score") >= CRITICAL_RISK_SCORE),
        "violating": violations,
        "alerted": open_alerts(alerts),
    }
    # Pre-aggregate the three sources to one row of flags per shipment: one join, with no fan-out.
    flags = (
        union_by_name(
            *(
                df.selectExpr("shipment_id", f"1 AS {name}")
                for name, df in flag_sources.items()
            )
        )
        .groupBy("shipment_id")
        .agg(*(F.max(name).alias(name) for name in flag_sources))
    )
    daily_counts = (
        shipments.join(flags, "shipment_id", "left")
        .groupBy("region", "warehouse_id", utc_date("created_at").alias("created_date"))
        .agg(
            expr("count(*) AS total_shipments"),
            expr("count_if(is_delayed) AS delayed"),
            expr("count_if(NOT is_delayed) AS on_time"),
            *map(_sum_or_zero, flag_sources),
        )
    )
    grains = {"region": "region", "warehouse": "warehouse_id", "day": "created_date"}
    count_columns = ("total_shipments", "delayed", "on_time", *flag_sources)
    return (
        rollup_by_grain(daily_counts, grains, *map(_sum_or_zero, count_columns))
        .withColumn("on_time", rounded_percent("on_time", "total_shipments"))
        .withColumnRenamed("on_time", "on_time_rate")
    )


def delivery_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the last reported delivery hours, per warehouse and overall."""
    deliveries = events.filter(
        "status = 'delivered' AND actual_delivery_hours IS NOT NULL"
    )
    delivery_hours = get_last_arrived_events(deliveries).select(
        fill_unknown("warehouse_id"), "actual_delivery_hours"
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    rolled_up = rollup_by_grain(
        delivery_hours,
        {"warehouse": "warehouse_id"},
        count("actual_delivery_hours").alias("shipment_count"),
        percentile_approx(
            "actual_delivery_hours", quantiles, PERCENTILE_ACCURACY
        ).alias("hours"),
    )
    percentile_exprs = [
        f"hours[{index}] AS p{pct}_hours" for index, pct in enumerate(PERCENTILES)
    ]
    return rolled_up.selectExpr(
        "grain", "warehouse_id", "shipment_count", *percentile_exprs
    )


def activity_sketches(events: DataFrame) -> DataFrame:
    """Compute event counts and HyperLogLog sketches of IDs per region and arrival date."""

    def build_sketch(name: str) -> Column:
        # Hash IDs first because the sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)

    return events.groupBy("region", utc_date("received_at").alias("received_date")).agg(
        count("*").alias("event_count"),
        build_sketch("shipment_id").alias("shipments"),
        build_sketch("vehicle_id").alias("vehicles"),
    )


def active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct shipments and vehicles per region and day, per region and overall."""

    def estimate_distinct(name: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself
        # so that the estimate depends only on the set of IDs.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"active_{name}")

    return rollup_by_grain(
        sketches,
        {"region": "region", "day": "received_date"},
        _sum_or_zero("event_count"),
        estimate_distinct("shipments"),
        estimate_distinct("vehicles"),
    )
