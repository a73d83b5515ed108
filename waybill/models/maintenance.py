"""Flag vehicles that probably need maintenance.

No service records are required, so the signal is indirect: a vehicle's hauls are delayed more
often than their routes, loads and delivery estimates predict. Heavy usage lowers the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    format_string,
    min_by,
    percentile_approx,
    struct,
    when,
)

from waybill.functions.delays import is_delayed_by_status_or_hours
from waybill.functions.grades import ThresholdScale
from waybill.models.features import build_feature_set
from waybill.operators.rows import aggregate_by
from waybill.operators.shipments import filter_with_shipment_id
from waybill.runtime.scratch import materialize

# Severity by the z-score of a vehicle's delay count against its expected count. The lowest
# threshold has a false positive rate of about 1%.
EVIDENCE_SEVERITY = ThresholdScale(
    ((4.0, "Critical"), (3.0, "High"), (2.33, "Medium")), "Low"
)

# Vehicles above this percentile of tonne-kilometres get this much added to their z-score.
HEAVY_USAGE_PERCENTILE = 0.9
HEAVY_USAGE_EVIDENCE = 0.5


def hauls(events: DataFrame) -> DataFrame:
    """Return one row per vehicle and shipment, marked ``delayed`` if any of its events was."""
    booking = struct(
        "warehouse_id", "region", "weight_kg", "distance_km", "estimated_delivery_hours"
    )
    return aggregate_by(
        filter_with_shipment_id(events).filter("vehicle_id IS NOT NULL"),
        ["vehicle_id", "shipment_id"],
        min_by(booking, "ingest_seq").alias("booking"),
        bool_or(is_delayed_by_status_or_hours()).alias("delayed"),
    ).select("vehicle_id", "booking.*", "delayed")


def assess_vehicles(events: DataFrame) -> DataFrame:
    """Return each vehicle's usage, actual and expected delays, and ``needs_maintenance`` flag."""
    labelled_hauls = materialize(hauls(events)).withColumnRenamed("delayed", "label")
    feature_set = build_feature_set(
        labelled_hauls, ["region", "warehouse_id"], fold_by="vehicle_id"
    )
    kg_km = expr("greatest(weight_kg, 0) * greatest(distance_km, 0)")
    vehicles = materialize(
        feature_set.rows.withColumn("chance", feature_set.probability())
        .groupBy("vehicle_id")
        .agg(
            expr("count(*) AS hauls"),
            F.round(F.sum(kg_km) / 1000, 2).alias("tonne_km"),
            expr("count_if(label) AS delayed_hauls"),
            expr("round(sum(chance), 2) AS expected_delays"),
            # Add 1 to the variance so that one delay on a low-risk haul does not look significant.
            expr(
                """round(sum(int(label) - chance) / sqrt(sum(chance * (1 - chance)) + 1), 2)
                   AS excess_score"""
            ),
        )
    )
    usage_threshold = vehicles.agg(
        percentile_approx("tonne_km", HEAVY_USAGE_PERCENTILE)
    ).scalar()
    is_heavily_used = col("tonne_km") > usage_threshold
    adjusted_score = (
        col("excess_score") + col("hard_use").cast("int") * HEAVY_USAGE_EVIDENCE
    )
    needs_maintenance = col("severity") != EVIDENCE_SEVERITY.lowest
    message = format_string(
        "Vehicle %s was delayed on %d of %d hauls, against %s expected",
        "vehicle_id",
        "delayed_hauls",
        "hauls",
        "expected_delays",
    )
    return (
        vehicles.withColumn("hard_use", is_heavily_used)
        .withColumn("severity", EVIDENCE_SEVERITY.grade(adjusted_score))
        .withColumns(
            {
                "needs_maintenance": needs_maintenance,
                "message": when(needs_maintenance, message),
            }
        )
    )
