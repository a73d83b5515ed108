"""Evaluate models using holdout data, synthetic effects or optimality conditions."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, when

from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    collect_records,
    run_sql,
    values,
)
from waybill.models import breakdowns, maintenance, predictions, risk_weights, zones
from waybill.plans import models
from waybill.schemas import (
    SHIPMENT_EVENTS,
    SHIPMENTS,
    VEHICLE_SERVICES,
    WAREHOUSE_HEALTH,
)
from waybill.sources.folders import read_table, read_tables

PREDICTIONS = {
    "violation_probability": predictions.predict_violations,
    "predicted_hours": predictions.predict_delivery_hours,
}


def to_pandas(table) -> pd.DataFrame:
    return pd.DataFrame(collect_records(table))


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.75), ("sf0.1", 0.78)])
def test_violation_model_meets_min_auc_on_holdout(spark, data_root, size, least_area):
    holdout_pdf = to_pandas(
        models.violation_prediction(spark, data_root / size)
    ).dropna()
    violated = holdout_pdf.violated.astype(bool)
    mean_rank = holdout_pdf.violation_probability.rank()[violated].mean()
    auc = (mean_rank - (violated.sum() + 1) / 2) / (~violated).sum()
    assert auc >= least_area


@pytest.mark.parametrize(("size", "most_error"), [("sf0.01", 0.9), ("sf0.1", 0.82)])
def test_delivery_hours_model_beats_baseline_rmse_on_holdout(
    spark, data_root, size, most_error
):
    holdout_pdf = to_pandas(
        models.delivery_hours_prediction(spark, data_root / size)
    ).dropna()
    errors = holdout_pdf[["predicted_hours", "estimated_hours"]].sub(
        holdout_pdf.actual_hours, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert model_rmse <= most_error * baseline_rmse


@pytest.mark.parametrize("column", PREDICTIONS)
def test_predictions_have_no_target_leakage(spark, tiny_tables, column):
    shipments_df = read_table(spark, tiny_tables, SHIPMENTS)
    is_training = col("created_at") < lit(models.TRAINING_CUTOFF)
    outcome_cols = ("status", "actual_delivery_hours", "is_delayed")
    masked_df = shipments_df.withColumns(
        {name: when(is_training, col(name)) for name in outcome_cols}
    )
    unmasked_predictions_df, masked_predictions_df = (
        PREDICTIONS[column](df, models.TRAINING_CUTOFF).select(
            "shipment_id", F.round(column, 6)
        )
        for df in (shipments_df, masked_df)
    )
    assert_same_rows(unmasked_predictions_df, masked_predictions_df)


@pytest.mark.parametrize("column", PREDICTIONS)
@pytest.mark.parametrize("history", ["false", "actual_delivery_hours = 0", "true"])
def test_predictions_are_finite_for_edge_case_training_data(
    spark, awkward_tables, column, history
):
    cutoff = at(days=-1)
    is_holdout = col("created_at") >= lit(cutoff)
    shipments_df = read_table(spark, awkward_tables, SHIPMENTS).where(
        is_holdout | expr(history)
    )
    predicted = values(PREDICTIONS[column](shipments_df, cutoff), column)
    assert len(predicted) == shipments_df.where(is_holdout).count()
    assert all(math.isfinite(value) and value >= 0 for value in predicted)


def test_risk_weights_minimize_regularized_log_loss(spark, small_tables):
    training_data = run_sql(
        small_tables,
        """SELECT true AS intercept, distance_km > 1000 AS long_haul,
               delay_rate > 20 AS warehouse_history, lower(region) = 'north' AS north_region,
               estimated_delivery_hours < 5 AND distance_km > 800 AS unrealistic_sla,
               actual_delivery_hours - estimated_delivery_hours > 2 AS violated
           FROM shipments LEFT JOIN warehouse_health USING (warehouse_id)
           WHERE status = 'delivered' AND violated IS NOT NULL""",
    )
    design_matrix = to_pandas(training_data).eq(True).astype(float)
    labels = design_matrix.pop("violated")
    fitted_pdf = to_pandas(models.risk_weight_fit(spark, small_tables)).set_index(
        "factor"
    )
    assert fitted_pdf.shipment_count.to_dict() == design_matrix.sum().to_dict()

    weights = np.log(fitted_pdf.odds_ratio)
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
    l2_gradient = 2 * 0.0005 * weights * (weights.index != "intercept")
    assert (
        np.abs(design_matrix.T @ residuals / len(design_matrix) + l2_gradient).max()
        < 1e-9
    )


def test_risk_weights_require_both_classes_and_handle_perfect_separation(spark):
    def fit_odds_ratios(*deliveries: tuple[int, int]) -> dict:
        base_row = {"status": "delivered", "estimated_delivery_hours": 9}
        rows = [
            base_row | {"distance_km": km, "actual_delivery_hours": h}
            for km, h in deliveries
        ]
        tables = make_df(spark, SHIPMENTS, rows), WAREHOUSE_HEALTH.empty(spark)
        return dict(values(risk_weights.odds_ratios(*tables), "factor", "odds_ratio"))

    assert set(fit_odds_ratios((10, 9), (2000, 9)).values()) == {None}
    ratios = fit_odds_ratios((10, 9), (2000, 99))
    assert 100 < ratios["long_haul"] < math.inf
    assert ratios["north_region"] == 1


@pytest.mark.parametrize(
    ("tables", "most_spread"), [("small_tables", 0.15), ("awkward_tables", 1)]
)
def test_zone_clusters_are_compact_and_converged(spark, request, tables, most_spread):
    zones_pdf = to_pandas(models.delivery_zones(spark, request.getfixturevalue(tables)))
    coords = zones_pdf[["latitude", "longitude"]].to_numpy()
    by_zone = zones_pdf.drop(columns="shipment_id").groupby("zone_id")
    assert (by_zone[["centre_latitude", "centre_longitude"]].nunique() == 1).all(
        axis=None
    )
    means, centroids = np.hsplit(by_zone.mean().to_numpy(), 2)
    assert list(by_zone.groups) == list(range(12))
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.05

    distances = np.linalg.norm(coords[:, None] - centroids, axis=2)
    assigned_distances = distances[zones_pdf.index, zones_pdf.zone_id]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= most_spread * (
        (coords - coords.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("distinct_places", "expected_zones"), [(1, 1), (5, 5), (300, 12)]
)
def test_zone_count_for_closely_spaced_locations(
    spark, distinct_places, expected_zones
):
    rng = Random(0)
    latitudes = [rng.uniform(48.1, 48.2) for _ in range(distinct_places)] * 3
    deliveries = [
        event(seq, str(seq), status="delivered", latitude=latitude, longitude=11.5)
        for seq, latitude in enumerate(latitudes)
    ]
    zone_ids = values(
        zones.delivery_zones(make_df(spark, SHIPMENT_EVENTS, deliveries)), "zone_id"
    )
    assert (len(zone_ids), len(set(zone_ids))) == (len(latitudes), expected_zones)


def test_maintenance_flag_controls_for_route_delay_rate(spark):
    rng = Random(0)
    fleet = {f"sound-{n}": ("smooth", 0.05) for n in range(20)}
    fleet |= {f"unlucky-{n}": ("congested", 0.5) for n in range(5)}
    fleet["worn"] = ("smooth", 0.5)
    events = []
    for vehicle_id, (warehouse_id, delay_rate) in fleet.items():
        for haul in range(60):
            fields = {
                "vehicle_id": vehicle_id,
                "warehouse_id": warehouse_id,
                "status": "delayed" if haul < 60 * delay_rate else "delivered",
                "weight_kg": rng.randrange(10, 500),
                "distance_km": rng.randrange(50, 900),
                "estimated_delivery_hours": 20,
            }
            events.append(event(len(events), f"{vehicle_id}/{haul}", **fields))

    assessed_df = maintenance.assess_vehicles(
        make_df(spark, SHIPMENT_EVENTS, events * 2)
    )
    assert values(assessed_df, "vehicle_id") == sorted(fleet)
    flagged_df = assessed_df.where("needs_maintenance")
    assert values(flagged_df, "vehicle_id", "hauls", "delayed_hauls") == [
        ("worn", 60, 30)
    ]


def test_flagged_vehicles_have_higher_delay_rate_next_week(spark, data_root):
    events_df = read_table(spark, str(data_root / "sf0.1"), SHIPMENT_EVENTS)
    cutoff = lit(at(days=7))
    assessed_df = maintenance.assess_vehicles(
        events_df.where(col("received_at") < cutoff)
    )
    holdout_hauls_df = maintenance.hauls(events_df.where(col("created_at") >= cutoff))
    hauls_by_flag = holdout_hauls_df.join(assessed_df, "vehicle_id").groupBy(
        "needs_maintenance"
    )
    delay_rates = dict(values(hauls_by_flag.agg(expr("avg(int(delayed))"))))
    assert delay_rates[True] > 1.5 * delay_rates[False]


def test_breakdown_model_meets_min_auc_on_holdout_vehicles(spark, data_root):
    tables = read_tables(
        spark, str(data_root / "sf0.1"), SHIPMENT_EVENTS, VEHICLE_SERVICES
    )
    labelled_df = breakdowns.build_training_set(*tables, at(days=14))
    is_holdout = crc32("vehicle_id") % 2 == 0
    probability = breakdowns.fit_breakdown_model(labelled_df.where(~is_holdout))
    fleet_df = labelled_df.join(tables[1], "vehicle_id", "left_semi")
    holdout_pdf = to_pandas(
        fleet_df.where(is_holdout).select("label", probability.alias("chance"))
    )
    labels = holdout_pdf.label
    mean_rank = holdout_pdf.chance.rank()[labels].mean()
    assert (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum() >= 0.7


def test_vehicle_features_are_point_in_time_correct(spark):
    entries = [
        (" Breakdown", -2),
        ("breakdown", -2),
        ("SERVICE", -5),
        ("breakdown", 1),
        (None, -1),
    ]
    services = [
        {"vehicle_id": "V1", "kind": kind, "occurred_at": at(days=n)}
        for kind, n in entries
    ]
    events = [event(-1, vehicle_id="V2", weight_kg=500, distance_km=10), event(1)]
    features_df = breakdowns.build_vehicle_features(
        make_df(spark, SHIPMENT_EVENTS, events),
        make_df(spark, VEHICLE_SERVICES, services),
        at(),
    )
    assert values(features_df.drop("features")) == [
        ("V1", 1, 5.0, 0, 0.0),
        ("V2", 0, 90.0, 1, 5.0),
    ]
