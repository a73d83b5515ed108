"""Boundary tests for business rule thresholds."""

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOW,
    assert_same_rows,
    at,
    event,
    make_df,
    collect_records,
    values,
)
from waybill.catalog import VIEWS, register_all, register_functions
from waybill.operators import alerts, regions, risk, sla, warehouses
from waybill.schemas import (
    REGION_PERFORMANCE,
    SHIPMENT_EVENTS,
    SHIPMENTS,
    WAREHOUSE_HEALTH,
)
from waybill.sources.folders import FolderStore, read_table

HIGH_RISK_EVENT = {
    "warehouse_id": "slow",
    "region": "NORTH",
    "distance_km": 1200,
    "estimated_delivery_hours": 4,
    "actual_delivery_hours": 9,
}


def shipments(count: int, **fields) -> list[dict]:
    return [{"created_at": at(hours=-1), **fields}] * count


def collect_risk_scores(
    spark, events, rules=risk.DEFAULT_RULES, north_volume=101
) -> list[dict]:
    delay_rates = [
        {"warehouse_id": "slow", "delay_rate": 20.1},
        {"warehouse_id": "edge", "delay_rate": 20},
    ]
    region_volumes = [
        {"region": "north", "total_shipments": north_volume},
        {"region": "west", "total_shipments": 999},
    ]
    rows = [event(seq, **fields) for seq, fields in enumerate(events)]
    tables = [
        (SHIPMENT_EVENTS, rows),
        (WAREHOUSE_HEALTH, delay_rates),
        (REGION_PERFORMANCE, region_volumes),
    ]
    scored_df = risk.score_events(*(make_df(spark, *table) for table in tables), rules)
    return collect_records(scored_df.orderBy("ingest_seq"))


def test_each_risk_rule_in_isolation(spark):
    cases = [
        ({"distance_km": 1000}, 0),
        ({"distance_km": 1000.01}, 30),
        ({"distance_km": 1000.01, "status": "created"}, 0),
        ({"warehouse_id": "edge"}, 0),
        ({"warehouse_id": "slow"}, 25),
        ({"warehouse_id": "SLOW"}, 0),
        ({"region": "NORTH"}, 20),
        ({"region": "north "}, 0),
        ({"region": "west"}, 0),
        ({"estimated_delivery_hours": 10, "actual_delivery_hours": 13}, 35),
        ({"estimated_delivery_hours": 5, "distance_km": 801}, 0),
        ({"estimated_delivery_hours": 4, "distance_km": 800}, 0),
        ({"estimated_delivery_hours": 0, "distance_km": 801}, 25),
    ]
    rows = collect_risk_scores(spark, [fields for fields, _ in cases])
    assert [row["risk_score"] for row in rows] == [score for _, score in cases]
    assert (rows[0]["reason"], rows[0]["rules_triggered"]) == (
        "No risk factors detected",
        [],
    )
    assert (
        collect_risk_scores(spark, [{"region": "north"}], north_volume=100)[0][
            "risk_score"
        ]
        == 0
    )


def test_combined_risk_score_is_capped_and_rules_are_listed_in_order(spark):
    [row] = collect_risk_scores(spark, [HIGH_RISK_EVENT])
    assert (row["risk_score"], row["risk_level"]) == (100, "Critical")
    assert row["rules_triggered"] == [
        "Long-distance shipment in transit",
        "Warehouse slow delay rate 20.10%",
        "High volume in north region",
        "Shipment already delayed",
        "Unrealistic SLA (short time, long distance)",
    ]
    assert row["reason"] == "; ".join(row["rules_triggered"])


def test_supports_custom_risk_rules(spark):
    heavy_load_rule = risk.RiskRule(
        col("weight_kg") > 500, 40, "Load of {weight_kg} kg"
    )
    [row] = collect_risk_scores(
        spark, [HIGH_RISK_EVENT | {"weight_kg": 600}], [heavy_load_rule, risk.LONG_HAUL]
    )
    assert (row["risk_score"], row["risk_level"]) == (70, "High")
    assert row["reason"] == "Load of 600.00 kg; Long-distance shipment in transit"
    assert collect_risk_scores(spark, [HIGH_RISK_EVENT], [])[0]["risk_score"] == 0


def test_sql_functions_match_static_risk_rules(spark, awkward_tables):
    register_functions(spark)
    shipments_df = read_table(spark, awkward_tables, SHIPMENTS)
    score_expr = "calculate_risk_score(distance_km, status, estimated_delivery_hours, is_delayed)"
    assert_same_rows(
        shipments_df.selectExpr(
            f"{score_expr} AS risk_score", f"get_risk_level({score_expr}) AS risk_level"
        ),
        risk.apply_rules(shipments_df, risk.STATIC_RULES).select(
            "risk_score", "risk_level"
        ),
    )
    null_query = (
        "SELECT calculate_risk_score(NULL, NULL, NULL, NULL), get_risk_level(NULL)"
    )
    assert tuple(spark.sql(null_query).first()) == (0, "Low")


def test_registered_tables_and_views_are_queryable(spark, tiny_tables):
    session = spark.newSession()
    register_all(FolderStore(session, tiny_tables), NOW)
    assert all(session.sql(f"SELECT * FROM {view}").count() for view in VIEWS)
    total_count = session.sql(
        "SELECT sum(shipment_count) FROM v_risk_distribution"
    ).first()[0]
    assert total_count == session.table("shipment_risk").count()


def test_bottleneck_rules(spark):
    rows = [
        *shipments(17, warehouse_id="edge", estimated_delivery_hours=4),
        *shipments(3, warehouse_id="edge", is_delayed=True),
        *shipments(85, warehouse_id="brim"),
        *shipments(113, warehouse_id="full"),
        *shipments(1000, warehouse_id="slow", estimated_delivery_hours=4),
        *shipments(1, warehouse_id="slow", estimated_delivery_hours=5),
        *shipments(2, warehouse_id="all", estimated_delivery_hours=5, is_delayed=True),
        *shipments(1, warehouse_id="old", created_at=at(hours=-24)),
    ]
    capacities = [
        {"warehouse_id": "slow", "capacity": 0},
        {"warehouse_id": "all", "capacity": 1},
    ]
    health_df = warehouses.health_updates(
        make_df(spark, SHIPMENTS, rows),
        NOW,
        capacities=make_df(spark, WAREHOUSE_HEALTH, capacities),
    )
    all_reasons = (
        "Avg processing time 5.00h exceeds 4h; Delay rate 100.00% exceeds 15%; "
        "Volume 2 at 200% capacity"
    )
    assert values(
        health_df, "warehouse_id", "bottleneck", "severity", "reason", "volume_ratio"
    ) == [
        ("all", True, "Critical", all_reasons, 2),
        ("brim", False, "Low", "Operating normally", 0.85),
        ("edge", False, "Low", "Operating normally", 0.2),
        ("full", True, "Medium", "Volume 113 at 113% capacity", 1.13),
        ("slow", True, "High", "Avg processing time 4.00h exceeds 4h", 0),
    ]


def test_bottleneck_limits_are_configurable(spark):
    shipments_df = make_df(spark, SHIPMENTS, shipments(1, estimated_delivery_hours=3))
    limits = warehouses.BottleneckLimits(processing_hours=2.5)
    health_df = warehouses.health_updates(shipments_df, NOW, limits=limits)
    assert values(health_df, "warehouse_id", "reason") == [
        ("Unknown", "Avg processing time 3.00h exceeds 2.5h")
    ]


@pytest.mark.parametrize(
    ("delayed", "total", "expected"),
    [(10, 20, []), (11, 110, ["Medium"]), (11, 55, ["High"]), (11, 54, ["Critical"])],
)
def test_delay_volume_alert(spark, delayed, total, expected):
    rows = shipments(delayed, is_delayed=True) + shipments(total - delayed)
    assert (
        values(alerts.delay_volume_alert(make_df(spark, SHIPMENTS, rows)), "severity")
        == expected
    )


def test_trends_and_rate_drop_alerts_use_exact_rates(spark):
    # With 60 shipments a day, the rate changes by exactly 5 and 15 points, and by just over each.
    rows = []
    for day, delivered_count in enumerate([20, 23, 27, 18, 8]):
        rows += shipments(delivered_count, created_at=at(days=day), status="delivered")
        rows += shipments(60 - delivered_count, created_at=at(days=day))
    shipments_df = make_df(spark, SHIPMENTS, rows)
    trends = values(
        regions.daily_trends(shipments_df), "created_date", "trend", "trend_since_first"
    )
    assert [labels for _, *labels in trends] == [
        ["stable", "stable"],
        ["stable", "stable"],
        ["improving", "improving"],
        ["declining", "stable"],
        ["declining", "declining"],
    ]
    rate_change = regions.RateChange.since_counts("previous")
    assert values(
        alerts.rate_drop_alerts(regions.daily_rates(shipments_df), rate_change),
        "message",
    ) == ["Region unknown on-time rate dropped from 30.00% to 13.33%"]


def test_region_average_excludes_zero_hours_and_includes_negative_hours(spark):
    rows = [{"actual_delivery_hours": hours} for hours in (0, -2, 10, None)]
    metrics_df = regions.region_metrics(make_df(spark, SHIPMENTS, rows))
    assert values(metrics_df, "avg_delivery_hours") == [4]


def test_violation_kpis_break_ties_by_lowest_violating_shipment_id(spark):
    deliveries = [
        ("1", "Z", 10, 15),
        ("2", "A", 8, 12),
        ("0", "A", 12, 14),
        ("3", "A", None, 7),
    ]
    columns = (
        "shipment_id",
        "warehouse_id",
        "estimated_delivery_hours",
        "actual_delivery_hours",
    )
    shipments_df = make_df(
        spark, SHIPMENTS, [dict(zip(columns, row, strict=True)) for row in deliveries]
    )
    assert values(sla.violation_kpis(shipments_df)) == [(2, 50.0, "Z", "Unknown", 2.5)]
