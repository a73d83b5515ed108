"""Check physical plan properties that affect query scalability."""

import re

import pytest

from tests.support import NOW, settings
from waybill.operators.alerts import resolve_cleared
from waybill.operators.messages import split_decodable
from waybill.plans import QUERIES
from waybill.schemas import ALERTS, SHIPMENT_MESSAGES, SHIPMENT_RISK, WAREHOUSE_HEALTH
from waybill.sources.folders import read_table, read_tables


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def get_physical_plan(query) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            (
                QUERIES[query](spark, small_tables) if isinstance(query, str) else query
            ).explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("parse_messages", 0),
        ("enrich_delays", 0),
        ("event_risk_scores", 0),
        ("static_risk_scores", 0),
        ("latest_positions", 1),
        ("detect_sla_violations", 1),
        ("route_performance", 1),
        ("feed_quality_profile", 2),
        ("warehouse_health_history", 3),
    ],
)
def test_plan_has_bounded_shuffle_count_and_no_python_udfs(plan_of, name, most):
    plan = plan_of(name)
    assert count_shuffles(plan) <= most
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("warehouse_ranking", "GreaterThan(created_at"),
        ("minute_trends", "LessThanOrEqual(event_timestamp"),
        ("fleet_map", "EqualTo(status,in_transit)"),
        ("high_risk_shipments", "GreaterThanOrEqual(risk_score,60)"),
        ("sla_summary", "GreaterThan(created_at"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "detect_sla_violations",
        "delay_rule_comparison",
        "risk_backtest",
        "fleet_map_tiles",
    ],
)
def test_unused_columns_are_pruned(plan_of, name):
    assert not re.search("weight_kg|vehicle_id", plan_of(name))


@pytest.mark.parametrize(
    "name", ["executive_report", "kpi_status", "sla_metrics", "alert_feed"]
)
def test_metrics_are_combined_without_cross_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_latest_positions_applies_window_group_limit_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of("latest_positions").partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_snapshots_are_broadcast_only_below_size_threshold(spark, plan_of):
    assert plan_of("event_risk_scores").count("BroadcastHashJoin") == 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of("event_risk_scores")


def test_payload_fields_are_parsed_once(spark, small_tables, plan_of):
    events_df, _ = split_decodable(read_table(spark, small_tables, SHIPMENT_MESSAGES))
    assert plan_of(events_df).count("from_json(StructField(events") == 1


def test_warehouse_alerts_use_broadcast_join_regardless_of_risk_table_size(
    spark, small_tables, plan_of
):
    alerts_df, risk_df, health_df = read_tables(
        spark, small_tables, ALERTS, SHIPMENT_RISK, WAREHOUSE_HEALTH
    )
    plan = plan_of(resolve_cleared(alerts_df, risk_df.hint("merge"), health_df, NOW))
    assert (
        "BroadcastHashJoin [warehouse_id" in plan
        and "SortMergeJoin [shipment_id" in plan
    )
