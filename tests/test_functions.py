from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from tests.support import NOW, at, make_df, collect_records
from waybill.functions import delays, times
from waybill.functions.grades import RISK_LEVELS, severity_rank
from waybill.functions.numbers import ratio_exceeds, rounded_ratio
from waybill.functions.positions import grid_cell, has_valid_coordinates
from waybill.operators.kpis import BANDS
from waybill.operators.sla import VIOLATION_SEVERITY
from waybill.operators.warehouses import PERFORMANCE_TIERS
from waybill.schemas import TableSpec

FRACTION_COLUMNS = {"a": "bigint", "b": "bigint"}


def evaluate(spark, expression: Column, columns: dict[str, str], rows) -> list:
    """Evaluate the expression for each input row. Rows may be tuples or scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(columns, row, strict=True)) for row in tuples]
    result_df = make_df(spark, TableSpec("inputs", columns), records).select(
        expression.alias("result")
    )
    return [row["result"] for row in collect_records(result_df)]


@settings(max_examples=10)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**12)), min_size=30
    )
)
@example([(1, 200), (-1, 200), (201, 200), (1, 8), (49_999_999_999, 10**13)])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    def round_exact(a: int, b: int) -> float:
        hundredths = int(abs(Fraction(a, b)) * 100 + Fraction(1, 2))
        return (hundredths if a > 0 else -hundredths) / 100

    assert evaluate(spark, rounded_ratio("a", "b"), FRACTION_COLUMNS, pairs) == [
        round_exact(*p) for p in pairs
    ]


def test_rounded_ratio_is_null_for_zero_denominator_or_null_numerator(spark):
    assert evaluate(
        spark, rounded_ratio("a", "b"), FRACTION_COLUMNS, [(1, 0), (None, 1)]
    ) == [None, None]


def test_ratio_exceeds_is_false_at_threshold(spark):
    pairs = [(17, 20), (85 * 10**15, 10**17), (85 * 10**15 + 1, 10**17)]
    assert evaluate(spark, ratio_exceeds("a", "b", 0.85), FRACTION_COLUMNS, pairs) == [
        False,
        False,
        True,
    ]


def test_parse_iso_timestamp(spark):
    cases = {
        "2025-03-15T00:00:00Z": NOW,
        "2025-03-15T05:30:00+05:30": NOW,
        "2025-03-14T19:00:00-0500": NOW,
        "2025-03-15T02:00+02": NOW,
        "2025-03-15T00:00:00": NOW,
        "2025-03-15": NOW,
        "2025-03-15T00:00:00.000001999Z": at(microseconds=1),
        "20250315T120000Z": at(hours=12),
        "20250315T0530+0530": NOW,
        "20250315": NOW,
        "2025-03-15T12:00:00,5Z": at(hours=12, seconds=0.5),
        "2025-0315": None,
        "1742000000": None,
        "2025-02-30T00:00:00Z": None,
        "2025-03-15T25:00:00Z": None,
        "2025-03-15T00:00:00 Europe/Paris": None,
        "2025-03-15T00:00:00Z\n": None,
        "15/03/2025 00:00": None,
        "2025": None,
        "12:30": None,
        "now": None,
        "": None,
        None: None,
    }
    parsed = evaluate(
        spark, times.parse_iso_timestamp("text"), {"text": "string"}, cases
    )
    assert dict(zip(cases, parsed, strict=True)) == cases


def test_dates_and_time_labels_use_utc(spark):
    timestamps = [
        NOW,
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 5, 59, tzinfo=UTC),
    ]
    columns = {"time": "timestamp"}
    expected_dates = [date(2025, 3, 15), date(2025, 3, 14), date(1969, 12, 31)]
    assert (
        evaluate(spark, times.utc_date("time"), columns, timestamps) == expected_dates
    )
    label_col = times.format_minute_of_day(times.minute_of_day("time"))
    assert evaluate(spark, label_col, columns, timestamps) == [
        "00:00",
        "23:59",
        "23:05",
    ]


def test_lookback_window_is_open_ended_and_time_range_is_inclusive(spark):
    timestamps = [at(days=-1), at(days=-1, microseconds=1), NOW, at(days=9), None]
    columns = {"time": "timestamp"}
    in_window = evaluate(
        spark,
        times.in_lookback_window("time", NOW.replace(tzinfo=None)),
        columns,
        timestamps,
    )
    assert in_window == [False, True, True, True, None]
    in_range = evaluate(
        spark, times.in_time_range("time", at(days=-1), NOW), columns, timestamps
    )
    assert in_range == [True, True, True, False, None]


def test_delay_predicates_by_status_and_hours(spark):
    columns = {
        "status": "string",
        "estimated_delivery_hours": "int",
        "actual_delivery_hours": "int",
    }
    cases = {
        ("delivered", 10, 12): (False, False),
        ("delivered", 10, 13): (True, True),
        ("delayed", 10, None): (True, False),
        ("Delayed", 10, None): (False, False),
        ("delivered", 0, 5): (True, False),
        (None, None, 5): (False, False),
        (None, -(2**31), 2**31 - 1): (True, True),
    }
    by_status_or_hours = evaluate(
        spark, delays.is_delayed_by_status_or_hours(), columns, cases
    )
    by_hours = evaluate(spark, delays.is_delayed_by_hours(), columns, cases)
    assert list(zip(by_status_or_hours, by_hours, strict=True)) == list(cases.values())


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (RISK_LEVELS, {None: "Low", 29: "Low", 30: "Medium", 59: "Medium", 60: "High"}),
        (RISK_LEVELS, {79: "High", 80: "Critical"}),
        (
            VIOLATION_SEVERITY,
            {6: "Low", 7: "Medium", 12: "Medium", 24: "High", 25: "Critical"},
        ),
        (PERFORMANCE_TIERS, {10: "Good", 15: "Medium", 20: "High", 20.01: "Critical"}),
        (
            BANDS["on_time_rate"],
            {69.99: "red", 70: "yellow", 89.99: "yellow", 90: "green"},
        ),
        (BANDS["bottlenecks"], {0: "green", 1: "yellow", 2: "yellow", 3: "red"}),
    ],
)
def test_grading_scales_at_boundary_values(spark, scale, expected):
    grades = evaluate(spark, scale.grade("figure"), {"figure": "double"}, expected)
    assert grades == list(expected.values())


def test_severity_rank_is_case_sensitive_and_ranks_unknown_labels_last(spark):
    labels = ["Critical", "High", "Medium", "Low", "high", None]
    ranks = evaluate(spark, severity_rank("label"), {"label": "string"}, labels)
    assert ranks == [1, 2, 3, 4, 4, 4]


def test_coordinate_validation_and_grid_cells(spark):
    columns = {"latitude": "double", "longitude": "double"}
    coords = [
        (90.0, -180.0),
        (-0.01, 0.0),
        (90.01, 0.0),
        (0.0, float("nan")),
        (0.0, None),
    ]
    assert evaluate(spark, has_valid_coordinates(), columns, coords) == [
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, grid_cell("latitude", 4), columns, coords[:2]) == [360, -1]
