"""Compare each named query with its DuckDB reference on realistic, edge-case and empty tables."""

from inspect import signature

import pytest

from tests.support import assert_same_rows, run_sql, get_reference_sql
from waybill.plans import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_tables(spark, small_tables, name):
    assert_same_rows(
        QUERIES[name](spark, small_tables),
        run_sql(small_tables, get_reference_sql(name)),
    )


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_split_hot_keys_and_microbatches(
    spark, awkward_tables, name
):
    query = QUERIES[name]
    options = {"batches": 3} if "batches" in signature(query).parameters else {}
    expected = run_sql(awkward_tables, get_reference_sql(name))
    assert len(expected) > 0
    assert_same_rows(query(spark, awkward_tables, **options), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_same_rows(
        QUERIES[name](spark, empty_tables),
        run_sql(empty_tables, get_reference_sql(name)),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_tables, name):
    expected_counts = {
        "approx_active_counts": 1,
        "approx_delivery_percentiles": 1,
        "risk_weight_fit": 5,
    }
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_counts.get(
        name, 0
    )
