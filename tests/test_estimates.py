"""Compare approximate aggregates with exact results."""

from collections import defaultdict
from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_records, run_sql
from waybill.operators import summaries
from waybill.plans import feeds, reports
from waybill.plans.base_sql import first_per_shipment, utc_date
from waybill.schemas import SHIPMENT_EVENTS
from waybill.sources.folders import read_table


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def close_enough(estimate: int, exact: int) -> bool:
    return (
        estimate == 0 if exact == 0 else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, tables):
    delivered_filter = "status = 'delivered' AND actual_delivery_hours IS NOT NULL"
    hours_by_group = defaultdict(list)
    for row in collect_records(
        run_sql(tables, first_per_shipment("ingest_seq DESC", delivered_filter))
    ):
        warehouse = "Unknown" if row["warehouse_id"] is None else row["warehouse_id"]
        for group in (("warehouse", warehouse), ("total", None)):
            hours_by_group[group].append(row["actual_delivery_hours"])

    rows = collect_records(reports.approx_delivery_percentiles(spark, tables))
    assert len(rows) == len(hours_by_group)
    for row in rows:
        hours = sorted(hours_by_group[row["grain"], row["warehouse_id"]])
        assert row["shipment_count"] == len(hours)
        for percentile in summaries.PERCENTILES:
            min_rank = max(1, floor((percentile - 0.5) / 100 * len(hours)))
            max_rank = ceil((percentile + 0.5) / 100 * len(hours))
            assert row[f"p{percentile}_hours"] in hours[min_rank - 1 : max_rank]


def test_approx_active_counts_are_close_to_exact_distinct_counts(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT ['day', 'region', NULL, 'total'][grouping(region, day) + 1], region, day,
                count(*), count(DISTINCT shipment_id), count(DISTINCT vehicle_id)
            FROM (SELECT *, {utc_date("received_at")} AS day FROM shipment_events)
            GROUP BY ROLLUP (region, day)""",
    )

    def index_by_group(table) -> dict:
        return {
            tuple(row.values())[:3]: tuple(row.values())[3:]
            for row in collect_records(table)
        }

    estimated = index_by_group(feeds.approx_active_counts(spark, tables))
    expected = index_by_group(exact)
    assert estimated.keys() == expected.keys()
    for group, (event_count, *distinct_counts) in expected.items():
        assert estimated[group][0] == event_count
        assert all(map(close_enough, estimated[group][1:], distinct_counts))


def test_active_counts_ignore_duplicates_and_row_order(spark, data_root):
    events_df = read_table(spark, str(data_root / "sf0.1"), SHIPMENT_EVENTS)
    baseline_df, doubled_df = (
        summaries.active_counts(summaries.activity_sketches(df))
        for df in (events_df.coalesce(1), events_df.union(events_df).repartition(5))
    )
    assert_same_rows(
        baseline_df.withColumn("event_count", col("event_count") * 2), doubled_df
    )


def test_stored_sketches_can_be_merged_over_a_date_range(spark, small_tables, tmp_path):
    feeds.approx_active_counts(spark, small_tables, out_dir=str(tmp_path))
    sketches_df = read_table(spark, str(tmp_path), summaries.ACTIVITY_SKETCHES)
    counts_df = summaries.active_counts(
        sketches_df.filter(col("received_date") >= "2025-03-22")
    )
    [total] = collect_records(counts_df.filter("grain = 'total'"))
    exact = run_sql(
        small_tables,
        "SELECT DISTINCT shipment_id FROM shipment_events WHERE received_at >= '2025-03-22'",
    )
    assert close_enough(total["active_shipments"], len(exact.drop_null()))
