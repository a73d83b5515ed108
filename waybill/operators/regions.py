"""Region scorecards and trends.

In this module, ``on_time_rate`` is the percentage of shipments delivered, and ``delayed`` is based
on the status rather than the flag. Elsewhere the rate is the percentage not flagged as delayed.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    first,
    lag,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from waybill.functions.columns import UNKNOWN_REGION, ColumnOrName, fill_unknown
from waybill.functions.numbers import ratio_exceeds, rounded_mean, rounded_percent
from waybill.functions.times import DAY, timestamp_literal, in_lookback_window, utc_date
from waybill.operators.rows import with_row_rank
from waybill.schemas import REGION_PERFORMANCE

TREND_POINTS = 5

SCORECARD_COLUMNS = (
    "region",
    "total_shipments",
    "delivered",
    "delayed",
    "on_time_rate",
    "trend",
)


class RateChange(NamedTuple):
    """A delivery rate change in percentage points, stored as a fraction for exact comparisons."""

    numerator: Column
    denominator: Column

    @classmethod
    def since_rate(cls, rate_column: str) -> "RateChange":
        """Compute the change from a stored percentage."""
        numerator = expr(f"100 * delivered - {rate_column} * total_shipments")
        return cls(numerator, col("total_shipments"))

    @classmethod
    def since_counts(cls, counts_column: str) -> "RateChange":
        """Compute the change from a baseline struct of ``delivered`` and ``total_shipments``."""
        current_total = col("total_shipments") * Decimal(1)
        baseline_total = col(f"{counts_column}.total_shipments") * Decimal(1)
        numerator = (
            col("delivered") * baseline_total
            - col(f"{counts_column}.delivered") * current_total
        )
        return cls(numerator * 100, current_total * baseline_total)

    def rose_by_over(self, points: float) -> Column:
        return ratio_exceeds(self.numerator, self.denominator, points)

    def fell_by_over(self, points: float) -> Column:
        return ratio_exceeds(-self.numerator, self.denominator, points)

    def trend(self, threshold_points: float = TREND_POINTS) -> Column:
        """Return the trend label. A region with no baseline rate is ``stable``."""
        return (
            when(self.rose_by_over(threshold_points), "improving")
            .when(self.fell_by_over(threshold_points), "declining")
            .otherwise("stable")
        )


def region_metrics(shipments: DataFrame, *also_by: ColumnOrName) -> DataFrame:
    """Compute status counts, delivery rate and mean hours per region, treating 0 hours as null."""
    avg_hours = zeroifnull(rounded_mean(nullifzero("actual_delivery_hours")))
    totals = shipments.groupBy(fill_unknown("region", UNKNOWN_REGION), *also_by).agg(
        expr("count(*) AS total_shipments"),
        expr("count_if(status = 'delivered') AS delivered"),
        expr("count_if(status = 'delayed') AS delayed"),
        expr("count_if(status = 'in_transit') AS in_transit"),
        avg_hours.alias("avg_delivery_hours"),
    )
    return totals.withColumn(
        "on_time_rate", rounded_percent("delivered", "total_shipments")
    )


def recent_region_metrics(
    shipments: DataFrame, as_of: datetime, look_back: timedelta = DAY
) -> DataFrame:
    return region_metrics(
        shipments.filter(in_lookback_window("created_at", as_of, look_back))
    )


def performance_updates(
    shipments: DataFrame,
    snapshot: DataFrame,
    as_of: datetime,
    look_back: timedelta = DAY,
) -> DataFrame:
    """Build updated rows for regions with recent shipments, with the trend since ``snapshot``.

    If a snapshot row was already calculated at ``as_of``, its baseline rate is reused. Retrying
    an interrupted refresh is therefore idempotent: it finds the same trends and rate drops.
    """
    as_of_ts = timestamp_literal(as_of)
    is_rerun = col("compared_at") == as_of_ts
    baseline_rate = when(is_rerun, col("previous_rate")).otherwise(col("on_time_rate"))
    baseline = snapshot.select("region", baseline_rate.alias("previous_rate"))
    joined = recent_region_metrics(shipments, as_of, look_back).join(
        baseline, "region", "left"
    )
    trend = RateChange.since_rate("previous_rate").trend()
    trend_columns = {"trend": trend, "calculated_at": as_of_ts, "compared_at": as_of_ts}
    return REGION_PERFORMANCE.conform(joined.withColumns(trend_columns))


def rank_by_on_time_rate(performance: DataFrame) -> DataFrame:
    """Rank regions by ascending on-time rate, using newly computed or stored metrics."""
    order_by = (asc_nulls_last("on_time_rate"), "region")
    return with_row_rank(performance.select(*SCORECARD_COLUMNS), *order_by)


def best_and_worst_regions(metrics: DataFrame) -> DataFrame:
    """Return the regions with the highest and lowest rates, or no rows for empty input."""
    region_struct = "struct(region, total_shipments, on_time_rate)"
    extremes = metrics.selectExpr(
        f"min_by({region_struct}, (-on_time_rate, region)) AS best",
        f"min_by({region_struct}, (on_time_rate, region)) AS worst",
    )
    unpivoted = extremes.unpivot([], ["best", "worst"], "standing", "figures")
    return unpivoted.filter("figures IS NOT NULL").select("standing", "figures.*")


def daily_rates(shipments: DataFrame) -> DataFrame:
    """Compute metrics per region and creation date, with ``previous`` and ``first`` day counts."""
    dated_shipments = shipments.filter("created_at IS NOT NULL")
    daily_metrics = region_metrics(
        dated_shipments, utc_date("created_at").alias("created_date")
    )
    region_window = Window.partitionBy("region").orderBy("created_date")
    counts = struct("delivered", "total_shipments")
    return daily_metrics.withColumns(
        {
            "previous_rate": lag("on_time_rate").over(region_window),
            "previous": lag(counts).over(region_window),
            "first": first(counts).over(region_window),
        }
    )


def daily_trends(
    shipments: DataFrame, threshold_points: float = TREND_POINTS
) -> DataFrame:
    """Return each region's daily rate, with trends relative to its previous and first days."""
    return daily_rates(shipments).select(
        "region",
        "created_date",
        "total_shipments",
        "on_time_rate",
        "previous_rate",
        RateChange.since_counts("previous").trend(threshold_points).alias("trend"),
        RateChange.since_counts("first")
        .trend(threshold_points)
        .alias("trend_since_first"),
    )
