"""Vehicle utilization metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, unix_micros, when, zeroifnull

from waybill.functions.times import DAY, micros_to_hours, timestamp_literal, to_micros
from waybill.operators.hot_keys import (
    chunk_window,
    chunk_hot_keys,
    with_cross_chunk_aggregates,
)
from waybill.runtime.scratch import materialize

VEHICLE_DAY = ("vehicle_id", "day")


def timed_hauls(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one haul per vehicle and shipment: ``begins``, ``ends`` and first reported ``load``.

    Only events in ``[start, end)`` are used. A haul ends at delivery, or at its last event if
    undelivered. Zero-duration hauls are dropped. Times are microseconds since the epoch.
    """
    event_time = col("event_timestamp")
    events_in_range = events.dropna(subset=["vehicle_id", "shipment_id"]).filter(
        (event_time >= timestamp_literal(start)) & (event_time < timestamp_literal(end))
    )
    delivered_at = F.min(when(col("status") == "delivered", event_time))
    hauls = events_in_range.groupBy("vehicle_id", "shipment_id").agg(
        unix_micros(F.min(event_time)).alias("begins"),
        unix_micros(coalesce(delivered_at, F.max(event_time))).alias("ends"),
        expr("greatest(min_by(weight_kg, ingest_seq), 0) AS load"),
    )
    return hauls.filter("begins < ends")


def daily_utilization(hauls: DataFrame) -> DataFrame:
    """Compute haul count, hours with an active haul and peak load per vehicle and UTC day.

    Uses a sweep line over haul start and end times to avoid a self-join. Hot keys (vehicle-days
    with very many hauls) are processed in chunks.
    """
    day_micros = f"{to_micros(DAY)}L"
    day_starts = (
        f"sequence((begins - pmod(begins, {day_micros})), ends - 1, {day_micros})"
    )
    interval_endpoints = hauls.selectExpr(
        "*", f"explode({day_starts}) AS day"
    ).selectExpr(
        *VEHICLE_DAY,
        f"""stack(2, greatest(begins - day, 0), 1, load, least(ends - day, {day_micros}), -1, -load)
            AS (moment, hauls, load)""",
    )
    deltas = interval_endpoints.groupBy(*VEHICLE_DAY, "moment").agg(
        expr("count_if(hauls > 0) AS begun"),
        expr("sum(hauls) AS hauls"),
        expr("sum(load) AS load"),
    )
    chunks = chunk_hot_keys(materialize(deltas), VEHICLE_DAY, ["moment"])
    for name in ("hauls", "load"):
        chunks = with_cross_chunk_aggregates(chunks, VEHICLE_DAY, F.sum, name)
        chunks = chunks.withColumnRenamed("earlier", f"earlier_{name}").drop("later")
    running_window = (
        chunk_window(VEHICLE_DAY)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"total_{name}": zeroifnull(col(f"earlier_{name}"))
        + F.sum(name).over(running_window)
        for name in ("hauls", "load")
    }
    # A busy interval starts when the active haul count rises above 0 and ends when it returns to 0.
    busy_micros = expr(
        "sum(if(total_hauls = 0, moment, 0) - if(total_hauls = hauls, moment, 0))"
    )
    work_date = expr(f"date_from_unix_date(int(day DIV {day_micros})) AS work_date")
    return (
        chunks.withColumns(running_totals)
        .groupBy("vehicle_id", work_date)
        .agg(
            F.sum("begun").alias("shipment_count"),
            micros_to_hours(busy_micros).alias("busy_hours"),
            F.max("total_load").alias("peak_load_kg"),
        )
    )
