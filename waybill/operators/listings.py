"""Shipment listings for reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first

from waybill.functions.times import DAY, WEEK, in_lookback_window
from waybill.operators.rows import top_n

PREVIEW_COLUMNS = ("shipment_id", "status", "region", "distance_km", "event_timestamp")


def recently_reported(
    shipments: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    return shipments.filter(in_lookback_window("event_timestamp", as_of, lookback))


def recently_delayed(
    shipments: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    return recently_reported(shipments, as_of, lookback).filter("is_delayed")


def newest(shipments: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` shipments by event time, with null timestamps first."""
    return top_n(shipments, limit, desc_nulls_first("event_timestamp"), "shipment_id")


def preview_recent_shipments(
    shipments: DataFrame, as_of: datetime, limit: int = 50
) -> DataFrame:
    """Return up to ``limit`` of the latest shipments from the last day, for display."""
    return newest(recently_reported(shipments, as_of).select(*PREVIEW_COLUMNS), limit)
