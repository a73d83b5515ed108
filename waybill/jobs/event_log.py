"""Batch jobs over the event log written by the ingest job."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, every, expr

from waybill.functions.times import WEEK, floor_timestamp, timestamp_literal
from waybill.jobs.dashboards import write_panels
from waybill.jobs.rebuild import rebuild
from waybill.operators.fleet import logged_markers
from waybill.operators.routes import ROUTE_WINDOW, route_windows
from waybill.operators.rows import null_safe_join
from waybill.runtime.concurrency import run_concurrently
from waybill.runtime.scratch import materialize
from waybill.schemas import EVENT_LOG, SHIPMENT_RISK
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.store import Store


def derive_tables(store: Store, as_of: datetime) -> DataFrame:
    """Write the map markers and route windows and run a full rebuild, using only the event log.

    Returns each shipment's marker, with its risk and the on-time rate of the marker's window.
    """
    events = store.read(EVENT_LOG)
    builders = {
        "map_markers": lambda: logged_markers(events),
        "route_windows": lambda: route_windows(events),
    }
    panels, _ = run_concurrently(
        store.spark,
        [lambda: write_panels(store, builders), lambda: rebuild(events, store, as_of)],
    )
    window_start = floor_timestamp("event_timestamp", ROUTE_WINDOW)
    markers = panels["map_markers"].withColumn("window_start", window_start)
    on_time_rates = panels["route_windows"].selectExpr(
        "region", "window_start", "on_time_rate AS window_on_time_rate"
    )
    risk_scores = store.read(SHIPMENT_RISK).select(
        "shipment_id", "risk_score", "risk_level"
    )
    markers_with_rates = null_safe_join(
        markers, on_time_rates, ["region", "window_start"], "left"
    )
    return markers_with_rates.join(risk_scores, "shipment_id").select(
        "shipment_id",
        "latitude",
        "longitude",
        "status",
        "region",
        "warehouse_id",
        "event_timestamp",
        "is_delayed",
        "window_on_time_rate",
        "risk_score",
        "risk_level",
        "event_count",
        "last_received_at",
    )


def archive_completed_shipments(
    store: Store, archive_path: str, as_of: datetime, retention: timedelta = WEEK
) -> None:
    """Move all events of completed shipments from the event log to a date-partitioned archive.

    A shipment is completed if it was delivered and all its events were received before
    ``as_of - retention``. Expired events with a null shipment ID are also archived. Rows are only
    deleted from the log once they exist in the archive, so an interrupted run can safely be
    retried. Ingestion must be stopped while this runs.
    """
    events = store.read(EVENT_LOG)
    archive = DatePartitionedLog(store.spark, archive_path, EVENT_LOG)
    is_expired = col("received_at") < timestamp_literal(as_of - retention)
    is_completed = every(is_expired) & bool_or(col("status") == "delivered")
    shipments = events.groupBy("shipment_id").agg(
        bool_or(is_expired).alias("has_old_events"), is_completed.alias("finished")
    )
    active_shipments = shipments.filter("has_old_events AND finished IS NOT TRUE")
    retained_ids = materialize(active_shipments.selectExpr("shipment_id AS held_id"))
    # Null shipment IDs never match. Salt their join key with ingest_seq to avoid skew.
    join_condition = "shipment_id IS NOT NULL AND coalesce(shipment_id, string(ingest_seq)) = held_id"
    archive.append_unseen(
        events.filter(is_expired).join(retained_ids, expr(join_condition), "left_anti")
    )
    store.replace(EVENT_LOG, archive.lacking(events))
