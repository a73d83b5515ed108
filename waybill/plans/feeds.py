"""Queries on the raw feeds: decoding, loading, publishing and data quality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waybill.functions.times import timestamp_literal
from waybill.jobs import loads
from waybill.operators import messages, quality, summaries
from waybill.operators.metrics import first_outcome_metrics
from waybill.operators.shipments import with_delays
from waybill.plans.base import FEED_AS_OF, empty_store, named_query, output_folder
from waybill.schemas import EVENT_FIELDS, QUARANTINE, SHIPMENT_EVENTS, SHIPMENT_MESSAGES
from waybill.sources.dated_log import DatePartitionedLog
from waybill.sources.feeds import Folder
from waybill.sources.folders import read_table

SECOND_LOAD_FROM = datetime(2025, 3, 22, tzinfo=UTC)


@named_query
def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw message against the wire schema, without failing on malformed input."""
    decoded = messages.decode_messages(read_table(spark, data_dir, SHIPMENT_MESSAGES))
    return decoded.select("message_seq", "well_formed", *EVENT_FIELDS)


@named_query
def validate_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split raw messages into a typed table and a quarantine table, listing every invalid field."""
    store = empty_store(spark, out_dir)
    loads.split_messages(read_table(spark, data_dir, SHIPMENT_MESSAGES), store)
    accepted = store.read(loads.ACCEPTED_EVENTS).selectExpr(
        "message_seq", "true AS accepted", "'' AS failed_fields"
    )
    rejected = store.read(QUARANTINE).selectExpr(
        "message_seq", "false AS accepted", "failed_fields"
    )
    return accepted.unionByName(rejected)


@named_query
def normalize_messages(
    spark: SparkSession, data_dir: str, *, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Decode messages leniently, fill missing estimates and timestamps and flag delays by hours."""
    decoded = messages.decode_messages(read_table(spark, data_dir, SHIPMENT_MESSAGES))
    filled = messages.fill_missing_fields(
        messages.round_amounts(decoded.filter("well_formed")), as_of
    )
    return filled.select("message_seq", *EVENT_FIELDS, "is_delayed")


@named_query
def enrich_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add delay hours and the delayed and on-time flags to every event."""
    return with_delays(read_table(spark, data_dir, SHIPMENT_EVENTS)).select(
        "ingest_seq", "shipment_id", "status", "delay_hours", "is_delayed", "on_time"
    )


@named_query
def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill delivery metrics from each shipment's first delivered or delayed event."""
    return first_outcome_metrics(
        read_table(spark, data_dir, SHIPMENT_EVENTS), col("received_at")
    )


@named_query
def append_event_log(
    spark: SparkSession,
    data_dir: str,
    *,
    second_load_from: datetime = SECOND_LOAD_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Load two event batches into a date-partitioned log, replay the second, summarise by date."""
    events = read_table(spark, data_dir, SHIPMENT_EVENTS)
    log_dir = output_folder(spark, out_dir)
    in_second_batch = col("received_at") >= timestamp_literal(second_load_from)
    for batch_filter in (~in_second_batch, in_second_batch, in_second_batch):
        loads.load_events(events.filter(batch_filter), log_dir)
    event_log = DatePartitionedLog(
        spark, f"{log_dir}/{loads.DATED_EVENTS.name}", loads.DATED_EVENTS
    ).read()
    return event_log.groupBy("event_date").agg(
        expr("count(*) AS event_count"),
        expr("count_if(is_delayed) AS delayed_count"),
        expr("count(DISTINCT shipment_id) AS shipment_count"),
        expr("min(ingest_seq) AS first_seq"),
        expr("max(ingest_seq) AS last_seq"),
    )


@named_query
def publish_events_job(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish events as keyed JSON messages, and decode them again as a consumer would."""
    target = Folder(empty_store(spark, out_dir).plain_path(SHIPMENT_MESSAGES))
    target.publish(messages.encode_events(read_table(spark, data_dir, SHIPMENT_EVENTS)))
    decoded = messages.decode_messages(target.read(spark), allow_non_finite=True)
    return decoded.selectExpr(
        "message_seq AS ingest_seq", "message_key", "payload", *EVENT_FIELDS
    )


@named_query
def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid, late and out-of-order events per arrival date."""
    return quality.daily_quality_counts(read_table(spark, data_dir, SHIPMENT_EVENTS))


@named_query
def approx_chatty_shipments(
    spark: SparkSession, data_dir: str, *, one_in: int = quality.HOT_SHIPMENT_ONE_IN
) -> DataFrame:
    """Find shipments with a large share of all events (heavy hitters), a sign of stuck trackers."""
    return quality.find_hot_shipments(
        read_table(spark, data_dir, SHIPMENT_EVENTS), one_in
    )


@named_query
def approx_active_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active shipments and vehicles from sketches stored per region and day."""
    store = empty_store(spark, out_dir)
    sketches = summaries.activity_sketches(read_table(spark, data_dir, SHIPMENT_EVENTS))
    store.replace(summaries.ACTIVITY_SKETCHES, sketches)
    return summaries.active_counts(store.read(summaries.ACTIVITY_SKETCHES))
