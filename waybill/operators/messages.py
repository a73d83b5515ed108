"""Decoding, validation and encoding of JSON tracker messages."""

from datetime import datetime
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    isnull,
    lit,
    to_json,
    when,
)

from waybill.functions.delays import is_delayed_by_hours
from waybill.functions.times import (
    TIMESTAMP_FORMAT_OPTIONS,
    timestamp_literal,
    parse_iso_timestamp,
)
from waybill.schemas import EVENT_FIELDS, REQUIRED_FIELDS, SHIPMENT_EVENTS

# Wire format: the event fields, with amounts as doubles and timestamps as strings.
WIRE_NAMES = {
    name: "timestamp" if name == "event_timestamp" else name for name in EVENT_FIELDS
}
WIRE_TYPES = {"decimal(10,2)": "double", "timestamp": "string"}
WIRE_SCHEMA = ", ".join(
    f"{WIRE_NAMES[name]}: {WIRE_TYPES.get(dtype, dtype)}"
    for name, dtype in EVENT_FIELDS.items()
)

# Column limits of the shipments table, in the order validation failures are reported.
MAX_LENGTHS = {
    "shipment_id": 20,
    "vehicle_id": 20,
    "warehouse_id": 20,
    "region": 50,
    "status": 20,
}
AMOUNT_FIELDS = ("weight_kg", "distance_km")
AMOUNT_LIMIT = 100_000_000


def decode_messages(messages: DataFrame, allow_non_finite: bool = False) -> DataFrame:
    """Add ``well_formed`` and the event fields of each payload, without dropping any messages.

    A missing, mistyped or unparseable field is null and does not affect the others. If the payload
    is not a JSON object, all are null. ``created_at_given`` distinguishes an unparseable creation
    time from a missing one. ``allow_non_finite`` parses "NaN" and "Infinity" as numbers.
    """
    fields = [
        (
            parse_iso_timestamp(f"event.{WIRE_NAMES[name]}").alias(name)
            if dtype == "timestamp"
            else f"event.{name}"
        )
        for name, dtype in EVENT_FIELDS.items()
    ]
    return _with_parsed_event(messages, allow_non_finite).select(
        *messages.columns,
        expr("event IS NOT NULL AS well_formed"),
        expr("(event.created_at != '') <=> true AS created_at_given"),
        *fields,
    )


def _with_parsed_event(messages: DataFrame, allow_non_finite: bool) -> DataFrame:
    """Add ``event``: a struct of the wire fields, or null unless the payload is one JSON object.

    Spark's parser ignores trailing text after an object, so each payload is wrapped in an envelope
    that must parse to the end. A random token is both the enclosing array's key and its end
    sentinel, so a payload cannot close that array or inject another. The parser also reports type
    mismatches and syntax errors identically. The few payloads with either are reparsed without
    typed fields to distinguish the two.
    """
    token = f"events_{token_hex(8)}"
    suffix = f',{{"seal":"{token}"}}],"complete":true}}'
    envelope = concat(lit(f'{{"{token}":['), "payload", lit(suffix))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
        "columnNameOfCorruptRecord": "faulty",
    }
    schema = f"{token} array<struct<{WIRE_SCHEMA}, seal: string>>, complete boolean, faulty string"
    is_json = (
        isnull("faulty") | from_json(envelope, "complete boolean", options)["complete"]
    )
    is_intact = expr(
        f"complete AND size({token}) = 2 AND get({token}, 1).seal = '{token}'"
    )
    event = when(is_intact & is_json, expr(f"{token}[0]"))
    # The generator blocks predicate pushdown, which would otherwise reparse every payload.
    parsed = messages.select(
        "*", inline_outer(array(from_json(envelope, schema, options)))
    )
    return parsed.select(*messages.columns, event.alias("event"))


def round_amounts(decoded: DataFrame) -> DataFrame:
    return decoded.withColumns({name: F.round(name, 2) for name in AMOUNT_FIELDS})


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Decode messages, round amounts to two decimals, and add ``accepted`` and ``failed_fields``.

    ``failed_fields`` lists every field that violates the shipments table's constraints, or is
    ``payload`` if the message is not a JSON object.
    """
    checks = {
        name: f"char_length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
    }
    checks |= {name: f"{name} IS NULL OR {checks[name]}" for name in REQUIRED_FIELDS}
    checks |= {name: f"abs({name}) >= {AMOUNT_LIMIT}" for name in AMOUNT_FIELDS}
    cases = ", ".join(
        f"CASE WHEN {failed} THEN '{name}' END" for name, failed in checks.items()
    )
    return (
        round_amounts(decode_messages(messages))
        .selectExpr(
            "*", f"if(well_formed, concat_ws(',', {cases}), 'payload') AS failed_fields"
        )
        .selectExpr("*", "failed_fields = '' AS accepted")
    )


def split_decodable(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into event feed rows and undecodable messages with their validation results.

    The feed is unvalidated, so it accepts missing and overlong ids. A payload is rejected only if
    it is not a JSON object or has an amount that overflows its type.
    """
    validated = validate_payloads(messages)
    is_undecodable = col("failed_fields").rlike("|".join(["payload", *AMOUNT_FIELDS]))
    events = validated.filter(~is_undecodable).withColumnRenamed(
        "message_seq", "ingest_seq"
    )
    return SHIPMENT_EVENTS.conform(events), validated.filter(is_undecodable)


def fill_missing_fields(decoded: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Apply defaults to decoded messages for the stateful jobs and flag delays by hours.

    A missing or unparseable event time and an unparseable creation time default to ``as_of``. An
    omitted estimate defaults to 0, while an explicit null stays null.
    """
    now = timestamp_literal(as_of)
    estimate = expr("""coalesce(
            estimated_delivery_hours,
            if(array_contains(json_object_keys(payload), 'estimated_delivery_hours'), NULL, 0)
        )""")
    filled = decoded.withColumns(
        {
            "estimated_delivery_hours": estimate,
            "created_at": coalesce("created_at", when(col("created_at_given"), now)),
            "event_timestamp": coalesce("event_timestamp", now),
        }
    )
    return filled.withColumn("is_delayed", is_delayed_by_hours())


def drop_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Keep the raw key and payload only for quarantined messages, to save cache space."""
    raw_cols = ("message_key", "payload")
    return validated.withColumns(
        {name: expr(f"if(accepted, NULL, {name})") for name in raw_cols}
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize events as JSON messages keyed by shipment id, preserving nulls and microseconds."""
    fields = ", ".join(
        f"{name} AS {wire_name}" for name, wire_name in WIRE_NAMES.items()
    )
    options = {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
    return events.select(
        col("ingest_seq").alias("message_seq"),
        col("shipment_id").alias("message_key"),
        to_json(expr(f"struct({fields})"), options).alias("payload"),
        "received_at",
    )
