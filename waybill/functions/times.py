"""Date and time expressions. Days and hours use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from waybill.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# ISO-8601 timestamps, with or without separators: a calendar date, optionally followed by the
# hour and minute, seconds and an offset.
ISO_DATE = r"(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
ISO_MINUTE = r"[T ](?<hour>\d\d)(?<colon>:?)(?<minute>\d\d)"
ISO_SECONDS = r"\k<colon>(?<second>\d\d(?:[.,]\d+)?)"
ISO_OFFSET = r"(?<offset>Z|[+-]\d\d(?::?\d\d)?)"
ISO_TIMESTAMP_PATTERN = (
    rf"\A{ISO_DATE}(?:{ISO_MINUTE}(?:{ISO_SECONDS})?{ISO_OFFSET}?)?\z"
)
STRICT_ISO_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{ISO_OFFSET}\z"
)

# Timestamp options for JSON and CSV. Spark's default format truncates to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(timestamp: datetime | Column) -> Column:
    """Return ``timestamp`` as a column, treating a naive datetime as UTC."""
    if isinstance(timestamp, Column):
        return timestamp
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def in_lookback_window(
    timestamp: ColumnOrName, as_of: datetime, lookback: timedelta = DAY
) -> Column:
    """Check whether a timestamp is strictly after ``as_of - lookback``, with no upper bound."""
    return as_column(timestamp) > timestamp_literal(as_of - lookback)


def in_time_range(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive."""
    return as_column(timestamp).between(
        timestamp_literal(start), timestamp_literal(end)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    epoch_days = floor(unix_seconds(timestamp) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def floor_timestamp(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def minute_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(floor(unix_seconds(timestamp) / 60), lit(DAY // MINUTE))


def format_minute_of_day(minute: ColumnOrName) -> Column:
    """Format a minute of the day as ``HH:mm``, such as ``23:05``."""
    minute = as_column(minute)
    return format_string("%02d:%02d", floor(minute / 60), minute % 60)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_hours(microseconds: ColumnOrName) -> Column:
    return as_column(microseconds) / to_micros(HOUR)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp to microsecond precision; null if malformed or out of range.

    Timestamps without an offset are treated as UTC. A plain cast would use the session time zone
    instead, and would also accept strings such as ``2025`` or ``12:30``.
    """
    text = as_column(text)
    normalized = regexp_replace(
        text,
        ISO_TIMESTAMP_PATTERN,
        "${year}-${month}-${day}T${hour}:${minute}:${second}${offset}",
    )
    zero_filled = regexp_replace(
        translate(normalized, ",", "."), r"(?<=[T:])(?!\d)", "00"
    )
    with_offset = regexp_replace(zero_filled, r"T[\d:.]+\z", "$0Z")
    iso_string = when(text.rlike(STRICT_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), with_offset
    )
    return iso_string.try_cast("timestamp")
