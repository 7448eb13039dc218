"""Timestamp arithmetic, UTC truncation, parsing and formatting, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO 8601 timestamp with a zone offset. Legacy writers emitted the redundant suffix "+00:00Z", which means UTC.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:\+00:00Z|Z|[+-](?:[01]\d|2[0-3]):\d\d)\z"


def utc_floor(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_seconds``, such as a minute or an hour."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, interval_seconds))


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the UTC date of ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no zone offset."""
    timestamp = F.replace(text, F.lit("+00:00Z"), F.lit("Z")).try_cast("timestamp")
    # Spark's cast only supports offsets up to 18 hours, so apply larger ones manually.
    local_time = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_minutes = (
        F.right(text, F.lit(6)).try_cast("interval hour to minute").cast("long")
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.coalesce(timestamp, add_seconds(local_time, -offset_minutes * MINUTE)),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """``instant`` as ``2026-03-09T10:11:12.123456+00:00``, a form that sorts in time order."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.when(
        F.isnotnull(timestamp),
        F.btrim(F.to_json(F.array(timestamp), options), F.lit('["]')),
    )
