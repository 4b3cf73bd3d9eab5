"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return lit(dt)


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by exactly ``offset``."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``interval``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def ceil_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``interval``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(
        epoch_micros + pmod(-epoch_micros, lit(to_micros(interval)))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as an ISO 8601 UTC string truncated to milliseconds, like ``2025-01-02T00:05:00.000Z``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return when(isnotnull(ts), btrim(to_json(array(ts), options), lit('["]')))


def time_sequence(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive, ``step`` apart, at second precision."""
    epoch_seconds = sequence(
        unix_seconds(start), unix_seconds(end), lit(step // SECOND)
    )
    return epoch_seconds.cast("array<timestamp>")
