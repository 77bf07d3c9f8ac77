"""UTC date and time arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofweek,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# JSON options for ISO 8601 in UTC. Spark's default format truncates timestamps to milliseconds.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def truncate_to_hour(dt: datetime) -> datetime:
    return to_utc(dt).replace(minute=0, second=0, microsecond=0)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=epoch_micros)


def timestamp_lit(dt: datetime) -> Column:
    return lit(to_utc(dt))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros(offset))


def time_bucket_index(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counting from 0 at the epoch."""
    return floor_div(unix_micros(timestamp), micros(bucket_width))


def time_bucket_start(bucket_index: Column, bucket_width: timedelta) -> Column:
    """Return the start timestamp of a time bucket. Inverse of ``time_bucket_index``."""
    return timestamp_micros(bucket_index.cast("long") * micros(bucket_width))


def hour_start(timestamp: Column | str) -> Column:
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def weekday_number(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(timestamp))


def weekday_name(day_of_week: Column) -> Column:
    return element_at(lit(list(WEEKDAY_NAMES)), day_of_week)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday_number(timestamp).isin(1, 7)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed between two timestamps, e.g. 31 from 10:00:59 to 10:31:00."""
    return time_bucket_index(end, MINUTE) - time_bucket_index(start, MINUTE)
