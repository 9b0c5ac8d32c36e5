"""Timestamp and local calendar expressions.

Raw data is partitioned by UTC date. ``base_date`` and ``base_hour`` are wall-clock time in the
business time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "+09:00"

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_WITH_OFFSET = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected so that the system time zone is never used."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone.")
    return F.lit(dt)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``; return null for anything else."""
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    )
    return F.when(text.rlike(_ISO_WITH_OFFSET), with_seconds.try_cast("timestamp"))


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def window_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the tumbling window that contains a timestamp, aligned to the UTC epoch."""
    return F.timestamp_seconds(
        F.unix_seconds(timestamp) - F.pmod(F.unix_seconds(timestamp), F.lit(seconds))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def to_hour_number(date: str = "base_date", hour: str = "base_hour") -> Column:
    """Convert a local date and hour to hours since the epoch, so that hours are consecutive across midnight."""
    return F.unix_date(date).cast("long") * 24 + F.col(hour)


def date_of_hour(hour_number: Column) -> Column:
    """Return the local date of an hour number from :func:`to_hour_number`."""
    return F.date_from_unix_date(F.floor(hour_number / 24).cast("int"))


def hour_of_day(hour_number: Column) -> Column:
    """Return the local hour (0 to 23) of an hour number from :func:`to_hour_number`."""
    return F.pmod(hour_number, F.lit(24)).cast("long")


def split_hour_number(hour_number: Column) -> dict[str, Column]:
    """Split an hour number from :func:`to_hour_number` into ``base_date`` and ``base_hour`` columns."""
    return {
        "base_date": date_of_hour(hour_number),
        "base_hour": hour_of_day(hour_number),
    }


def floor_hour_number(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Round a timestamp down to a local hour and return its hour number (see :func:`to_hour_number`)."""
    return F.floor(F.unix_seconds(F.from_utc_timestamp(timestamp, zone)) / 3_600)


def ceil_hour_number(timestamp: Column, zone: str = LOCAL_ZONE) -> Column:
    """Round a timestamp up to a local hour and return its hour number (see :func:`to_hour_number`)."""
    return floor_hour_number(F.timestamp_micros(F.unix_micros(timestamp) - 1), zone) + 1


def hour_start(zone: str = LOCAL_ZONE) -> Column:
    """Return the start timestamp of the local hour given by ``base_date`` and ``base_hour``."""
    date_parts = [extract("base_date") for extract in (F.year, F.month, F.day)]
    return F.make_timestamp_ltz(
        *date_parts, F.col("base_hour").cast("int"), F.lit(0), F.lit(0), F.lit(zone)
    )


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date))


def day_type(date: Column, is_holiday: Column) -> Column:
    """Classify a date as ``holiday``, ``weekend`` or ``weekday``, in that precedence; null if there is no date."""
    return (
        F.when(is_holiday, "holiday")
        .when(F.weekday(date) >= 5, "weekend")
        .when(date.isNotNull(), "weekday")
    )
