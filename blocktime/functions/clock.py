"""Helpers for clock times and UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# The year and month reported in the flight record. They can be null or inconsistent with the flight date.
MONTH_COLUMNS = ("flight_year", "flight_month")
END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)
MINUTES_PER_DAY = 1_440

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60e6
# A cast alone would also accept surrounding whitespace, NaN or a type suffix.
_DECIMAL_HOURS_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def hhmm_to_hour(hhmm: str) -> Column:
    """Extract the hour from an hhmm time: 1759 is hour 17, and 2400 is hour 24."""
    return (col(hhmm) / 100).cast("int")


def hhmm_to_minutes(hhmm: str) -> Column:
    """Convert an hhmm time to minutes since midnight; 2400 is the next midnight."""
    return hhmm_to_hour(hhmm) * 60 + col(hhmm) % 100


def flight_month_start() -> Column:
    """Truncate ``fl_date`` to the month as ``fl_month``, the partition column for date-keyed tables."""
    return trunc("fl_date", "month").alias("fl_month")


def utc_midnight(date_col: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)


def parse_utc_offset(offset_col: str) -> Column:
    """Parse an airport's UTC offset in hours, returning null unless it is a plain decimal number."""
    return when(
        col(offset_col).rlike(_DECIMAL_HOURS_PATTERN),
        col(offset_col).try_cast("double"),
    )


def local_time_to_timestamp(
    date_col: str, minutes: Column, offset_hours: Column
) -> Column:
    """Convert a local date and minutes since midnight to a timestamp. Daylight saving time is ignored."""
    micros = unix_micros(utc_midnight(date_col)) + rint(
        (minutes - offset_hours * 60) * _MICROS_PER_MINUTE
    )
    return timestamp_micros(micros.try_cast("bigint"))


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes between two timestamps, negative if ``end`` is before ``start``."""
    return (unix_micros(end).cast("double") - unix_micros(start)) / _MICROS_PER_MINUTE


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, truncated to the second."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp_col), lit("1970-01-01").cast("timestamp_ntz")
    )


def format_utc(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return to_utc_timestamp_ntz(timestamp_col).cast("string")


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal. ``F.lit`` would interpret a naive datetime in the system time zone."""
    return lit(to_utc(dt).isoformat()).cast("timestamp_ltz")


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal. ``F.lit`` would fail on a mistyped year with fewer than four digits."""
    return lit(day.isoformat()).cast("date")
