"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    day,
    floor,
    format_string,
    lit,
    monthname,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# Inclusive range of epoch seconds covering the years 1 to 9999.
_EARLIEST, _LATEST = -62135596800, 253402300799


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp of the form 2024-03-25T10:00:00Z, returning null for anything else."""
    return when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(_EARLIEST, _LATEST), seconds))


def utc_timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from a UTC string such as '2024-04-01 00:00:00'."""
    return lit(f"{text}Z").cast("timestamp")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_utc_label(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with an English month name, e.g. 'Apr-02 15:00'."""
    date = to_utc_date(timestamp)
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    hour = floor(second_of_day / _SECONDS_PER_HOUR)
    minute = floor(second_of_day % _SECONDS_PER_HOUR / 60)
    return format_string("%s-%02d %02d:%02d", monthname(date), day(date), hour, minute)
