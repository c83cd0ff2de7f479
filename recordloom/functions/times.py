"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

# ISO 8601 with seven fractional digits and an explicit zero offset.
ROUND_TRIP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'0+00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp. Adding an interval instead would depend on the session time zone's DST rules."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def interval_start(timestamp: Column, width: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width interval, aligned to the Unix epoch."""
    return timestamp_micros(
        unix_micros(timestamp) - pmod(unix_micros(timestamp), lit(to_micros(width)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(interval_start(timestamp, day)) / day.total_seconds()).cast("int")
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_micros(
        ((timestamp_ntz - epoch).cast("decimal(19,6)") * 1_000_000).cast("bigint")
    )


def format_round_trip(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string, such as ``2025-03-01T08:05:09.1230000+00:00``.

    Uses ``to_csv`` because it accepts a time zone, whereas ``date_format`` always uses the session time zone.
    """
    options = {"timestampFormat": ROUND_TRIP_FORMAT, "timeZone": "UTC"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def has_expired(expires_at: Column, as_of: Column) -> Column:
    """Return true if the caller-supplied ``as_of`` time is at or after ``expires_at``."""
    return as_of >= expires_at
