"""Date expressions for ``timestamp_ntz`` columns stored in UTC. All are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    datediff,
    expr,
    floor,
    length,
    lit,
    month,
    overlay,
    substr,
    substring,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)

# ISO 8601 extended format: a date with an optional time, which may include a zone offset.
ISO_8601 = (
    r"\A\d{4}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
ISO_DATE_LENGTH = len("2025-06-30")
ISO_MINUTE_LENGTH = len("2025-06-30T12:00")


def as_date(day: date | str) -> date:
    """Convert a date, an ISO string or ``today`` (the current UTC date) to a ``date``."""
    if isinstance(day, date):
        return day
    return datetime.now(UTC).date() if day == "today" else date.fromisoformat(day)


def _epoch() -> Column:
    return expr("timestamp_ntz'1970-01-01 00:00:00'")


def day_of(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of a UTC timestamp in ``time_zone``."""
    if time_zone != "UTC":
        timestamp = convert_timezone(lit("UTC"), lit(time_zone), timestamp)
    return to_date(timestamp)


def truncate_to_month(value: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(value), "month")


def truncate_to_week(value: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(value), "week")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds as a ``bigint``."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(seconds_between(_epoch(), timestamp) / bucket_seconds).cast("bigint")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + expr("interval 1 microsecond") * unix_micros(instant)


def effective_date() -> Column:
    """Return the date an issue is charged: its completion date, falling back to its start, then its creation date."""
    return day_of(coalesce("completed_at", "started_at", "created_at"))


def iso_has_time(text: Column) -> Column:
    """Check whether a valid ISO 8601 string has a time component."""
    return length(text) > ISO_DATE_LENGTH


def iso_has_zone(text: Column) -> Column:
    """Check whether a valid ISO 8601 string ends in ``Z`` or a UTC offset."""
    time_part = substr(text, lit(ISO_DATE_LENGTH + 1))
    return time_part.endswith("Z") | time_part.contains("+") | time_part.contains("-")


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime to a UTC timestamp, or null if invalid. The zone defaults to UTC."""
    # Spark only parses a zone offset when the time includes seconds.
    lacks_seconds = substring(text, ISO_MINUTE_LENGTH + 1, 1) != ":"
    with_seconds = when(
        lacks_seconds, overlay(text, lit(":00"), ISO_MINUTE_LENGTH + 1, 0)
    ).otherwise(text)
    utc_timestamp = when(
        iso_has_zone(text), to_utc_ntz(with_seconds.try_cast("timestamp_ltz"))
    )
    return when(
        text.rlike(ISO_8601), utc_timestamp.otherwise(text.try_cast("timestamp_ntz"))
    )
