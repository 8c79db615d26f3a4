"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    hour,
    lit,
    minute,
    timestamp_add,
    weekday,
)

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_interval(timestamp: Column | str, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` of a unit such as ``MINUTE`` or ``HOUR`` to a timestamp."""
    return timestamp_add(unit, lit(amount), timestamp)


def to_calendar_date(timestamp: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(timestamp).cast("date")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_interval(
        to_calendar_date(timestamp).cast("timestamp_ntz"), hour(timestamp), "HOUR"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return date_sub(to_calendar_date(timestamp), weekday(to_calendar_date(timestamp)))


def minute_of_week(timestamp: str) -> Column:
    """Return the number of whole minutes since Monday 00:00."""
    return (
        weekday(to_calendar_date(timestamp)) * MINUTES_PER_DAY
        + hour(timestamp) * 60
        + minute(timestamp)
    )
