"""Date and time helpers. All times are wall-clock times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    explode,
    expr,
    get,
    lit,
    month,
    pmod,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from slotwise.functions.arithmetic import as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive start hours of the afternoon and evening time blocks.
AFTERNOON_START_HOUR = 12
EVENING_START_HOUR = 17


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def time_block(hour: Column | str) -> Column:
    """Bucket an hour into morning, afternoon or evening."""
    hour = as_column(hour)
    return (
        when(hour < AFTERNOON_START_HOUR, "morning")
        .when(hour < EVENING_START_HOUR, "afternoon")
        .otherwise("evening")
    )


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return get(lit(list(WEEKDAYS)), F.weekday(date_col))


def weekday_on_or_after(date_col: Column | str, weekday: Column | str) -> Column:
    """Return the first date on or after ``date_col`` that falls on ``weekday`` (Monday is 0)."""
    return date_add(date_col, pmod(as_column(weekday) - F.weekday(date_col), 7))


def explode_date_range(
    start_date: Column | str, end_date: Column | str, step: int = 1
) -> Column:
    """Generate one row every ``step`` days from ``start_date`` to ``end_date``, inclusive."""
    start = unix_date(start_date)
    stop = unix_date(end_date)
    epoch_days = when(start <= stop, sequence(start, stop, lit(step)))
    return explode(transform(epoch_days, date_from_unix_date))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )
