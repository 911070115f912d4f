"""Strict parsing of the text day and time of purchases, and date arithmetic.

All expressions are built-in Spark functions (JVM side, inside whole-stage
codegen) and do not depend on the session time zone: event times are built
from epoch seconds, so they are UTC instants whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD' and 'HH:MM:SS' with hours 00-23, minutes and seconds 00-59.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """The calendar day written as 'YYYY-MM-DD'; NULL when absent or not a real day."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def valid_time(c: Column | str) -> Column:
    """True when the text is a real 'HH:MM:SS' time of day (NULL is not valid)."""
    return F.coalesce(_col(c).rlike(TIME_PATTERN), F.lit(False))


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight of a valid 'HH:MM:SS'; NULL otherwise."""
    c = _col(c)
    seconds = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return F.when(valid_time(c), seconds)


def event_micros(day: Column | str, time: Column | str) -> Column:
    """Microseconds since the epoch of a day and a 'HH:MM:SS' read as UTC."""
    return (
        F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY + seconds_of_day(time)
    ) * MICROS_PER_SECOND


def event_time(day: Column | str, time: Column | str) -> Column:
    """The UTC instant of a parsed day and a text time; NULL if either is invalid."""
    return F.timestamp_micros(event_micros(day, time))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def add_days(d: Column | str, days: Column | str) -> Column:
    """Date plus the whole part of a day count; NULL when the count is NULL."""
    return F.date_add(_col(d), F.floor(_col(days)).cast("int"))


def iso_weekday(d: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp of the start of the UTC hour of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))
