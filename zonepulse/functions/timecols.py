"""Time-zone independent time arithmetic on timestamp columns.

All day and hour boundaries are UTC and computed from epoch microseconds, so
results never depend on the session time zone or daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp (with or without time zone)."""
    c = col_of(ts)
    return F.unix_micros(c.cast("timestamp"))


def from_micros(us) -> Column:
    return F.timestamp_micros(col_of(us))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def truncate(ts, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``step_micros`` holding ``ts``."""
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_hour_of_day(ts) -> Column:
    return (F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def iso_weekday(ts) -> Column:
    """1 = Monday .. 7 = Sunday, in UTC (1970-01-01 was a Thursday)."""
    days = F.floor(micros(ts) / MICROS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def seconds_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
