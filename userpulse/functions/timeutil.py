"""Epoch arithmetic on timestamps, independent of the session time zone.

Clock hours and days are UTC and aligned to the epoch. All arithmetic is exact integer
arithmetic on microseconds, so far-future instants (for example an epoch given in milliseconds
where seconds were meant) floor correctly too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MAX_MICROS = 9_223_372_036_854_775_807
_UNITS = {
    "second": MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY,
}


def duration_micros(text: str) -> int:
    """Microseconds of a duration such as ``'1 hour'`` or ``'5 minutes'``."""
    number, unit = text.split()
    return int(number) * _UNITS[unit.removesuffix("s")]


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def micros_between(start: Column, end: Column) -> Column:
    """``end`` less ``start``, both in microseconds; distances beyond 64 bits become the largest or
    smallest number, so that they still compare like all others."""
    gap = F.try_subtract(end, start)
    return F.when(end >= start, F.coalesce(gap, F.lit(MAX_MICROS))).when(
        end < start, F.coalesce(gap, F.lit(-MAX_MICROS)))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a 64-bit integer column by a positive constant."""
    towards_zero = F.call_function("div", value, F.lit(divisor))
    return F.when(value % F.lit(divisor) < 0, towards_zero - 1).otherwise(towards_zero)


def floor_to(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned interval of length ``step_micros`` holding ``ts``."""
    us = micros(ts)
    start = F.try_subtract(us, F.pmod(us, F.lit(step_micros)))
    # The earliest interval begins before the first possible instant.
    return F.timestamp_micros(F.when(us.isNotNull(), F.coalesce(start, F.lit(-MAX_MICROS))))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    diff = micros(end).cast("decimal(19,0)") - micros(start).cast("decimal(19,0)")
    return ((diff - diff % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("bigint")
