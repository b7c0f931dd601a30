"""Epoch-millisecond text and UTC calendar arithmetic.

The app sends event times as epoch milliseconds in text, usually with a
fraction (``1730537664000.0``). A plain cast to a number fails under ANSI
mode, so the integer part is taken with a regular expression instead. All day
and hour boundaries are computed with integer arithmetic on epoch values, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Plain decimal text, optionally padded with white space; group 1 is the integer part.
PLAIN_DECIMAL = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division of a long rounding towards minus infinity, exact for any long."""
    exact_multiple = value - F.pmod(value, F.lit(divisor))
    return F.call_function("div", exact_multiple, F.lit(divisor))



def epoch_millis(text: Column) -> Column:
    """Integer part of epoch-millisecond text as a long, NULL unless plain and in years 1-9999."""
    ms = F.regexp_extract(text, PLAIN_DECIMAL, 1).try_cast("long")
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def event_day(ms: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of an epoch-millisecond long."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int")).cast("string")


def event_time(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond long, cut to whole seconds (floor)."""
    return F.timestamp_seconds(floor_div(ms, 1000))


def utc_day(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")).cast("string")


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed-length bucket holding ``ts``, aligned to 1970-01-01 UTC."""
    us = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))
