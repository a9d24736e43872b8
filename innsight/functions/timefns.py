"""Calendar and clock arithmetic on zone-less timestamps.

All expressions here work on TIMESTAMP_NTZ / DATE values and never depend on
the session time zone, so results are the same on every cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'YYYY-MM-DD HH:MM:SS' text."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A DATE literal from a date, datetime or 'YYYY-MM-DD' text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def midnight(d: Column) -> Column:
    """A DATE as the TIMESTAMP_NTZ at its midnight."""
    return d.cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"
_US_PER_MINUTE = 60_000_000
_US_PER_HOUR = 3_600_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def _floor_div(us: Column, unit: int) -> Column:
    return F.floor(us / F.lit(float(unit))).cast("long")


def hour_boundaries(start: Column, end: Column) -> Column:
    """Number of hour boundaries crossed from start to end (09:59 -> 10:01 is 1)."""
    return _floor_div(epoch_micros(end), _US_PER_HOUR) - _floor_div(epoch_micros(start), _US_PER_HOUR)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed from start to end."""
    return (_floor_div(epoch_micros(end), _US_PER_MINUTE)
            - _floor_div(epoch_micros(start), _US_PER_MINUTE))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact elapsed seconds (fractional) from start to end."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """Exact elapsed hours (fractional) from start to end."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(d), "month")


def minutes_of_day(text: Column) -> Column:
    """'HH:MM' or 'HH:MM:SS' as minutes after midnight; seconds are ignored."""
    parts = F.split(F.trim(text), ":")
    return parts.getItem(0).cast("int") * 60 + parts.getItem(1).cast("int")


def span_minutes(start_text: Column, end_text: Column) -> Column:
    """Minutes from a start to an end clock time; crossing midnight wraps."""
    return F.pmod(minutes_of_day(end_text) - minutes_of_day(start_text) + MINUTES_PER_DAY,
                  F.lit(MINUTES_PER_DAY))


def hhmm(text: Column) -> Column:
    """A clock time as 'HH:MM' (seconds dropped)."""
    return F.substring(F.trim(text), 1, 5)
