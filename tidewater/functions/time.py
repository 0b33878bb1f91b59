"""Time arithmetic on epoch microseconds.

Windows here are aligned to 1970-01-01 00:00 UTC and half-open, so a row
exactly on a boundary belongs to the later window.  Everything is computed on
``unix_micros`` with built-in expressions, which keeps it inside whole-stage
code generation and independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def micros(duration: str | int) -> int:
    """Duration in microseconds, from an int or text like '5 seconds' or '1 MINUTE'."""
    if isinstance(duration, int):
        return duration
    total = 0
    parts = re.findall(r"(\d+)\s*([a-zA-Z]+)", duration)
    if not parts:
        raise ValueError(f"not a duration: {duration!r}")
    for n, unit in parts:
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS:
            raise ValueError(f"unknown time unit in {duration!r}")
        total += int(n) * _UNITS[unit]
    return total


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_of(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_time(ts: str | Column, size: str | int, offset: str | int = 0) -> Column:
    """Start of the window of length ``size`` holding ``ts`` (null stays null)."""
    size_us = micros(size)
    off_us = micros(offset)
    us = epoch_micros(ts)
    return from_micros(us - F.pmod(us - F.lit(off_us), F.lit(size_us)))


def shift(ts: str | Column, delta: str | int) -> Column:
    """``ts`` moved forward by a duration (an int is microseconds)."""
    return from_micros(epoch_micros(ts) + F.lit(micros(delta)))


def back(ts: str | Column, delta: str | int) -> Column:
    """``ts`` moved back by a duration (an int is microseconds)."""
    return from_micros(epoch_micros(ts) - F.lit(micros(delta)))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone.

    Text without an explicit offset or zone gets ``Z`` appended before the cast.
    """
    has_zone = bool(re.search(r"(Z|[+-]\d\d:?\d\d|UTC)$", text.strip()))
    return F.lit(text if has_zone else text.strip() + "Z").cast("timestamp")
