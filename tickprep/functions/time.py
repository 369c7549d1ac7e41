"""UTC day, bucket and session arithmetic on epoch milliseconds.

Everything is integer arithmetic on ``long`` columns, so it stays inside whole-stage
code generation and does not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

_WIDTH = re.compile(r"^\s*(\d+)\s*(ms|s|sec|min|m|h|d)\s*$")
_UNIT_MS = {"ms": 1, "s": MS_PER_SECOND, "sec": MS_PER_SECOND, "min": MS_PER_MINUTE,
            "m": MS_PER_MINUTE, "h": 3_600_000, "d": MS_PER_DAY}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_ms(width) -> int:
    """Bar width in milliseconds from ``"1min"``, ``"1s"``, ``"7min"``, ``"1h"`` or an int."""
    if isinstance(width, int):
        value = width
    else:
        m = _WIDTH.match(str(width))
        if not m:
            raise ValueError(f"unsupported bar width: {width!r}")
        value = int(m.group(1)) * _UNIT_MS[m.group(2)]
    if value <= 0:
        raise ValueError("bar width must be positive")
    return value


def clock_ms(hhmm: str) -> int:
    """Milliseconds after midnight of a ``HH:MM`` clock time."""
    hours, minutes = hhmm.split(":")
    return (int(hours) * 60 + int(minutes)) * MS_PER_MINUTE


def utc_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(col(ms))


def epoch_ms(ts) -> Column:
    """A timestamp as epoch milliseconds (sub-millisecond digits are dropped)."""
    return F.unix_millis(col(ts))


def unix_day(ms) -> Column:
    """Days since 1970-01-01 of the UTC date holding the instant; midnight starts a day."""
    ms = col(ms)
    # The numerator is an exact multiple of a day, so the division is exact.
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(unix_day(ms))


def day_start_ms(day) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(col(day)).cast("long") * F.lit(MS_PER_DAY)


def ms_of_day(ms) -> Column:
    """Milliseconds since the UTC midnight before the instant."""
    return F.pmod(col(ms), F.lit(MS_PER_DAY))


def bucket_start(ms, width: int, offset: int = 0) -> Column:
    """Start of the left-closed bucket of ``width`` ms holding ``ms``.

    Buckets start at ``offset + k * width`` for integer ``k``; ``offset`` may itself be a
    column (a per-row origin such as the midnight of a symbol's first day).
    """
    ms = col(ms)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return ms - F.pmod(ms - off, F.lit(width))


def hhmm(ms) -> Column:
    """Zero-padded ``HH:MM`` of the UTC clock time of epoch milliseconds."""
    minute = (ms_of_day(ms) - F.pmod(ms_of_day(ms), F.lit(MS_PER_MINUTE))) / F.lit(MS_PER_MINUTE)
    minute = minute.cast("int")
    return F.format_string("%02d:%02d", (minute / 60).cast("int"), F.pmod(minute, F.lit(60)))
