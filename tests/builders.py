"""Small feeds built by the tests.  All quotes here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tickprep.schema import PAIRS, TICKS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC ``YYYY-MM-DD HH:MM[:SS[.fff]]`` text."""
    value = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int((value - EPOCH).total_seconds() * 1000)


def tick(symbol: str, time_msc: int, bid, ask, seq: int, ingested_ms: int | None = None) -> tuple:
    arrival = EPOCH + dt.timedelta(milliseconds=ingested_ms if ingested_ms is not None else time_msc + 100)
    return (symbol, time_msc // 1000, bid, ask, 0.0, 0, time_msc, 6, 0.0, seq, arrival)


def ticks_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TICKS)


def pairs_df(spark, legs: list[tuple[int, str, str]]):
    created = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(pid, a, b, created, None) for pid, a, b in legs], PAIRS)


def bar_ticks(symbol: str, minutes: list[str], seq0: int = 0, price: float = 100.0) -> list[tuple]:
    """One valid quote in each given minute (at its 10th second)."""
    rows = []
    for i, m in enumerate(minutes):
        t = ms(m) + 10_000
        rows.append(tick(symbol, t, price + i / 8, price + i / 8 + 0.25, seq0 + i))
    return rows
