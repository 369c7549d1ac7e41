"""Cheap facts about a feed that bound the size of derived per-key tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.time import MS_PER_DAY


@dataclass(frozen=True)
class FeedInfo:
    """Distinct symbols and the time span of a tick feed.

    One small aggregate over two columns gives these; they bound every per-symbol,
    per-day and per-year table the operators broadcast.
    """

    symbols: int
    first_ms: int | None
    last_ms: int | None

    @property
    def span_days(self) -> int:
        if self.first_ms is None:
            return 0
        return self.last_ms // MS_PER_DAY - self.first_ms // MS_PER_DAY + 1

    @property
    def first_year(self) -> int | None:
        return None if self.first_ms is None else _year(self.first_ms)

    @property
    def last_year(self) -> int | None:
        return None if self.last_ms is None else _year(self.last_ms)


def _year(ms: int) -> int:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).year


def feed_info(ticks: DataFrame) -> FeedInfo:
    """Count distinct symbols and find the first and last ``time_msc`` of a raw feed."""
    row = ticks.agg(F.count_distinct("symbol").alias("n"),
                    F.min("time_msc").alias("lo"),
                    F.max("time_msc").alias("hi")).first()
    return FeedInfo(int(row["n"]), row["lo"], row["hi"])
