"""Market holidays, covered days, trading days and the trading-session grid.

The grid of a pair is a fixed set of slots (16:31 to 22:59 at one minute, 389 a day) on
every calendar day from either leg's first to last tick day, weekends kept, holidays
removed.  Slots are numbered per pair across days - ``slot = day_rank * slots_per_day +
position`` - so that a bounded forward fill can count grid rows, across nights and
holidays, without a window over the whole history.  Only the small day table is ranked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickprep.functions.calendar import holiday_rules
from tickprep.functions.time import clock_ms, day_start_ms, utc_date, utc_timestamp, width_ms
from tickprep.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class SessionSpec:
    """Session hours (UTC, no daylight-saving shift) and the bar width of the grid.

    Slots start at ``open`` plus multiples of the width up to ``close`` inclusive.
    """

    open: str = "16:31"
    close: str = "22:59"
    width: str = "1min"

    @property
    def width_ms(self) -> int:
        return width_ms(self.width)

    @property
    def open_ms(self) -> int:
        return clock_ms(self.open)

    @property
    def slots_per_day(self) -> int:
        return (clock_ms(self.close) - self.open_ms) // self.width_ms + 1

    @property
    def bucket_offset(self) -> int:
        """Bucket starts of bars that meet this grid, modulo the width."""
        return self.open_ms % self.width_ms


def market_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Observed market holidays (``day, name``) from 1 January of ``first_year`` to
    31 December of ``last_year``.

    The year after is generated too, since its New Year's Day can be observed on
    31 December.
    """
    years = spark.range(first_year, last_year + 2).select(F.col("id").cast("int").alias("year"))
    days = years.select(F.inline(holiday_rules("year")))
    lo, hi = F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31))
    return (days.where(F.col("day").isNotNull() & F.col("day").between(lo, hi))
            .groupBy("day").agg(F.min("name").alias("name")))


def feed_holidays(spark: SparkSession, first_year: int | None, last_year: int | None) -> DataFrame:
    """Holidays over the feed's years plus one on each side."""
    if first_year is None:
        return market_holidays(spark, 1970, 1970).limit(0)
    return market_holidays(spark, first_year - 1, last_year + 1)


def tick_spans(clean: DataFrame) -> DataFrame:
    """Per symbol, the UTC dates of its first and last clean tick."""
    return clean.groupBy("symbol").agg(utc_date(F.min("time_msc")).alias("first_day"),
                                       utc_date(F.max("time_msc")).alias("last_day"))


def covered_days(spans: DataFrame, legs: DataFrame, symbols_bound: int | None) -> DataFrame:
    """``(pair_id, day)`` for every calendar day in either leg's tick span."""
    per_leg = legs.join(bounded_broadcast(spans, symbols_bound), "symbol")
    return (per_leg.select("pair_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
            .distinct())


def trading_days(covered: DataFrame, holidays: DataFrame) -> DataFrame:
    """Covered days that are not holidays; weekends stay.  Holidays are compared as dates."""
    return covered.join(F.broadcast(holidays.select("day")), "day", "left_anti").select("pair_id", "day")


def rank_days(days: DataFrame) -> DataFrame:
    """Number each pair's grid days 0, 1, ... in date order.

    The window runs over day rows only (at most one per calendar day per pair), never
    over bars or ticks.
    """
    order = Window.partitionBy("pair_id").orderBy("day")
    return days.withColumn("day_rank", (F.row_number().over(order) - 1).cast("long"))


def session_grid(grid_days: DataFrame, spec: SessionSpec) -> DataFrame:
    """One row per pair and slot: ``pair_id, day, day_rank, pos, slot, slot_ms``."""
    n = spec.slots_per_day
    slots = grid_days.select("pair_id", "day", "day_rank",
                             F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("pos"))
    return slots.select(
        "pair_id", "day", "day_rank", "pos",
        (F.col("day_rank") * n + F.col("pos")).alias("slot"),
        (day_start_ms("day") + spec.open_ms + F.col("pos").cast("long") * spec.width_ms).alias("slot_ms"))


def grid_with_datetime(grid: DataFrame) -> DataFrame:
    return grid.select("pair_id", "day", utc_timestamp("slot_ms").alias("datetime_utc"))
