"""Jobs building per-symbol bars and per-day quoting reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickprep.operators import bars as B
from tickprep.operators import hours as H
from tickprep.operators.clean import clean_ticks
from tickprep.operators.profile import feed_info
from tickprep.plans.common import load


def _clean(spark: SparkSession, data_dir: str):
    raw = load(spark, data_dir, "ticks")
    info = feed_info(raw)
    return clean_ticks(raw, info, with_seq=False), info


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return B.bars_with_datetime(B.ohlc_bars(clean, "1min"))


def ohlc_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return B.bars_with_datetime(B.ohlc_bars(clean, "1s"))


def ohlc_bars_any_width(spark: SparkSession, data_dir: str, width: str = "7min") -> DataFrame:
    """Bars of a width that need not divide a day, anchored at midnight of each symbol's
    first tick day."""
    clean, info = _clean(spark, data_dir)
    return B.bars_with_datetime(B.ohlc_bars(clean, width, "first_day", symbols_bound=info.symbols))


def raw_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return B.raw_baseline(clean, "1min")


def real_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return B.real_bars_approx(clean)


def daily_tick_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return H.daily_tick_hours(clean)


def broker_hours_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = _clean(spark, data_dir)
    return H.broker_hours_regimes(H.daily_tick_hours(clean))
