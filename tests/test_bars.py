"""Bars: widths that do not divide a day, rollups, the dense baseline."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import ms, tick, ticks_df
from tickprep.operators import bars as B
from tickprep.operators.clean import clean_ticks
from tickprep.sources.tables import read_table


def test_seven_minute_bars_anchor_at_first_day_midnight(spark):
    rows = [tick("A", ms("2024-01-02 00:00:30"), 100.0, 100.5, 1), tick("A", ms("2024-01-03 00:05"), 100.0, 100.5, 2)]
    clean = clean_ticks(ticks_df(spark, rows), with_seq=False)
    got = sorted(r["bar_ms"] for r in B.ohlc_bars(clean, "7min", "first_day", symbols_bound=1).collect())
    origin = ms("2024-01-02 00:00")
    second = ms("2024-01-03 00:05")
    assert got == [origin, origin + (second - origin) // 420_000 * 420_000]
    plain = sorted(r["bar_ms"] for r in B.ohlc_bars(clean, "7min").collect())
    assert plain[0] == ms("2024-01-01 23:56")


def test_rollup_equals_bars_from_ticks(spark, sf0001):
    clean = clean_ticks(read_table(spark, sf0001, "ticks"), with_seq=False)
    minute = B.ohlc_bars(clean, "1min")
    for width, offset in (("5min", 60_000), ("1h", 0)):
        direct = B.ohlc_bars(clean, width, "session" if offset else "epoch")
        rolled = B.rollup_bars(minute, width, offset)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, rolled.select(*direct.columns).collect()))


def test_bar_law_and_baseline(spark, sf0001):
    clean = clean_ticks(read_table(spark, sf0001, "ticks"), with_seq=False)
    bars = B.ohlc_bars(clean, "1min")
    assert bars.where((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))).count() == 0
    base = B.raw_baseline(clean)
    spans = bars.groupBy("symbol").agg(((F.max("bar_ms") - F.min("bar_ms")) / 60_000 + 1).alias("n"))
    assert base.count() == int(spans.agg(F.sum("n")).first()[0])
    assert base.where(F.col("raw").isNotNull()).count() == bars.count()


def test_approximate_active_minutes(spark, sf0001):
    clean = clean_ticks(read_table(spark, sf0001, "ticks"), with_seq=False)
    exact = {r["symbol"]: r["n"] for r in B.ohlc_bars(clean).groupBy("symbol").agg(F.count("*").alias("n")).collect()}
    for r in B.real_bars_approx(clean).collect():
        assert abs(r["active_minutes"] - exact[r["symbol"]]) <= 0.1 * exact[r["symbol"]]


def test_baseline_buckets_may_be_longer_than_a_day(spark):
    rows = [tick("A", ms("2024-01-02 10:00"), 100.0, 100.5, 1), tick("A", ms("2024-01-09 10:00"), 101.0, 101.5, 2)]
    got = [(r["datetime_utc"], r["raw"]) for r in B.raw_baseline(clean_ticks(ticks_df(spark, rows)), "2d").orderBy("datetime_utc").collect()]
    assert [raw for _, raw in got] == [100.25, None, None, 101.25]
    assert {(b[0] - a[0]).days for a, b in zip(got, got[1:])} == {2}
