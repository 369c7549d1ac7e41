"""Baskets on the session grid, lead and lag, and bad prints, on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import bar_ticks, ms, pairs_df, tick, ticks_df
from tickprep.operators.baskets import basket_members, sync_baskets, wide_basket
from tickprep.operators.clean import keep_last, with_spread
from tickprep.operators.bars import ohlc_bars
from tickprep.operators.discovery import discover_pairs
from tickprep.operators.lead_lag import lead_lag_profile
from tickprep.operators.pairs import pair_legs
from tickprep.operators.prep import PairPrep
from tickprep.operators.spikes import mark_price_spikes


def minute(day: str, at: int) -> str:
    return f"{day} {16 + (31 + at) // 60}:{(31 + at) % 60:02d}"


def bars_of(spark, minutes: dict[str, list[str]]):
    return ohlc_bars(with_spread(keep_last(ticks_df(spark, [t for s, m in minutes.items() for t in bar_ticks(s, m)]))))


def closed(spark, *days: str):
    return spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")


def listed(spark, **baskets: list[str]):
    return spark.createDataFrame([(b, s) for b, symbols in baskets.items() for s in symbols], "basket string, symbol string")


def test_further_members_remove_nothing(spark):
    tue = [minute("2024-01-02", i) for i in range(12)]
    bars = bars_of(spark, {"A": tue, "B.x": tue[2:4], "C": tue[:1], "lonely": tue})
    members = basket_members(listed(spark, first=["C", "B.x", "A", "A", "unknown"], second=["lonely"]), bars)
    rows = sync_baskets(bars, members, closed(spark, "2024-01-01")).orderBy("datetime_utc", "symbol").collect()
    assert {r["basket"] for r in rows} == {"first"}
    # B.x has bars in minutes 2 and 3, which reach up to minute 8.
    assert sorted({r["datetime_utc"].minute for r in rows}) == [31 + i for i in range(2, 9)]
    assert [r["symbol"] for r in rows] == ["A", "B.x", "C"] * 7
    third = [r["close"] for r in rows if r["symbol"] == "C"]
    assert third[:4] == [100.125] * 4 and third[4:] == [None] * 3


def test_a_basket_can_be_laid_out_in_columns(spark):
    tue = [minute("2024-01-02", i) for i in range(3)]
    bars = bars_of(spark, {"A": tue, "B.x": tue})
    synced = sync_baskets(bars, basket_members(listed(spark, one=["A", "B.x"]), bars), closed(spark, "2024-01-01"))
    wide = wide_basket(synced, ["A", "B.x"])
    assert wide.columns[:3] == ["datetime_utc", "A_open", "A_high"] and "B.x_close" in wide.columns
    assert wide.where(F.col("`A_close`") == F.col("`B.x_close`")).count() == wide.count() == 8  # three bars and five filled slots


def test_closed_days_replace_the_holiday_calendar(spark):
    days = ["2024-03-28", "2024-03-29", "2024-04-01"]  # Good Friday lies in between
    minutes = [minute(d, i) for d in days for i in range(2)]
    raw = ticks_df(spark, bar_ticks("A", minutes) + bar_ticks("B", minutes, 100))
    pairs = pairs_df(spark, [(1, "A", "B")])

    def session_days(**options) -> set[str]:
        return {r["day"].isoformat() for r in PairPrep(raw, pairs, **options).session.select("day").distinct().collect()}

    assert "2024-03-29" in session_days()
    assert "2024-03-29" not in session_days(closed_days=closed(spark, "2024-03-29"))


def test_swapped_legs_mirror_the_lags(spark):
    minutes = [minute("2024-01-02", i) for i in range(40)]
    prices = [100 + (i * i * 7 % 11) / 4 for i in range(42)]
    rows = [tick("A", ms(m), prices[i + 2], prices[i + 2] + 0.25, i) for i, m in enumerate(minutes)]
    rows += [tick("B", ms(m), prices[i], prices[i] + 0.25, 100 + i) for i, m in enumerate(minutes)]  # two minutes behind A
    bars = ohlc_bars(with_spread(keep_last(ticks_df(spark, rows))))
    legs = pair_legs(pairs_df(spark, [(1, "A", "B"), (2, "B", "A"), (3, "A", "A"), (4, "A", "none")]))
    found = {(r["pair_id"], r["lag"]): (r["observations"], r["correlation"]) for r in lead_lag_profile(bars, legs, 8).collect()}
    assert len(found) == 33
    assert found[1, 2][1] == pytest.approx(1) and max(found[1, k][1] for k in range(-5, 6) if k != 2) < 0.9
    for k in range(-5, 6):
        assert found[1, k] == pytest.approx(found[2, -k])
    assert found[3, 0][1] == pytest.approx(1)


def test_bad_prints_are_judged_by_the_days_median(spark):
    rows = [tick("A", ms("2024-01-02 10:00") + i, p, p, i) for i, p in enumerate([10.0, 10.0, 100.0, 12.0, 12.5])]
    rows += [tick("B", ms("2024-01-02 10:00") + i, p, p, 10 + i) for i, p in enumerate([1.0, 50.0])]  # no majority
    marked = mark_price_spikes(with_spread(keep_last(ticks_df(spark, rows))), 2)
    assert marked.count() == 7
    spikes = marked.where("spike").collect()
    assert [(r["symbol"], r["bid"], r["day_median"]) for r in spikes] == [("A", 100.0, 12.0)]


def test_blocks_do_not_matter_when_searching_for_pairs(spark):
    rows = [(f"S{i:02d}", d, d - 1, float((i % 5 + 1) * (d * 7 % 13) + (d * i * 11 % 17))) for i in range(14) for d in range(40) if (i + d) % 9]
    rows += [("flat", d, d - 1, 0.25) for d in range(40)]
    returns = spark.createDataFrame(rows, "symbol string, day_no int, before int, ret double")
    classes = spark.createDataFrame([("x", s) for s in sorted({r[0] for r in rows})], "asset_class string, symbol string")

    def found(block: int) -> list[tuple]:
        return sorted((r["symbol"], r["position"], r["partner"], r["days"], round(r["correlation"], 9))
                      for r in discover_pairs(returns, classes, block=block).collect())

    whole = found(100)
    assert len(whole) == 14 * 5 and found(4) == whole and found(1) == whole
