"""Episodes and trades against a walk over each pair's whole history.  All series are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickprep.operators.prep import PairPrep
from tickprep.operators.reversion import reversion_episodes, with_distance
from tickprep.operators.trades import backtest, walk_forward
from tickprep.sources.tables import read_table

MINUTES = ("pair_id long, day date, slot_ms long, z double, beta double, real boolean, "
           "leg0_bid double, leg0_ask double, leg1_bid double, leg1_ask double")


def made_up_minutes() -> list[tuple]:
    """Slow and quick spreads, with zeros, minutes without a hedge, quiet days and filled minutes."""
    rng = np.random.default_rng(3)
    rows = []
    for pair, keep in ((1, 0.5), (2, 0.9), (3, 0.99), (4, 0.0)):
        z = 0.0
        for day in range(12):
            for minute in range(int(rng.integers(1, 40))):
                z = keep * z + rng.normal() * (1.5 if keep < 0.95 else 0.4)
                shown = None if rng.random() < 0.05 or day == 5 else 0.0 if rng.random() < 0.03 else z
                bid0, bid1 = 100 + rng.normal(), 50 + rng.normal()
                rows.append((pair, dt.date(2024, 1, 1) + dt.timedelta(days=day), day * 1000 + minute, shown,
                             None if shown is None else float(rng.normal()), bool(rng.random() < 0.7),
                             bid0, bid0 + 0.1, bid1, bid1 + 0.2))
    rows.append((5, dt.date(2024, 1, 1), 0, -2.0, 1.0, True, 1.0, 1.5, 1.0, 1.5))
    return rows


def expected_episodes(rows: list[tuple], entry: float) -> list[tuple]:
    found = []
    for pair in sorted({r[0] for r in rows}):
        current = None
        for _, _, at, z, *_ in sorted(r for r in rows if r[0] == pair and r[3] is not None):
            if current and z * current["side"] <= 0:
                found.append((pair, current["opened"], at, current["side"], current["minutes"], current["peak"]))
                current = None
            if current is None and abs(z) >= entry:
                current = {"opened": at, "side": 1 if z > 0 else -1, "minutes": 0, "peak": 0.0}
            if current:
                current["minutes"] += 1
                current["peak"] = max(current["peak"], abs(z))
        if current:
            found.append((pair, current["opened"], None, current["side"], current["minutes"], current["peak"]))
    return found


def expected_trades(rows: list[tuple], entry: float) -> list[tuple]:
    """Looks ahead from each signal to the minute that carries it out."""
    found = []
    for pair in sorted({r[0] for r in rows}):
        mine = sorted(r for r in rows if r[0] == pair)

        def first(start, test):
            return next((i for i in range(start, len(mine)) if test(mine[i])), None)

        at = 0
        while (signal := first(at, lambda r: r[3] is not None and abs(r[3]) >= entry)) is not None:
            z, beta = mine[signal][3:5]
            opened = first(signal + 1, lambda r: r[5])
            if opened is None:
                break
            side = -1 if z > 0 else 1
            back = first(opened, lambda r: r[3] is not None and r[3] * z <= 0)
            closed = None if back is None else first(back + 1, lambda r: r[5])
            if closed is None:
                found.append((pair, entry, mine[opened][2], None, side, beta, None))
                break
            profit = 0.0
            for units0, units1, row in ((side, -side * beta, mine[opened]), (-side, side * beta, mine[closed])):
                bid0, ask0, bid1, ask1 = row[6:]
                profit -= units0 * (ask0 if units0 > 0 else bid0) + units1 * (ask1 if units1 > 0 else bid1)
            found.append((pair, entry, mine[opened][2], mine[closed][2], side, beta, profit))
            at = closed
    return found


def same(got, expected: list[tuple]) -> None:
    got = sorted(map(tuple, got.collect()), key=lambda r: r[:3])
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected, key=lambda r: r[:3])):
        assert a == pytest.approx(b)


@pytest.mark.parametrize("entry", [1.0, 2.0])
def test_episodes_match_a_walk_over_time(spark, entry):
    rows = made_up_minutes()
    expected = expected_episodes(rows, entry)
    assert len(expected) > 50
    same(reversion_episodes(spark.createDataFrame(rows, MINUTES), entry), expected)


def test_trades_match_a_walk_over_time(spark):
    rows = made_up_minutes()
    expected = expected_trades(rows, 1.0) + expected_trades(rows, 2.0)
    assert len(expected) > 50 and any(r[3] is None for r in expected)
    same(backtest(spark.createDataFrame(rows, MINUTES), (1.0, 2.0)), expected)


def test_settings_are_chosen_by_past_profit_alone(spark):
    """Made-up trades: the narrow setting earns early, the wide one later; one pays off only in the end."""
    week = 7 * 86_400_000
    start = 4 * 86_400_000  # the first Monday of 1970
    trades = [(1, 1.0, 10, 5, 50, 3.0), (1, 2.0, 10, 6, 60, 0.1 + 0.2), (1, 2.0, 20, 6, 60, 0.3),
              (1, 2.0, 10, week + 5, week + 6, 9.0), (1, 2.0, 20, week + 5, week + 6, 9.0),
              (1, 1.0, 10, week + 7, 3 * week, 100.0), (1, 3.0, 10, 8, None, None)]
    rows = [(p, e, w, start + o, None if c is None else start + c, profit) for p, e, w, o, c, profit in trades]
    made = spark.createDataFrame(rows, "pair_id long, entry double, window int, opened_ms long, closed_ms long, profit double")
    minutes = spark.createDataFrame([(1, start + n * week + 9) for n in range(5)] + [(2, start)], "pair_id long, slot_ms long")
    got = sorted(map(tuple, walk_forward(made, minutes).collect()))
    monday = dt.date(1970, 1, 5)
    assert got == [
        (1, monday + dt.timedelta(weeks=1), 1.0, 10, 3.0, 1, 100.0),
        (1, monday + dt.timedelta(weeks=2), 2.0, 10, pytest.approx(9.3), 0, 0.0),
        (1, monday + dt.timedelta(weeks=3), 2.0, 10, pytest.approx(9.3), 0, 0.0),
        (1, monday + dt.timedelta(weeks=4), 1.0, 10, 103.0, 0, 0.0)]


def test_no_minutes_give_no_episodes_or_trades(spark):
    empty = spark.createDataFrame([], MINUTES)
    assert reversion_episodes(empty).isEmpty() and backtest(empty).isEmpty()


def test_distance_uses_the_hedge_of_the_day_before(spark, sf001):
    prep = PairPrep(read_table(spark, sf001, "ticks"), read_table(spark, sf001, "pairs"))
    rows = with_distance(prep.session, prep.grid_days_bound, days=5, min_rows=20).toPandas()
    checked = 0
    for _, pair in rows.groupby("pair_id"):
        days = sorted(pair["day"].unique())
        for before, day in zip([None, *days], days):
            today = pair[pair["day"] == day]
            rank = None if before is None else pair.loc[pair["day"] == before, "day_rank"].iloc[0]
            past = pair[:0] if before is None else pair[(pair["day_rank"] <= rank) & (pair["day_rank"] > rank - 5)]
            if len(past) < 20 or np.ptp(past["leg1_close"]) == 0:
                assert today["z"].isna().all()
                continue
            beta, alpha = np.polyfit(past["leg1_close"], past["leg0_close"], 1)
            rms = np.sqrt(np.mean((past["leg0_close"] - alpha - beta * past["leg1_close"]) ** 2))
            if rms < 1e-6:  # both legs the same series
                assert today["z"].isna().all()
                continue
            assert np.allclose(today["z"], (today["leg0_close"] - alpha - beta * today["leg1_close"]) / rms, atol=1e-5)
            checked += 1
    assert checked > 20
