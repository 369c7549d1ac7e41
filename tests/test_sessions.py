"""Holidays, the session grid and the bounded forward fill."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import bar_ticks, ms, pairs_df, tick, ticks_df
from tickprep.operators import reports as R
from tickprep.operators.fill import with_fill_flags
from tickprep.operators.prep import PairPrep
from tickprep.operators.sessions import SessionSpec, market_holidays

CLOSED = {
    2021: ["01-01", "01-18", "02-15", "05-31", "06-18", "07-05", "09-06", "11-25", "12-24", "12-31"],
    2022: ["01-17", "02-21", "05-30", "06-20", "07-04", "09-05", "11-24", "12-26"],
    2023: ["01-02", "01-16", "02-20", "05-29", "06-19", "07-04", "09-04", "11-23", "12-25"],
    2024: ["01-01", "01-15", "02-19", "05-27", "06-19", "07-04", "09-02", "11-28", "12-25"],
    2025: ["01-01", "01-20", "02-17", "05-26", "06-19", "07-04", "09-01", "11-27", "12-25"],
}


def test_holiday_calendar(spark):
    days = sorted(r["day"] for r in market_holidays(spark, 2021, 2025).collect())
    expected = sorted(dt.date.fromisoformat(f"{y}-{d}") for y, ds in CLOSED.items() for d in ds)
    assert days == expected


def weekend_feed(spark):
    minutes = ["2024-01-05 16:30", "2024-01-05 16:33", "2024-01-05 22:58", "2024-01-08 16:40"]
    rows = bar_ticks("A", minutes, 0) + bar_ticks("B", minutes, 100, price=50.0)
    return ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")])


def session_minutes(prep):
    return sorted(r["slot_ms"] for r in prep.session.collect())


def test_fill_crosses_the_weekend(spark):
    raw, pairs = weekend_feed(spark)
    prep = PairPrep(raw, pairs)
    got = session_minutes(prep)
    fri = [ms("2024-01-05 16:33") + i * 60_000 for i in range(6)] + [ms("2024-01-05 22:58"), ms("2024-01-05 22:59")]
    sat = [ms("2024-01-06 16:31") + i * 60_000 for i in range(4)]
    mon = [ms("2024-01-08 16:40") + i * 60_000 for i in range(6)]
    assert got == sorted(fri + sat + mon)
    flagged = with_fill_flags(prep.session).collect()
    assert sum(r["leg0_real"] for r in flagged) == 3
    rec = R.reconcile(prep.pair_ids(), prep.strict_keys(), prep.session_keys()).collect()[0]
    assert (rec["strict_rows"], rec["session_rows"], rec["lost"], rec["added"]) == (4, 18, 1, 15)


def test_daily_fill_stops_at_midnight(spark):
    raw, pairs = weekend_feed(spark)
    got = session_minutes(PairPrep(raw, pairs, fill_scope="session"))
    assert len(got) == 14 and not any(ms("2024-01-06") <= t < ms("2024-01-07") for t in got)


def test_filled_bar_copies_the_whole_bar(spark):
    raw, pairs = weekend_feed(spark)
    rows = {r["slot_ms"]: r for r in PairPrep(raw, pairs).session.collect()}
    real, copy = rows[ms("2024-01-05 16:33")], rows[ms("2024-01-05 16:38")]
    assert all(real[f"leg0_{f}"] == copy[f"leg0_{f}"] for f in ("open", "high", "low", "close", "bid", "ask", "spread"))
    assert ms("2024-01-05 16:39") not in rows


def test_five_minute_bars_meet_the_grid(spark):
    rows = bar_ticks("A", ["2024-01-02 16:33"]) + bar_ticks("B", ["2024-01-02 16:33"], 10)
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]),
                    spec=SessionSpec(width="5min"), fill_limit=0)
    assert session_minutes(prep) == [ms("2024-01-02 16:31")]
    strict5 = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]), strict_width="5min")
    assert [r["bar_ms"] for r in strict5.strict.collect()] == [ms("2024-01-02 16:30")]


def test_holiday_on_the_first_day_is_removed(spark):
    rows = (bar_ticks("A", ["2024-01-01 16:31", "2024-01-02 16:31"])
            + bar_ticks("B", ["2024-01-01 16:31", "2024-01-02 16:31"], 10))
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]))
    assert [r["day"] for r in prep.grid_days.collect()] == [dt.date(2024, 1, 2)]
    assert prep.grid.count() == 389


def test_third_symbol_does_not_change_the_pair(spark):
    base = bar_ticks("A", ["2024-01-02 16:31", "2024-01-02 17:00"]) + bar_ticks("B", ["2024-01-02 16:35"], 10)
    extra = bar_ticks("C", ["2024-01-02 16:40"], 20)
    one = session_minutes(PairPrep(ticks_df(spark, base), pairs_df(spark, [(1, "A", "B")])))
    two = PairPrep(ticks_df(spark, base + extra), pairs_df(spark, [(1, "A", "B"), (2, "A", "C")]))
    assert one == sorted(r["slot_ms"] for r in two.session.where("pair_id = 1").collect())


def test_legs_that_never_overlap(spark):
    rows = bar_ticks("A", ["2024-01-02 16:31"]) + bar_ticks("B", ["2024-01-03 18:00"], 10)
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]))
    assert prep.session.count() == 0
    corr = R.correlations(prep.pair_ids(), {"session": prep.session}).collect()[0]
    assert corr["rows"] == 0 and corr["correlation"] is None


def test_constant_leg_has_null_correlation(spark):
    minutes = [f"2024-01-02 16:{m}" for m in range(31, 40)]
    rows = [tick("A", ms(m), 100.0, 100.5, i) for i, m in enumerate(minutes)] + bar_ticks("B", minutes, 50)
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]))
    corr = R.correlations(prep.pair_ids(), {"session": prep.session}).collect()[0]
    assert corr["rows"] == 9 + 5 and corr["correlation"] is None


@pytest.mark.parametrize("scope", ["grid", "session"])
def test_offer_fill_matches_row_counting_fill(spark, sf0001, scope):
    """The slot-offer fill equals a forward fill that counts grid rows (brute force)."""
    from tickprep.sources.tables import read_table

    prep = PairPrep(read_table(spark, sf0001, "ticks"), read_table(spark, sf0001, "pairs"), fill_scope=scope)
    n = prep.spec.slots_per_day
    real = {(r["pair_id"], r["leg"], r["slot"]) for r in prep.grid_bars.select("pair_id", "leg", "slot").collect()}
    slots = {}
    for r in prep.grid.select("pair_id", "slot").collect():
        slots.setdefault(r["pair_id"], []).append(r["slot"])
    expected = set()
    for pid, ss in slots.items():
        for leg in (0, 1):
            last = None
            have = {}
            for s in sorted(ss):
                if (pid, leg, s) in real:
                    last = s
                if scope == "session" and last is not None and last // n != s // n:
                    last = None
                if last is not None and s - last <= 5:
                    have[s] = True
            for s in have:
                expected.add((pid, leg, s))
    got = set()
    for r in prep.filled.collect():
        for leg in (0, 1):
            if r[f"leg{leg}_close"] is not None:
                got.add((r["pair_id"], leg, r["slot"]))
    assert got == expected


def test_session_hours_do_not_shift_in_summer(spark):
    rows = []
    for day in ("2024-01-10", "2024-07-10"):
        rows += bar_ticks("A", [f"{day} 16:31"], len(rows)) + bar_ticks("B", [f"{day} 16:31"], len(rows) + 50)
    prep = PairPrep(ticks_df(spark, rows), pairs_df(spark, [(1, "A", "B")]), fill_limit=0)
    assert session_minutes(prep) == [ms("2024-01-10 16:31"), ms("2024-07-10 16:31")]


def test_strict_five_minute_bars_agree_with_unfilled_session_rows(spark, sf0001):
    from tickprep.operators.fill import session_rows_with_datetime, with_fill_flags
    from tickprep.operators.sessions import SessionSpec
    from tickprep.plans import pair_tables
    from tickprep.plans.common import pair_prep

    strict = pair_tables.session_bars_5min_strict(spark, sf0001)
    rows = {(r["pair_id"], r["datetime_utc"]): tuple(r) for r in strict.collect()}
    assert rows and {t.minute % 5 for _, t in rows} == {1}
    session = with_fill_flags(pair_prep(spark, sf0001, spec=SessionSpec(width="5min")).session)
    real = session_rows_with_datetime(session.where("leg0_real and leg1_real")).collect()
    assert real and all(rows[r["pair_id"], r["datetime_utc"]] == tuple(r) for r in real)
