"""Thresholds kept night by night against thresholds over everything that had arrived."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from tests.builders import ms, tick, ticks_df
from tickprep.plans import store as jobs
from tickprep.sources.threshold_book import ThresholdBook
from tickprep.sources.tick_store import TickStore

FIRST = dt.date(2024, 1, 1)
DAY = 86_400_000


def made_up_feed() -> list[tuple]:
    """Five nights of quotes, some of them days late, repeated, displaced or invalid."""
    rng = np.random.default_rng(11)
    rows, start = [], ms("2024-01-01 00:00")
    for seq in range(600):
        at = start + int(rng.integers(0, 4)) * DAY + int(rng.integers(0, 60)) * 1000
        width = round(float(rng.choice([0.25, 1.0, 60.0], p=[0.9, 0.09, 0.01]) * rng.lognormal()) * 16) / 16
        bid = None if rng.random() < 0.05 else 10.0
        late = int(rng.integers(0, 4)) * DAY if rng.random() < 0.3 else 0
        arrival = min(at + late, start + 5 * DAY - 1) + 90_000
        rows.append(tick("AB"[seq % 2], at, bid, 10.0 + width, seq, ingested_ms=arrival))
    # Never valid, valid only from its second night on, and quiet on most nights.
    rows += [tick("none", start, None, 1.0, 900), tick("late", start, 0.0, 1.0, 901),
             tick("late", start, 1.0, 1.5, 902, ingested_ms=start + 2 * DAY), tick("late", start + 5, -1.0, 1.0, 903, start + 4 * DAY)]
    return rows + rows[:5]


def standing(rows: list[tuple], symbol: str, night: dt.date) -> dict[int, float]:
    """Spreads by ``seq`` of the quotes that stand once a night's rows have arrived."""
    last = {}
    for r in sorted(rows, key=lambda r: r[9]):
        if r[0] == symbol and r[10].date() <= night and r[2] and r[2] > 0 and r[3] >= r[2]:
            last[r[6]] = r
    return {r[9]: r[3] - r[2] for r in last.values()}


def expected(rows: list[tuple]) -> list[tuple]:
    found = []
    for symbol in sorted({r[0] for r in rows}):
        before = None
        for night in sorted({r[10].date() for r in rows if r[0] == symbol}):
            quotes = standing(rows, symbol, night)
            if not quotes:
                continue
            threshold = 5 * float(np.percentile(list(quotes.values()), 99))
            flips = 0 if before is None else sum(
                (width < threshold) != (width < before[1]) for seq, width in quotes.items() if seq in before[0])
            found.append((symbol, night, len(quotes), pytest.approx(threshold), flips))
            before = quotes, threshold
    return found


@pytest.mark.parametrize("nights", [[0, 2, 3, 3, 5], [9]])
def test_every_way_of_running_gives_the_thresholds_of_each_night(spark, tmp_dir, nights):
    rows = made_up_feed()
    want = expected(rows)
    assert sum(r[4] for r in want) > 0
    book = ThresholdBook(TickStore(spark, f"{tmp_dir}/store"), f"{tmp_dir}/thresholds")
    for night in nights:
        book.run(ticks_df(spark, rows), str(FIRST + dt.timedelta(days=night)))
    assert sorted(map(tuple, book.nights().collect())) == want


def test_a_run_that_failed_midway_can_be_repeated(spark, tmp_dir, monkeypatch):
    rows = made_up_feed()
    book = ThresholdBook(TickStore(spark, f"{tmp_dir}/store"), f"{tmp_dir}/thresholds")
    with monkeypatch.context() as patched:
        patched.setattr(ThresholdBook, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            book.run(ticks_df(spark, rows), "2024-01-09")
    assert book.nights().isEmpty()
    book.run(ticks_df(spark, rows), "2024-01-09")
    assert sorted(map(tuple, book.nights().collect())) == expected(rows)


def test_files_do_not_multiply_with_the_symbols(spark, tmp_dir, monkeypatch):
    start = ms("2024-01-01 12:00")
    rows = [tick(f"S{i:02}", start + day * DAY, 10.0, 11.0, 2 * i + day) for i in range(40) for day in range(2)]
    ticks_df(spark, rows).write.parquet(f"{tmp_dir}/feed/ticks.parquet")
    monkeypatch.setattr(jobs, "run_dir", lambda *_: f"{tmp_dir}/out")
    assert sorted(map(tuple, jobs.nightly_thresholds(spark, f"{tmp_dir}/feed").collect())) == expected(rows)
    assert len(list(Path(f"{tmp_dir}/out/store/ticks").glob("version=*/**/part-*.parquet"))) < 10
