"""Cleaning: validation before dedup, keep-last by delivery order, the spike threshold."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import ms, tick, ticks_df
from tickprep.operators import clean as C
from tickprep.operators.bars import ohlc_bars

T0 = ms("2024-01-02 16:31")


def case_rows():
    # seq, offset, bid, ask - the order of the steps decides the outcome of each row.
    spec = [(1, 0, 100, 100.5), (2, 0, 101, 101.5), (3, 1000, None, 101), (4, 2000, math.nan, 101),
            (5, 3000, 0, 101), (6, 4000, 102, 101), (7, 5000, 102, 102), (8, 6000, 103, 103.25),
            (9, 6000, 104, 103), (10, 59999, 99, 99.5), (11, 60000, 100, 100.25)]
    return [tick("X", T0 + off, None if b is None else float(b), float(a), seq) for seq, off, b, a in spec]


def test_validation_then_dedup_then_bars(spark):
    raw = ticks_df(spark, case_rows())
    kept = {r["seq"] for r in C.keep_last(raw).collect()}
    assert kept == {2, 7, 8, 10, 11}
    bars = {r["bar_ms"]: r for r in ohlc_bars(C.clean_ticks(raw, with_seq=False)).collect()}
    first, second = bars[T0], bars[T0 + 60_000]
    assert (first["open"], first["high"], first["low"], first["close"]) == (101.25, 103.125, 99.25, 99.25)
    assert (first["bid"], first["ask"], first["spread"]) == (99.0, 99.5, 0.5)
    assert (second["open"], second["close"], second["bid"], second["ask"]) == (100.125, 100.125, 100.0, 100.25)


def test_nan_and_null_sides_never_pass(spark):
    raw = ticks_df(spark, [tick("X", T0, math.nan, 101.0, 1), tick("X", T0 + 1, 100.0, math.nan, 2),
                           tick("X", T0 + 2, None, 101.0, 3), tick("X", T0 + 3, 100.0, 100.0, 4)])
    assert [r["seq"] for r in C.valid_quotes(raw).collect()] == [4]
    assert [r["seq"] for r in C.drop_missing_quotes(raw).collect()] == [4]
    normal = C.normalize_ticks(raw).orderBy("seq").collect()
    assert normal[0]["bid"] is None and normal[1]["ask"] is None


def test_exact_threshold_and_strict_comparison(spark):
    rows = []
    for symbol, odd_spread in (("A", 1.25), ("B", 1.0), ("Z", 0.0)):
        base = 0.0 if symbol == "Z" else 0.25
        for i in range(201):
            s = odd_spread if i == 200 else base
            rows.append(tick(symbol, T0 + i, 100.0, 100.0 + s, i))
    raw = ticks_df(spark, rows)
    thr = {r["symbol"]: r for r in C.spread_thresholds(C.keep_last(raw)).collect()}
    assert thr["A"]["threshold"] == 1.25 and thr["B"]["threshold"] == 1.25 and thr["Z"]["threshold"] == 0
    assert all(thr[s]["ticks"] == 201 for s in "ABZ")
    counts = {r["symbol"]: r["count"] for r in C.clean_ticks(raw).groupBy("symbol").count().collect()}
    assert counts == {"A": 200, "B": 201}


def test_funnel_adds_up(spark, sf0001):
    from tickprep.sources.tables import read_table

    raw = read_table(spark, sf0001, "ticks")
    for r in C.cleaning_funnel(raw).collect():
        steps = r["missing"] + r["nonpositive"] + r["crossed"] + r["duplicates"] + r["spikes"] + r["kept"]
        assert steps == r["raw_rows"]


def test_approx_threshold_rank_error(spark, sf0001):
    from tickprep.sources.tables import read_table

    raw = read_table(spark, sf0001, "ticks")
    deduped = C.keep_last(raw)
    approx = {r["symbol"]: r for r in C.spread_thresholds(deduped, accuracy=C.APPROX_ACCURACY).collect()}
    spreads = {}
    for r in C.with_spread(deduped).select("symbol", "spread").collect():
        spreads.setdefault(r["symbol"], []).append(r["spread"])
    for symbol, values in spreads.items():
        values.sort()
        n = len(values)
        p = approx[symbol]["p99_spread"]
        ranks = [i + 1 for i, v in enumerate(values) if v == p]
        assert ranks and min(abs(k - 0.99 * n) for k in ranks) <= 0.001 * n + 1


quote = st.tuples(st.integers(0, 40), st.sampled_from([None, math.nan, 0.0, -1.0, 100.0, 100.5, 101.0]),
                  st.sampled_from([None, math.nan, 0.0, 100.0, 100.5, 101.0, 102.0]))


@settings(max_examples=15, deadline=None)
@given(st.lists(quote, min_size=1, max_size=40))
def test_keep_last_matches_brute_force(spark, quotes):
    rows = [tick("S", T0 + t, b, a, seq) for seq, (t, b, a) in enumerate(quotes)]
    got = {(r["time_msc"], r["seq"]) for r in C.keep_last(ticks_df(spark, rows)).collect()}
    best = {}
    for seq, (t, b, a) in enumerate(quotes):
        ok = (b is not None and a is not None and not math.isnan(b) and not math.isnan(a)
              and b > 0 and a > 0 and a >= b)
        if ok and (t not in best or seq > best[t]):
            best[t] = seq
    assert got == {(T0 + t, s) for t, s in best.items()}


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from tickprep.sources.tables import read_table

    raw = read_table(spark, sf0001, "ticks")
    a = sorted(map(tuple, C.clean_ticks(raw).collect()))
    b = sorted(map(tuple, C.clean_ticks(raw.repartition(7, "seq").sortWithinPartitions("bid")).collect()))
    assert a == b
