"""Exports and ordered outputs checked by round trip and brute force."""

from __future__ import annotations

import glob
import math

from tests.builders import bar_ticks, pairs_df, ticks_df
from tickprep.operators import clean as C
from tickprep.operators.fill import session_rows_with_datetime
from tickprep.operators.pairs import pair_bars_with_datetime
from tickprep.operators.prep import PairPrep
from tickprep.plans import cleaning
from tickprep.sources import export
from tickprep.sources.tables import read_table


def test_pair_csv_round_trip_with_one_header_and_empty_pairs(spark, tmp_dir):
    rows = bar_ticks("A", ["2024-01-02 16:31", "2024-01-02 16:32"]) + bar_ticks("B", ["2024-01-02 16:32"], 10)
    pairs = pairs_df(spark, [(1, "A", "B"), (2, "A", "NOPE")])
    prep = PairPrep(ticks_df(spark, rows), pairs)
    strict = pair_bars_with_datetime(prep.strict)
    export.write_pair_csv(strict, prep.pair_ids(), f"{tmp_dir}/csv")
    files = {int(p.split("pair_id=")[1].split("/")[0]): p for p in glob.glob(f"{tmp_dir}/csv/pair_id=*/*.txt")}
    assert sorted(files) == [1, 2]
    lines1 = open(files[1]).read().splitlines()
    assert lines1[0] == ",".join(export.DATA_COLUMNS) and len(lines1) == 2
    assert lines1[1].startswith("2024-01-02 16:32:00+00:00,")
    assert open(files[2]).read().splitlines() == [",".join(export.DATA_COLUMNS)]
    back = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_dir}/csv").where("pair_id = 1")
    row = back.collect()[0]
    want = strict.collect()[0]
    assert math.isclose(row["leg0_close"], want["leg0_close"]) and math.isclose(row["leg1_spread"], want["leg1_spread"])


def test_session_parquet_round_trip(spark, sf0001, tmp_dir):
    prep = PairPrep(read_table(spark, sf0001, "ticks"), read_table(spark, sf0001, "pairs"))
    session = session_rows_with_datetime(prep.session)
    export.write_pair_parquet(session, f"{tmp_dir}/pq")
    back = spark.read.parquet(f"{tmp_dir}/pq").select(*session.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, session.collect()))


def test_approx_cleaning_keeps_and_drops_by_rank_bounds(spark, sf0001):
    raw = read_table(spark, sf0001, "ticks")
    deduped = C.with_spread(C.keep_last(raw)).collect()
    spreads = {}
    for r in deduped:
        spreads.setdefault(r["symbol"], []).append(r["spread"])
    kept = {(r["symbol"], r["time_msc"]) for r in C.clean_ticks(raw, accuracy=C.APPROX_ACCURACY).collect()}
    for r in deduped:
        values = sorted(spreads[r["symbol"]])
        n = len(values)
        lo = values[max(1, math.floor(0.989 * n)) - 1]
        hi = values[min(n, math.ceil(0.991 * n) + 1) - 1]
        if r["spread"] < 5 * lo:
            assert (r["symbol"], r["time_msc"]) in kept
        if r["spread"] >= 5 * hi:
            assert (r["symbol"], r["time_msc"]) not in kept


def test_sorted_ticks_are_in_symbol_and_time_order(spark, sf0001):
    rows = cleaning.sort_ticks(spark, sf0001).collect()
    keys = [(r["symbol"].encode(), r["datetime_utc"]) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert len(rows) == cleaning.clean_ticks(spark, sf0001).count()
