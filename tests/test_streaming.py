"""Streaming jobs give the batch results and survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import EPOCH, ms, pairs_df, tick, ticks_df
from tickprep.operators import clean as C
from tickprep.plans import streams
from tickprep.sources.tables import read_table
from tickprep.streaming.bars import MinuteBars


def land_in_two_parts(spark, data_dir: str, folder: str):
    """Copy the feed into a landing folder as two files, split by delivery order."""
    raw = read_table(spark, data_dir, "ticks")
    cut = raw.agg(F.percentile_approx("seq", 0.5)).first()[0]
    raw.where(F.col("seq") <= cut).coalesce(1).write.parquet(f"{folder}/part1")
    raw.where(F.col("seq") > cut).coalesce(1).write.parquet(f"{folder}/part2")
    return raw


def move_part(folder: str, part: str, landing: str):
    import glob
    import shutil

    for i, f in enumerate(sorted(glob.glob(f"{folder}/{part}/*.parquet"))):
        shutil.copy(f, f"{landing}/{part}-{i}.parquet")


def test_ingest_stream_restart_keeps_every_row_once(spark, sf0001, tmp_dir):
    import os

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    raw = land_in_two_parts(spark, sf0001, f"{tmp_dir}/parts")
    move_part(f"{tmp_dir}/parts", "part1", landing)
    first = streams.ingest_stream(spark, landing, f"{tmp_dir}/out").count()
    move_part(f"{tmp_dir}/parts", "part2", landing)
    back = streams.ingest_stream(spark, landing, f"{tmp_dir}/out")  # restart, same checkpoint
    assert 0 < first < raw.count()
    cols = ["symbol", "time_msc", "seq", "bid", "ask"]
    key = lambda r: tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(key, back.select(*cols).collect())) == sorted(map(key, raw.select(*cols).collect()))


def test_dedup_stream_equals_batch(spark, sf0001, tmp_dir):
    import os

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    raw = land_in_two_parts(spark, sf0001, f"{tmp_dir}/parts")
    move_part(f"{tmp_dir}/parts", "part1", landing)
    streams.dedup_stream(spark, landing, f"{tmp_dir}/out").count()
    move_part(f"{tmp_dir}/parts", "part2", landing)
    got = streams.dedup_stream(spark, landing, f"{tmp_dir}/out")
    want = C.with_datetime(C.keep_last(raw), ["symbol", "datetime_utc", "bid", "ask", "seq"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_minute_bar_stream_sets_late_quotes_aside(spark, tmp_dir):
    import os

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    t = ms("2024-01-02 16:31")
    rows = [tick("A", t + 1000, 100.0, 100.5, 1), tick("A", t + 2000, 101.0, 101.5, 2),
            tick("A", t + 2000, 102.0, 102.5, 3),                       # replaces seq 2
            tick("A", t + 65_000, 99.0, 99.5, 4),
            tick("A", t + 3000, 90.0, 90.5, 5, ingested_ms=t + 3000 + 11 * 60_000),  # late
            tick("A", t + 30 * 60_000, 98.0, 98.5, 6)]
    ticks_df(spark, rows).coalesce(1).write.parquet(f"{landing}/feed")
    bars = streams.minute_bar_stream(spark, f"{landing}/feed", f"{tmp_dir}/out")
    got = {r["datetime_utc"].strftime("%H:%M"): r for r in bars.collect()}
    assert sorted(got) == ["16:31", "16:32", "17:01"]
    assert (got["16:31"]["open"], got["16:31"]["close"], got["16:31"]["high"]) == (100.25, 102.25, 102.25)
    assert [r["late_rows"] for r in MinuteBars(spark, f"{tmp_dir}/out").late_counts().collect()] == [1]


def test_a_quote_stamped_ahead_closes_no_other_minute(spark, tmp_dir):
    """Deliveries in turn: the second holds a quote five hours ahead of its arrival."""
    t = ms("2024-01-02 16:31")
    deliveries = [[tick("A", t, 100.0, 100.5, 1), tick("B", t, 50.0, 50.5, 2)],
                  [tick("A", t + 5 * 3_600_000, 101.0, 101.5, 3, ingested_ms=t + 60_000)],
                  [tick("A", t + 90_000, 102.0, 102.5, 4), tick("B", t + 100_000, 51.0, 51.5, 5)],
                  [tick("B", t + 15 * 60_000, 52.0, 52.5, 6), tick("A", t, 100.0, 100.5, 1)]]
    landing, closed = f"{tmp_dir}/landing", []
    for rows in deliveries:
        ticks_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        bars = streams.minute_bar_stream(spark, landing, f"{tmp_dir}/out")
        closed.append(MinuteBars(spark, f"{tmp_dir}/out").closed().count())
    assert closed == [0, 0, 0, 4]
    assert sorted((r["symbol"], r["datetime_utc"].strftime("%H:%M")) for r in bars.collect()) == [
        ("A", "16:31"), ("A", "16:32"), ("A", "21:31"), ("B", "16:31"), ("B", "16:32"), ("B", "16:46")]
    # A redelivery after its minute has closed is set aside and changes nothing.
    ticks_df(spark, deliveries[0]).coalesce(1).write.mode("append").parquet(landing)
    assert streams.minute_bar_stream(spark, landing, f"{tmp_dir}/out").count() == 6


def test_streamed_session_table_matches_batch_from_the_same_bars(spark, sf0001, tmp_dir):
    """The streamed table equals the batch session table built from the streamed bars
    (no spike filter), on every minute the final watermark has closed."""
    import os

    from tickprep.functions.time import epoch_ms
    from tickprep.operators.fill import session_rows_with_datetime
    from tickprep.operators.prep import PairPrep
    from tickprep.operators.profile import feed_info

    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    raw = land_in_two_parts(spark, sf0001, f"{tmp_dir}/parts")
    move_part(f"{tmp_dir}/parts", "part1", landing)
    pairs = read_table(spark, sf0001, "pairs")
    out = f"{tmp_dir}/out"
    streams.session_table_stream(spark, landing, pairs, out).count()
    move_part(f"{tmp_dir}/parts", "part2", landing)
    got = streams.session_table_stream(spark, landing, pairs, out)
    bars = (MinuteBars(spark, out).closed().withColumn("bar_ms", epoch_ms("datetime_utc"))
            .drop("datetime_utc"))
    want = session_rows_with_datetime(PairPrep(None, pairs, info=feed_info(raw), bars=bars).session)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_session_table_follows_bars_across_gaps(spark, tmp_dir):
    """After each delivery of made-up bars the streamed table equals the batch table."""
    import os

    from tests.builders import pairs_df
    from tickprep.functions.time import epoch_ms
    from tickprep.operators.fill import session_rows_with_datetime
    from tickprep.operators.prep import PairPrep
    from tickprep.operators.profile import FeedInfo
    from tickprep.streaming import session as SS
    from tickprep.streaming.bars import BARS
    from tickprep.streaming.feed import run_available

    pairs = pairs_df(spark, [(1, "A", "B"), (2, "C", "D")])
    bars_path, table = f"{tmp_dir}/bars", f"{tmp_dir}/session"
    os.makedirs(bars_path)

    def deliver(*bars):
        rows = [(symbol, EPOCH + dt.timedelta(milliseconds=ms(at)), *[float(i)] * 7) for i, (symbol, at) in enumerate(bars)]
        if rows:
            spark.createDataFrame(rows, BARS).coalesce(1).write.mode("append").parquet(bars_path)
        run_available(SS.start_session_updates(spark, bars_path, pairs, table, f"{tmp_dir}/checkpoint"))
        got = sorted(map(tuple, SS.read_session_table(spark, table).collect()))
        all_bars = spark.read.schema(BARS).parquet(bars_path).withColumn("bar_ms", epoch_ms("datetime_utc")).drop("datetime_utc")
        info = FeedInfo(4, ms("2024-01-01"), ms("2024-12-31"))
        want = session_rows_with_datetime(PairPrep(None, pairs, info=info, bars=all_bars).session)
        assert got == sorted(map(tuple, want.collect()))
        return [r[1].strftime("%d %H:%M") for r in got if r[0] == 1], [r[1].strftime("%d %H:%M") for r in got if r[0] == 2]

    assert deliver() == ([], [])
    friday, _ = deliver(("A", "2024-01-05 22:58"), ("B", "2024-01-05 22:58"), ("C", "2024-01-05 22:58"))
    assert friday == ["05 22:58", "05 22:59"]
    # Monday's bars open the weekend, into which Friday's bars are carried.
    monday, _ = deliver(("A", "2024-01-08 16:40"), ("B", "2024-01-08 16:40"))
    assert len(monday) == 12 and "06 16:34" in monday
    # D starts weeks later: its first slots follow C's last one directly.
    _, late = deliver(("D", "2024-01-29 16:31"))
    assert late == ["29 16:31", "29 16:32", "29 16:33", "29 16:34"]
    # C's next bar opens the days between, so the 29th loses its rows.
    _, displaced = deliver(("C", "2024-02-02 17:00"))
    assert displaced == []


def tables_in_parts(spark, folder: str) -> str:
    """Input tables whose feed is a folder of several files: two minutes of both legs of a pair, and a
    later quote that closes them."""
    rows = [tick(s, ms(f"2024-01-02 17:0{m}"), 10.0, 10.5, 2 * m + i) for m in (0, 1) for i, s in enumerate("AB")]
    rows.append(tick("C", ms("2024-01-02 18:00"), 10.0, 10.5, 4))
    ticks_df(spark, rows).repartition(3).write.parquet(f"{folder}/ticks.parquet")
    pairs_df(spark, [(1, "A", "B")]).write.parquet(f"{folder}/pairs.parquet")
    return folder


def test_streams_store_and_deduplicate_a_feed_in_parts(spark, tmp_dir):
    data = tables_in_parts(spark, f"{tmp_dir}/data")
    assert sorted(r["seq"] for r in streams.stream_ingest_ticks(spark, data).collect()) == [0, 1, 2, 3, 4]
    assert sorted(r["seq"] for r in streams.stream_dedup_ticks(spark, data).collect()) == [0, 1, 2, 3, 4]


def test_deduplication_of_a_feed_without_files_is_empty(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    assert streams.dedup_stream(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out").count() == 0


def test_minute_bars_of_a_feed_in_parts(spark, tmp_dir):
    bars = streams.stream_minute_bars(spark, tables_in_parts(spark, f"{tmp_dir}/data")).collect()
    assert sorted((r["symbol"], r["datetime_utc"].minute) for r in bars) == [("A", 0), ("A", 1), ("B", 0), ("B", 1), ("C", 0)]


def test_minute_bars_of_a_feed_without_files_are_none(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    assert streams.minute_bar_stream(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out").count() == 0


def test_session_table_of_a_feed_in_parts(spark, tmp_dir):
    table = streams.stream_session_table(spark, tables_in_parts(spark, f"{tmp_dir}/data")).collect()
    assert sorted(r["datetime_utc"].minute for r in table) == list(range(7))  # two bars and five filled minutes
