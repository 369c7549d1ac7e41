"""The whole preparation run: outputs, catalogued days and a rerun after a stop."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tickprep.operators.bars import ohlc_bars
from tickprep.operators.clean import clean_ticks
from tickprep.operators.fill import session_rows_with_datetime
from tickprep.operators.prep import PairPrep
from tickprep.plans.pipeline import DONE, _kept, run_preparation
from tickprep.schema import STORED_DAYS
from tickprep.sources.tables import read_table


def files(folder: str) -> set[tuple[str, int]]:
    return {(str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*") if p.is_file() and p.suffix != ".crc"}


def test_run_matches_session_table_and_resumes(spark, sf0001, tmp_dir):
    raw, pairs = read_table(spark, sf0001, "ticks"), read_table(spark, sf0001, "pairs")
    nothing_stored = spark.createDataFrame([], STORED_DAYS)
    out = f"{tmp_dir}/run"
    # The first run stands for one that finished some pairs before it stopped.
    first = pairs.orderBy("pair_id").limit(2)
    run_preparation(raw, first, nothing_stored, out)
    finished = {f for f in files(out) if "/pair_id=" in f[0]}
    got = run_preparation(raw, pairs, nothing_stored, out)
    want = session_rows_with_datetime(PairPrep(raw, pairs).session)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert finished and finished <= files(out)
    assert spark.read.parquet(f"{out}/{DONE}").count() == pairs.count()
    assert spark.read.parquet(f"{out}/reports/reconciliation").count() == pairs.count()
    # With every pair finished, a rerun writes nothing.
    before = files(out)
    again = run_preparation(raw, pairs, nothing_stored, out)
    assert again.count() == got.count()
    assert files(out) == before


def test_bars_need_no_shuffle_after_cleaning_by_bar(spark, sf0001):
    raw = read_table(spark, sf0001, "ticks")
    plain, by_bar = (ohlc_bars(clean_ticks(raw, with_seq=False, bar_width=w)) for w in (None, "1min"))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(symbol#") for df in (plain, by_bar)]
    assert shuffles[1] < shuffles[0]
    assert sorted(map(tuple, by_bar.collect())) == sorted(map(tuple, plain.collect()))


def test_exports_reuse_tables_that_are_partitioned_by_pair(spark):
    rows = _kept(spark.range(500).select((F.col("id") % 7).alias("pair_id"), "id"))
    rows.count()
    plan = rows.repartition("pair_id").sortWithinPartitions("id")._jdf.queryExecution().executedPlan().toString()
    rows.unpersist()
    assert "InMemoryRelation" in plan and "Exchange" not in plan.split("InMemoryRelation")[0]


def test_stored_days_load_as_written(spark, sf0001, tmp_dir):
    raw = read_table(spark, sf0001, "ticks")
    pairs = read_table(spark, sf0001, "pairs")
    # Every day of every symbol catalogued as written at midnight of the day: nothing loads.
    days = raw.select("symbol", F.to_date(F.timestamp_millis("time_msc")).alias("day")).distinct()
    stored = days.select("symbol", "day", F.lit("x").alias("file_name"),
                         F.to_timestamp(F.col("day")).alias("written_at"))
    got = run_preparation(raw, pairs, stored, f"{tmp_dir}/run")
    assert got.count() == 0
