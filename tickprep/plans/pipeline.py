"""The whole preparation run for every listed pair.

1. Find the pairs that no earlier run in the same folder has finished.  Everything below
   is for these pairs and their legs only; when none are left, nothing is read or written.
2. Ingest: every leg symbol's days over the feed's span that the catalog does not list
   are written to the tick store.
3. Load: the feed as the store holds it - rows of a catalogued day only if they had
   arrived when its file was written, other days whole.
4. Build: clean ticks and one-minute bars, written once to a new working folder so that
   every later step reads bars instead of recomputing them from ticks.
5. Per pair: strict and session tables (session also as Parquet), and the fidelity,
   correlation and reconciliation reports, all partitioned by ``pair_id``.
6. Record the finished pairs.  A run that stops before this rewrites the partitions of its
   pairs whole next time, and keeps the days it has committed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickprep.functions.time import MS_PER_DAY
from tickprep.operators import reports as R
from tickprep.operators.bars import ohlc_bars
from tickprep.operators.clean import clean_ticks
from tickprep.operators.fill import session_rows_with_datetime, with_fill_flags
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.pairs import pair_bars_with_datetime, pair_legs
from tickprep.operators.prep import PairPrep
from tickprep.operators.profile import feed_info
from tickprep.operators.requests import as_stored
from tickprep.plans.common import load
from tickprep.schema import PAIR_BAR_COLUMNS
from tickprep.session import run_dir, work_dir
from tickprep.sources import export
from tickprep.sources.ingest import load_days

DONE = "_done_pairs"
DONE_SCHEMA = T.StructType([T.StructField("pair_id", T.LongType()),
                            T.StructField("finished_at", T.TimestampType())])
SESSION_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "datetime_utc" else T.DoubleType())
     for c in PAIR_BAR_COLUMNS if c != "pair_id"] + [T.StructField("pair_id", T.LongType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the executors' disks, partitioned by pair, so that no later
    step per pair shuffles it again."""
    return df.repartition("pair_id").persist(StorageLevel.DISK_ONLY)


def _write_by_pair(df: DataFrame, path: str) -> None:
    (df.repartition("pair_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pair_id").parquet(path))


def _session_tables(spark: SparkSession, out: str) -> DataFrame:
    return _read_or_empty(spark, f"{out}/session_parquet", SESSION_SCHEMA).select(*PAIR_BAR_COLUMNS)


def run_preparation(raw: DataFrame, pairs: DataFrame, stored_days: DataFrame, out: str) -> DataFrame:
    """Run the preparation into ``out`` and return every pair's session table from it."""
    spark = raw.sparkSession
    work_dir(spark)

    # 1. Only pairs not finished by an earlier run, fixed before this run records its own.
    done = _read_or_empty(spark, f"{out}/{DONE}", DONE_SCHEMA).select("pair_id")
    todo = pairs.join(done, "pair_id", "left_anti").checkpoint(eager=True)
    pair_count = todo.count()
    if pair_count == 0:
        return _session_tables(spark, out)
    info = feed_info(raw)
    legs = pair_legs(todo)
    leg_symbols = bounded_broadcast(legs.select("symbol").distinct(), 2 * pair_count)

    # 2. Ingest every leg's unstored days over the feed's span.
    if info.first_ms is not None:
        span = F.sequence(F.date_from_unix_date(F.lit(info.first_ms // MS_PER_DAY)),
                          F.date_from_unix_date(F.lit(info.last_ms // MS_PER_DAY)))
        wanted = legs.select("symbol").distinct().select("symbol", F.explode(span).alias("day"))
        load_days(raw.join(leg_symbols, "symbol", "left_semi"), wanted, stored_days, f"{out}/tick_store")

    # 3-4. Load as stored, clean once and persist the bars.
    loaded = as_stored(raw.join(leg_symbols, "symbol", "left_semi"), stored_days, stored_days.count())
    bars = ohlc_bars(clean_ticks(loaded, info, with_seq=False, bar_width="1min"), "1min")
    bars_path = run_dir(spark, "prepare-bars")
    bars.write.parquet(bars_path)
    bars = spark.read.parquet(bars_path)

    # 5. Build, export and report on each pair.
    prep = PairPrep(loaded, todo, info=info, bars=bars)
    ids = prep.pair_ids()
    real = ["leg0_real", "leg1_real"]
    bars_of_legs = [c for c in PAIR_BAR_COLUMNS if c != "datetime_utc"]
    strict = _kept(prep.strict.select("bar_ms", *bars_of_legs, *[F.lit(True).alias(c) for c in real]))
    session = _kept(with_fill_flags(prep.session).select("slot_ms", *bars_of_legs, *real))
    export.write_pair_csv(pair_bars_with_datetime(strict), ids, f"{out}/strict_csv")
    session_rows = session_rows_with_datetime(session)
    export.write_pair_csv(session_rows, ids, f"{out}/session_csv")
    export.write_pair_parquet(session_rows, f"{out}/session_parquet")
    tables = {"strict": strict, "session": session}
    strict_keys = strict.select("pair_id", F.col("bar_ms").alias("minute_ms"))
    session_keys = session.select("pair_id", F.col("slot_ms").alias("minute_ms"))
    _write_by_pair(R.fidelity(todo, tables), f"{out}/reports/fidelity")
    _write_by_pair(R.correlations(ids, tables), f"{out}/reports/correlation")
    _write_by_pair(R.reconcile(ids, strict_keys, session_keys), f"{out}/reports/reconciliation")
    strict.unpersist()
    session.unpersist()

    # 6. Record the finished pairs.
    ids.select("pair_id", F.current_timestamp().alias("finished_at")).write.mode("append") \
        .parquet(f"{out}/{DONE}")
    return _session_tables(spark, out)


def prepare_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_preparation(load(spark, data_dir, "ticks"), load(spark, data_dir, "pairs"),
                           load(spark, data_dir, "stored_days"), run_dir(spark, "prepare"))
