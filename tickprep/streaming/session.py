"""A pair session table kept up to date as minute bars stream in.

The input is the stream of finished minute bars (the bar sink of
``tickprep.streaming.bars``).  For every micro-batch the pairs whose legs received bars
are found, and their session rows are rebuilt from the first day that can change: the day
of the leg's previous bar, because the new bar also opens the grid days between the two.
The rebuild reads bars from the grid day before that one, which is as far back as a fill
can reach.  A small table of the days on which each symbol has bars gives both days, so a
micro-batch reads recent bars only.

Rebuilt days replace their partitions of the session table (``pair_id``, ``day``) with
dynamic overwrite, which also makes a replayed batch harmless.  Every rebuilt day holds one
row without a time, so a day that loses all its rows is replaced as well;
``read_session_table`` leaves these rows out.

The streamed bars carry no spike filter (its threshold needs the whole history), so the
table equals the batch session table built from validated, deduplicated quotes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickprep.functions.time import MS_PER_DAY, epoch_ms, utc_date
from tickprep.operators.fill import session_rows_with_datetime
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.pairs import pair_legs
from tickprep.operators.prep import PairPrep
from tickprep.operators.profile import FeedInfo
from tickprep.schema import BAR_FIELDS, PAIR_BAR_COLUMNS
from tickprep.streaming.bars import BARS, read_batches

BAR_DAYS = "symbol string, day date"
SESSION_TABLE = ", ".join(
    ["datetime_utc timestamp", *(f"leg{leg}_{f} double" for leg in (0, 1) for f in BAR_FIELDS),
     "pair_id long", "day date"])


def _midnight_ms(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * MS_PER_DAY


def _first_changed_day(new: DataFrame, known: DataFrame) -> DataFrame:
    """``symbol, since``: the latest known bar day up to the symbol's first new one."""
    first = new.groupBy("symbol").agg(F.min("day").alias("first"))
    earlier = F.max(F.when(F.col("day") <= F.col("first"), F.col("day")))
    return (first.join(known, "symbol", "left").groupBy("symbol")
            .agg(F.coalesce(earlier, F.min("first")).alias("since")))


def rebuild_days(spark: SparkSession, bars_path: str, pairs: DataFrame, touched: DataFrame,
                 table: str, bar_days: str) -> None:
    """Rebuild the session rows that the ``touched`` bars (``symbol, datetime_utc``) affect.

    ``bar_days`` is the table of days with bars before this batch.  The batch's own days are
    added last, so a batch replayed after a failure finds the same days to rebuild.
    """
    new = touched.select("symbol", utc_date(epoch_ms("datetime_utc")).alias("day")).distinct().persist()
    known = spark.read.schema(BAR_DAYS).parquet(bar_days)
    days = known.union(new)
    whole = days.agg(F.count_distinct("symbol").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if whole["lo"] is None:
        return
    info = FeedInfo(whole["n"], _midnight_ms(whole["lo"]), _midnight_ms(whole["hi"]))
    spans = days.groupBy("symbol").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))

    since = (pair_legs(pairs).join(bounded_broadcast(_first_changed_day(new, known), info.symbols), "symbol")
             .groupBy("pair_id").agg(F.min("since").alias("since")))
    todo = pairs.join(since, "pair_id", "left_semi")
    grid = PairPrep(None, todo, info=info, spans=spans).grid_days.join(since, "pair_id")
    day_before = F.max(F.when(F.col("day") < F.col("since"), F.col("day")))
    start = (grid.groupBy("pair_id").agg(F.coalesce(day_before, F.min("since")).alias("start"))
             .agg(F.min("start")).first()[0])
    if start is not None:
        recent = (read_batches(spark, bars_path, BARS)
                  .where(F.col("datetime_utc") >= F.timestamp_millis(F.lit(_midnight_ms(start))))
                  .withColumn("bar_ms", epoch_ms("datetime_utc")).drop("datetime_utc"))
        prep = PairPrep(None, todo, info=info, bars=recent, spans=spans)
        rebuilt = prep.session.join(bounded_broadcast(since, prep.pair_count), "pair_id").where("day >= since")
        marks = grid.where("day >= since").select("pair_id", "day")
        (session_rows_with_datetime(rebuilt, ["day"]).unionByName(marks, allowMissingColumns=True)
         .repartition("pair_id", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("pair_id", "day").parquet(table))
    first_seen = new.join(known, ["symbol", "day"], "left_anti")
    if not first_seen.isEmpty():
        first_seen.coalesce(1).write.mode("append").parquet(bar_days)
    new.unpersist()


def start_session_updates(spark: SparkSession, bars_path: str, pairs: DataFrame, table: str,
                          checkpoint: str, available_now: bool = True,
                          interval: str = "1 minute") -> StreamingQuery:
    """Start updating ``table`` from the bar stream at ``bars_path``.

    The days on which symbols have bars are kept beside it, in ``<table>_bar_days``.
    """
    bar_days = f"{table}_bar_days"
    spark.createDataFrame([], SESSION_TABLE).write.mode("ignore").partitionBy("pair_id", "day").parquet(table)
    spark.createDataFrame([], BAR_DAYS).write.mode("ignore").parquet(bar_days)
    bars = spark.readStream.schema(BARS).option("recursiveFileLookup", "true").parquet(bars_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        rebuild_days(spark, bars_path, pairs, batch.select("symbol", "datetime_utc"), table, bar_days)

    writer = bars.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_session_table(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(SESSION_TABLE).parquet(table)
            .where(F.col("datetime_utc").isNotNull()).select(*PAIR_BAR_COLUMNS))
