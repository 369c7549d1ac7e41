"""Jobs building per-pair tables: alignment, the strict table, the session grid and the
session table with its fill.

Jobs that read the bars in one place only build them inline; the others write them once
(``persist_dir``) so that their several branches share one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions.time import unix_day
from tickprep.operators.fill import session_rows_with_datetime, with_fill_flags
from tickprep.operators.pairs import align_bars, pair_bars_with_datetime
from tickprep.operators.profile import feed_info
from tickprep.operators.sessions import SessionSpec, feed_holidays, grid_with_datetime
from tickprep.plans.common import load, pair_prep


def market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holidays over the feed's years plus one on each side."""
    info = feed_info(load(spark, data_dir, "ticks"))
    return feed_holidays(spark, info.first_year, info.last_year).select("day", "name")


def align_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_bars_with_datetime(pair_prep(spark, data_dir, persist_dir=None).aligned)


def sync_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_bars_with_datetime(pair_prep(spark, data_dir, persist_dir=None).strict)


def sync_strict_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_bars_with_datetime(pair_prep(spark, data_dir, strict_width="1s", persist_dir=None).strict)


def daily_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and UTC day: minutes with a bar of each leg and of both."""
    aligned = pair_prep(spark, data_dir, persist_dir=None).aligned
    has0, has1 = F.col("leg0_close").isNotNull(), F.col("leg1_close").isNotNull()
    return (aligned.withColumn("day", F.date_from_unix_date(unix_day("bar_ms")))
            .groupBy("pair_id", "day")
            .agg(F.count_if(has0).cast("int").alias("leg0_minutes"),
                 F.count_if(has1).cast("int").alias("leg1_minutes"),
                 F.count_if(has0 & has1).cast("int").alias("both_minutes")))


def covered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_prep(spark, data_dir, persist_dir=None).covered.select("pair_id", "day")


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_prep(spark, data_dir, persist_dir=None).grid_days.select("pair_id", "day")


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_with_datetime(pair_prep(spark, data_dir, persist_dir=None).grid)


def reindex_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_rows_with_datetime(pair_prep(spark, data_dir).reindexed)


def ffill_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = with_fill_flags(pair_prep(spark, data_dir).filled_grid)
    return session_rows_with_datetime(filled, ["leg0_filled", "leg1_filled"])


def sync_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_rows_with_datetime(pair_prep(spark, data_dir).session)


def sync_session_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir, spec=SessionSpec(width="5min"))
    return session_rows_with_datetime(prep.session)


def session_bars_5min_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars of both legs where both really ticked, labelled as the session table's."""
    prep = pair_prep(spark, data_dir, spec=SessionSpec(width="5min"), persist_dir=None)
    return pair_bars_with_datetime(align_bars(prep.session_bars, prep.legs, prep.legs_bound, require_both=True))


def sync_session_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_rows_with_datetime(pair_prep(spark, data_dir, fill_scope="session").session)


def mark_real_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = with_fill_flags(pair_prep(spark, data_dir).session)
    return (flagged.withColumn("datetime_utc", F.timestamp_millis("slot_ms"))
            .select("pair_id", "datetime_utc", "leg0_real", "leg1_real"))


def daily_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and grid day: slots kept by the session table, fully real, and filled."""
    prep = pair_prep(spark, data_dir)
    n = prep.spec.slots_per_day
    rows = (with_fill_flags(prep.session)
            .groupBy("pair_id", "day")
            .agg(F.count("*").alias("session_rows"),
                 F.count_if(F.col("leg0_real") & F.col("leg1_real")).alias("both_real")))
    session_rows = F.coalesce(F.col("session_rows"), F.lit(0)).cast("int")
    both_real = F.coalesce(F.col("both_real"), F.lit(0)).cast("int")
    return (prep.grid_days.join(rows, ["pair_id", "day"], "left")
            .select("pair_id", "day", session_rows.alias("session_rows"),
                    both_real.alias("both_real"),
                    (session_rows - both_real).alias("filled_rows"),
                    (F.lit(n) - session_rows).cast("int").alias("dropped_slots")))


