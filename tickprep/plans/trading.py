"""Jobs that trade each pair's spread in hindsight, with hedges known at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions.time import utc_timestamp
from tickprep.operators import reversion, trades
from tickprep.operators.fill import with_fill_flags
from tickprep.operators.prep import PairPrep
from tickprep.plans.common import load
from tickprep.session import run_dir

ENTRIES = (1.0, 1.5, 2.0, 2.5, 3.0)
HEDGE_WINDOWS = (10, 20)


def spread_session(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The session table, written once, and a bound on its pair-days.

    Hedges and the minutes judged by them both read it.  Pairs of one instrument, which have no
    spread, are left out.
    """
    out = run_dir(spark, "spreads")
    pairs = load(spark, data_dir, "pairs").where("leg0 <> leg1")
    prep = PairPrep(load(spark, data_dir, "ticks"), pairs, persist_dir=out)
    prep.session.write.parquet(f"{out}/session")
    return spark.read.parquet(f"{out}/session"), prep.grid_days_bound


def trade_minutes(session: DataFrame, days_bound: int, days: int = reversion.HEDGE_DAYS) -> DataFrame:
    minutes = with_fill_flags(reversion.with_distance(session, days_bound, days))
    return minutes.withColumn("real", F.col("leg0_real") & F.col("leg1_real"))


def reversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a pair's spread strayed two deviations from its hedge, until it came back."""
    found = reversion.reversion_episodes(reversion.with_distance(*spread_session(spark, data_dir)))
    return found.select("pair_id", utc_timestamp("opened_ms").alias("opened_at"),
                        utc_timestamp("closed_ms").alias("closed_at"), "side", "minutes", "peak")


def backtest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-reversion trades of every pair, at real bids and asks."""
    found = trades.backtest(trade_minutes(*spread_session(spark, data_dir)))
    return found.select("pair_id", utc_timestamp("opened_ms").alias("opened_at"),
                        utc_timestamp("closed_ms").alias("closed_at"), "side", "beta", "profit")


def walk_forward_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each week's entry distance and hedge window by what they had earned before."""
    session, days_bound = spread_session(spark, data_dir)
    minutes = reduce(DataFrame.unionByName, [trade_minutes(session, days_bound, days).withColumn("window", F.lit(days))
                                             for days in HEDGE_WINDOWS])
    path = run_dir(spark, "backtest")
    trades.backtest(minutes, ENTRIES, ("pair_id", "window")).write.parquet(path)
    return trades.walk_forward(spark.read.parquet(path), session)
