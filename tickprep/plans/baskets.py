"""Jobs over groups of instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators import baskets as B
from tickprep.operators.bars import ohlc_bars
from tickprep.operators.clean import clean_ticks
from tickprep.operators.discovery import discover_pairs as discover, session_returns
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.profile import feed_info
from tickprep.operators.sessions import feed_holidays
from tickprep.plans.common import load
from tickprep.session import run_dir

# Days on which the desk's markets are closed, in place of the federal calendar.
CLOSED_DAYS = ("2024-01-01", "2024-01-15", "2024-02-12", "2024-02-19")


def sync_baskets(spark: SparkSession, data_dir: str, closed_days: tuple[str, ...] = CLOSED_DAYS) -> DataFrame:
    """The instruments of each asset class, synchronised on the session grid."""
    raw, symbols = load(spark, data_dir, "ticks"), load(spark, data_dir, "symbols")
    info = feed_info(raw)
    path = run_dir(spark, "basket-bars")
    ohlc_bars(clean_ticks(raw, info, with_seq=False)).write.parquet(path)
    bars = spark.read.parquet(path)
    members = B.basket_members(symbols.select(F.col("asset_class").alias("basket"), "symbol"), bars)
    closed = spark.createDataFrame([(d,) for d in closed_days], "day string").select(F.col("day").cast("date"))
    synced = B.sync_baskets(bars, members, closed, members_bound=info.symbols, span_days=info.span_days)
    return synced.withColumnRenamed("basket", "asset_class")


def discover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the five of its asset class whose session returns move most alike."""
    raw, pairs = load(spark, data_dir, "ticks"), load(spark, data_dir, "pairs")
    info = feed_info(raw)
    path = run_dir(spark, "session-returns")
    holidays = feed_holidays(spark, info.first_year, info.last_year)
    session_returns(ohlc_bars(clean_ticks(raw, info, with_seq=False)), holidays).write.parquet(path)
    found = discover(spark.read.parquet(path), load(spark, data_dir, "symbols").select("asset_class", "symbol"))
    either = pairs.select(F.col("leg0").alias("symbol"), F.col("leg1").alias("partner"))
    either = either.union(either.select("partner", "symbol")).distinct().withColumn("listed", F.lit(True))
    return (found.join(bounded_broadcast(either, 2 * pairs.count()), ["symbol", "partner"], "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))
