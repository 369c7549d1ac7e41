"""Which leg of a pair moves first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.time import width_ms
from tickprep.operators.pairs import tag_legs
from tickprep.operators.reports import pearson, zero


def bar_returns(bars: DataFrame, width="1min") -> DataFrame:
    """``symbol, bar_ms, ret``: the log return on the bar just before, where there is one."""
    before = bars.select("symbol", (F.col("bar_ms") + width_ms(width)).alias("bar_ms"), F.col("close").alias("before"))
    return bars.join(before, ["symbol", "bar_ms"]).select("symbol", "bar_ms", F.log(F.col("close") / F.col("before")).alias("ret"))


def lead_lag_profile(bars: DataFrame, legs: DataFrame, legs_bound: int | None, max_lag: int = 5, width="1min") -> DataFrame:
    """``pair_id, lag, observations, correlation`` for shifts of up to ``max_lag`` bars.

    At ``lag`` k the first leg's return of a bar meets the second leg's of k bars later, so a
    peak at a positive lag means that the second leg follows.  Each return of the first leg is
    handed to all shifts and joined by pair and time, which spreads a pair's history over the
    cluster.  Pairs of which a leg has no bars are left out; the correlation is NULL under two
    observations or when either side never changes.
    """
    returns = tag_legs(bar_returns(bars, width), legs, legs_bound)
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    first = (returns.where("leg = 0").select("pair_id", "bar_ms", F.col("ret").alias("x"), F.explode(lags).alias("lag"))
             .withColumn("bar_ms", F.col("bar_ms") + F.col("lag") * width_ms(width)))
    second = returns.where("leg = 1").select("pair_id", "bar_ms", F.col("ret").alias("y"))
    found = first.join(second, ["pair_id", "bar_ms"]).groupBy("pair_id", "lag").agg(
        F.count("*").alias("observations"), pearson("x", "y").alias("correlation"))
    both = (tag_legs(bars.select("symbol").distinct(), legs, legs_bound).groupBy("pair_id")
            .agg(F.count("*").alias("legs")).where("legs = 2"))
    return (both.select("pair_id", F.explode(lags).alias("lag")).join(found, ["pair_id", "lag"], "left")
            .select("pair_id", "lag", F.coalesce("observations", zero()).alias("observations"), "correlation"))
