"""Pair legs and the side-by-side alignment of their bars.

Pairs are kept long as long as possible: each bar is tagged with the pairs and legs its
symbol plays, and the two legs are laid side by side with one conditional aggregate keyed
by ``(pair_id, bar)``.  The plan therefore does not grow with the number of pairs, and the
legs table (two rows per listed pair) is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.time import utc_timestamp
from tickprep.operators.joins import bounded_broadcast
from tickprep.schema import BAR_FIELDS, PAIR_BAR_COLUMNS

LEGS = (0, 1)


def pair_legs(pairs: DataFrame) -> DataFrame:
    """``(pair_id, leg, symbol)``: leg 0 is the first listed symbol, leg 1 the second.

    Leg text is kept exactly, so a leg with stray spaces or another case matches nothing,
    and repeated or swapped listings stay separate pairs.
    """
    return pairs.select(
        "pair_id",
        F.inline(F.array(
            F.struct(F.lit(0).alias("leg"), F.col("leg0").alias("symbol")),
            F.struct(F.lit(1).alias("leg"), F.col("leg1").alias("symbol")))))


def tag_legs(per_symbol: DataFrame, legs: DataFrame, legs_bound: int | None) -> DataFrame:
    """Attach ``pair_id`` and ``leg`` to per-symbol rows, one copy per leg the symbol plays."""
    return per_symbol.join(bounded_broadcast(legs, legs_bound), "symbol").drop("symbol")


def side_by_side(leg_rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key with ``leg0_<field>`` and ``leg1_<field>`` columns.

    Each ``(key, leg)`` holds at most one row, so ``max`` of the leg's value is that value.
    """
    aggs = [F.max(F.when(F.col("leg") == leg, F.col(f))).alias(f"leg{leg}_{f}")
            for leg in LEGS for f in fields]
    return leg_rows.groupBy(*keys).agg(*aggs)


def both_legs(df: DataFrame, field: str = "close") -> DataFrame:
    return df.where(F.col(f"leg0_{field}").isNotNull() & F.col(f"leg1_{field}").isNotNull())


def align_bars(bars: DataFrame, legs: DataFrame, legs_bound: int | None,
               require_both: bool) -> DataFrame:
    """Both legs' bars per pair and bar: ``pair_id, bar_ms, leg0_*, leg1_*``.

    With ``require_both`` only bars where both legs really traded remain (the strict
    table); otherwise every bar of either leg, the other leg NULL when absent.  The result is
    partitioned by pair.
    """
    leg_bars = tag_legs(bars, legs, legs_bound).repartition("pair_id")
    wide = side_by_side(leg_bars, ["pair_id", "bar_ms"], BAR_FIELDS)
    return both_legs(wide) if require_both else wide


def pair_bars_with_datetime(wide: DataFrame, time_col: str = "bar_ms") -> DataFrame:
    return wide.withColumn("datetime_utc", utc_timestamp(time_col)).select(*PAIR_BAR_COLUMNS)
