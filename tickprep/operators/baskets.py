"""Baskets of any number of instruments on one session grid, in long form.

A basket is synchronised like a pair: bars on the grid, short gaps filled from the latest bar,
and slots kept where the leading instruments have a bar.  One row per slot and instrument keeps
the plan the same for two instruments or two thousand; ``wide_basket`` lays one basket out in
columns when it is small enough to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import utc_timestamp
from tickprep.operators.fill import FILL_LIMIT, fill_offers, locate_slots, place_on_grid
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.sessions import SessionSpec, covered_days, rank_days, tick_spans, trading_days
from tickprep.schema import BAR_FIELDS

REQUIRED = 2  # leading instruments without which a slot is dropped


def basket_members(baskets: DataFrame, bars: DataFrame) -> DataFrame:
    """``basket, position, symbol`` of listed symbols that have bars, in code-point order.

    ``baskets`` lists ``basket, symbol``; repeats count once.  The symbols are ordered by a
    window over the instrument list, never over bars.
    """
    known = baskets.distinct().join(bars.select("symbol").distinct(), "symbol", "left_semi")
    order = Window.partitionBy("basket").orderBy("symbol")
    return known.select("basket", (F.row_number().over(order) - 1).alias("position"), "symbol")


def sync_baskets(bars: DataFrame, members: DataFrame, closed_days: DataFrame, *, spec: SessionSpec = SessionSpec(),
                 fill_limit: int = FILL_LIMIT, fill_scope: str = "grid", required: int = REQUIRED,
                 members_bound: int | None = None, span_days: int | None = None) -> DataFrame:
    """``basket, datetime_utc, symbol`` and the bar fields, for every kept slot and member.

    ``bars`` are bars of the grid's width (``symbol, bar_ms``, fields) and ``members`` is as
    ``basket_members`` returns it.  The grid covers the days from any member's first to its last
    bar, but for ``closed_days`` (``day``).  A slot is kept when the first ``required`` members
    have a real or filled bar there; members after those remove nothing and are NULL where they
    have none.  Baskets with fewer members than that have no rows.

    ``members_bound`` and ``span_days`` bound the number of members and of days, if known, so
    that the small tables can be broadcast.
    """
    if required < 1:
        raise ValueError("a basket needs at least one required member")
    # The grid functions know a basket as pair_id and a member's position as leg.
    legs = members.select(F.col("basket").alias("pair_id"), F.col("position").alias("leg"), "symbol")
    days_bound = None if members_bound is None or span_days is None else members_bound * span_days
    spans = tick_spans(bars.withColumnRenamed("bar_ms", "time_msc"))
    grid_days = rank_days(trading_days(covered_days(spans, legs, members_bound), closed_days))
    tagged = bars.join(bounded_broadcast(legs, members_bound), "symbol").drop("symbol")
    placed = place_on_grid(tagged, grid_days, spec, days_bound)
    filled = fill_offers(placed, spec, fill_limit, fill_scope).groupBy("pair_id", "slot", "leg").agg(
        *[F.max_by(f, "src").alias(f) for f in BAR_FIELDS])

    kept = (filled.where(F.col("leg") < required).groupBy("pair_id", "slot")
            .agg(F.count("*").alias("present")).where(F.col("present") == required))
    kept = locate_slots(kept, grid_days, spec, days_bound).select("pair_id", "slot", "slot_ms")
    rows = kept.join(bounded_broadcast(legs, members_bound), "pair_id")
    return (rows.join(filled, ["pair_id", "slot", "leg"], "left")
            .select(F.col("pair_id").alias("basket"), utc_timestamp("slot_ms").alias("datetime_utc"), "symbol", *BAR_FIELDS))


def wide_basket(synced: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per slot of a single basket's rows, with a column ``<symbol>_<field>`` each."""
    pivoted = synced.groupBy("datetime_utc").pivot("symbol", symbols).agg(*[F.first(f).alias(f) for f in BAR_FIELDS])
    return pivoted.select("datetime_utc", *[F.col(f"`{s}_{f}`") for s in symbols for f in BAR_FIELDS])
