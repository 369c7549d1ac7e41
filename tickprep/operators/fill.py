"""Bars on the session grid and the bounded forward fill.

A leg's empty grid slot copies the leg's latest real bar at most ``limit`` grid slots
back - the semantics of a row-counting forward fill over the reindexed grid.  Instead of
a window ordered over each pair's whole history (one task per pair and leg), every real
bar is offered to the empty slots after it, at most ``limit`` of them, and each slot keeps
the latest offer.  Only a window over one pair, leg and grid day finds where the next real
bar is.  Bars are partitioned by pair before they are offered, so only real bars are shuffled,
once, and each pair's share is bounded by its grid, not by the tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import day_start_ms, utc_date, utc_timestamp
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.pairs import LEGS
from tickprep.operators.sessions import SessionSpec
from tickprep.schema import BAR_FIELDS, PAIR_BAR_COLUMNS

FILL_LIMIT = 5


def place_on_grid(leg_bars: DataFrame, grid_days: DataFrame, spec: SessionSpec,
                  grid_days_bound: int | None) -> DataFrame:
    """Bars whose label is exactly a grid slot, numbered: ``pair_id, leg, slot, fields``.

    Bars off the grid (nights, 16:30, holidays, days outside the pair's span) drop out.
    """
    w, n = spec.width_ms, spec.slots_per_day
    rel = F.col("bar_ms") - day_start_ms("day") - F.lit(spec.open_ms)
    labelled = (leg_bars.withColumn("day", utc_date("bar_ms"))
                .where((rel >= 0) & (F.pmod(rel, F.lit(w)) == 0) & (rel < F.lit(n * w))))
    days = bounded_broadcast(grid_days.select("pair_id", "day", "day_rank"), grid_days_bound)
    return (labelled.join(days, ["pair_id", "day"])
            .select("pair_id", "leg",
                    (F.col("day_rank") * n + (rel / F.lit(w)).cast("long")).alias("slot"),
                    *BAR_FIELDS))


def fill_offers(grid_bars: DataFrame, spec: SessionSpec, limit: int = FILL_LIMIT,
                scope: str = "grid") -> DataFrame:
    """Every bar at its own slot (``src``) and at the empty slots after it that it may fill.

    A slot may get several offers from one leg; the one of the latest ``src`` counts.
    ``scope="grid"`` lets the fill run across nights, weekends and holidays as grid rows
    follow each other; ``scope="session"`` restarts it every day.
    """
    if scope not in ("grid", "session"):
        raise ValueError("scope must be 'grid' or 'session'")
    if limit < 0:
        raise ValueError("limit must not be negative")
    n = spec.slots_per_day
    pos = F.pmod(F.col("slot"), F.lit(n))
    day_rank = ((F.col("slot") - pos) / F.lit(n)).cast("long")
    # Within a grid day a bar is only offered to the empty slots before the leg's next real
    # bar: later slots would take that bar anyway.  The window holds one pair, leg and day
    # (at most ``slots_per_day`` rows), so it is evenly spread and never sees a hot key.
    same_day = Window.partitionBy("pair_id", "leg", "day_rank").orderBy("slot")
    gap = F.lead("slot").over(same_day) - F.col("slot") - 1
    reach = F.least(F.lit(limit), F.coalesce(gap, F.lit(limit)))
    if scope == "session":
        reach = F.least(reach, F.lit(n - 1) - pos)
    offers = (grid_bars.withColumn("day_rank", day_rank).withColumn("reach", reach)
              .select("*", F.explode(F.sequence(F.lit(0), F.col("reach"))).alias("k")))
    return offers.select("pair_id", "leg", F.col("slot").alias("src"),
                         (F.col("slot") + F.col("k")).alias("slot"), *BAR_FIELDS)


def forward_fill(grid_bars: DataFrame, spec: SessionSpec, limit: int = FILL_LIMIT,
                 scope: str = "grid") -> DataFrame:
    """Per pair and slot with a real or copied bar of either leg, both legs side by side.

    ``legN_src`` is the slot of the bar shown for leg N (equal to ``slot`` when real).
    """
    aggs = []
    for leg in LEGS:
        mine = F.col("leg") == leg
        src = F.when(mine, F.col("src"))
        aggs.append(F.max(src).alias(f"leg{leg}_src"))
        aggs += [F.max_by(F.when(mine, F.col(f)), src).alias(f"leg{leg}_{f}") for f in BAR_FIELDS]
    by_pair = grid_bars.repartition("pair_id")
    return fill_offers(by_pair, spec, limit, scope).groupBy("pair_id", "slot").agg(*aggs)


def locate_slots(per_slot: DataFrame, grid_days: DataFrame, spec: SessionSpec,
                 grid_days_bound: int | None) -> DataFrame:
    """Add ``day`` and ``slot_ms`` to per-slot rows; slots past a pair's last day drop out."""
    n, w = spec.slots_per_day, spec.width_ms
    days = bounded_broadcast(grid_days.select("pair_id", "day", "day_rank"), grid_days_bound)
    pos = F.pmod(F.col("slot"), F.lit(n))
    return (per_slot.withColumn("day_rank", ((F.col("slot") - pos) / F.lit(n)).cast("long"))
            .join(days, ["pair_id", "day_rank"])
            .withColumn("slot_ms", day_start_ms("day") + F.lit(spec.open_ms) + pos * F.lit(w)))


def with_fill_flags(filled: DataFrame) -> DataFrame:
    """``legN_real`` (a bar of that very slot) and ``legN_filled`` (a copied bar)."""
    out = filled
    for leg in LEGS:
        src = F.col(f"leg{leg}_src")
        out = (out.withColumn(f"leg{leg}_real", F.coalesce(src == F.col("slot"), F.lit(False)))
               .withColumn(f"leg{leg}_filled", F.coalesce(src != F.col("slot"), F.lit(False))))
    return out


def session_rows_with_datetime(table: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = PAIR_BAR_COLUMNS + (extra or [])
    return table.withColumn("datetime_utc", utc_timestamp("slot_ms")).select(*cols)
