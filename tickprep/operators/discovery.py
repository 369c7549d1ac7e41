"""Search all instruments of a class for pairs whose daily returns move alike.

Instruments are dealt into blocks, and every two blocks of a class are compared in one task by a
few matrix products.  Each comparison hands on only the best partners it found per instrument, so
no task holds a whole class and no table lists all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import ms_of_day, unix_day
from tickprep.operators.sessions import SessionSpec

BLOCK = 128  # instruments in a block
MIN_DAYS = 20
PARTNERS = 5
FOUND = "symbol string, partner string, correlation double, days long"


def session_returns(bars: DataFrame, closed_days: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """``symbol, day_no, before, ret``: log returns from one session close to the next.

    A close is that of the last bar within the session; ``before`` is the day of the previous
    close.  ``closed_days`` (``day``) are left out.
    """
    at = ms_of_day("bar_ms")
    within = (at >= spec.open_ms) & (at < spec.open_ms + spec.slots_per_day * spec.width_ms)
    closed = F.broadcast(closed_days.select(F.unix_date("day").alias("day_no")))
    closes = (bars.where(within).withColumn("day_no", unix_day("bar_ms")).join(closed, "day_no", "left_anti")
              .groupBy("symbol", "day_no").agg(F.max_by("close", "bar_ms").alias("close")))
    days = Window.partitionBy("symbol").orderBy("day_no")  # one row per day
    return (closes.withColumns({"before": F.lag("day_no").over(days), "ret": F.log(F.col("close") / F.lag("close").over(days))})
            .where(F.col("before").isNotNull()).select("symbol", "day_no", "before", "ret"))


def _compared(min_days: int, partners: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        names, who = np.unique(rows["symbol"].to_numpy(str), return_inverse=True)
        step = pd.MultiIndex.from_frame(rows[["day_no", "before"]]).factorize()[0]
        own = np.zeros(len(names), np.int64)
        own[who] = rows["block"]
        seen, ret = np.zeros((2, len(names), step.max() + 1))
        seen[who, step] = 1
        ret[who, step] = rows["ret"] - rows.groupby("symbol")["ret"].transform("mean")
        n = seen @ seen.T
        with np.errstate(divide="ignore", invalid="ignore"):
            sums, squares = ret @ seen.T, ret**2 @ seen.T
            spread = squares - sums**2 / n
            moves = spread > 1e-10 * squares  # not the same return every day
            correlation = (ret @ ret.T - sums * sums.T / n) / np.sqrt(spread * spread.T)
        fits = (n >= min_days) & moves & moves.T & ~np.eye(len(names), dtype=bool)
        if key[1] != key[2]:  # pairs within a block are compared in a group of their own
            fits &= own[:, None] != own
        a, b = np.nonzero(fits)
        found = pd.DataFrame({"symbol": names[a], "partner": names[b], "correlation": correlation[a, b].clip(-1, 1),
                              "days": n[a, b].astype(np.int64)})
        found["rank"] = -found["correlation"].round(12)
        return found.sort_values(["symbol", "rank", "partner"]).groupby("symbol").head(partners).drop(columns="rank")
    return run


def discover_pairs(returns: DataFrame, classes: DataFrame, *, min_days: int = MIN_DAYS, partners: int = PARTNERS,
                   block: int = BLOCK) -> DataFrame:
    """``symbol, partner, position, correlation, days``: the most alike partners of each symbol.

    ``classes`` lists ``asset_class, symbol``; only symbols of one class are compared, over the
    days on which both have a return from the same previous day.  Comparisons of fewer than
    ``min_days`` days, or with equal returns throughout on either side, drop out.  Ties go to the
    smaller partner.
    """
    known = classes.distinct().join(returns.select("symbol").distinct(), "symbol", "left_semi")
    place = F.row_number().over(Window.partitionBy("asset_class").orderBy("symbol")) - 1
    dealt = known.withColumn("block", F.floor(place / block))
    dealt = dealt.withColumn("last", F.max("block").over(Window.partitionBy("asset_class")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    sides = dealt.select("asset_class", "symbol", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = (returns.join(sides, "symbol").groupBy("asset_class", "low", "high")
             .applyInPandas(_compared(min_days, partners), FOUND))
    best = Window.partitionBy("symbol").orderBy(F.round("correlation", 12).desc(), "partner")
    return (found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= partners)
            .select("symbol", "partner", "position", "correlation", "days"))
