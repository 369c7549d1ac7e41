"""How far a pair's spread strays from its hedge as known the day before, and how it reverts.

The hedge of a day is the rolling fit of the pair's latest earlier session day, so nothing
here looks ahead.  ``z`` is the spread's residual in units of that fit's own residuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.models import rolling_hedge_fit

ENTRY = 2.0
HEDGE_DAYS = 20
MIN_ROWS = 100


def with_distance(session: DataFrame, days_bound: int | None, days: int = HEDGE_DAYS,
                  min_rows: int = MIN_ROWS) -> DataFrame:
    """Session rows with ``beta`` and ``z`` by the hedge known before their day.

    Both are NULL on days without a usable hedge: none yet, a constant second leg, fewer than
    ``min_rows`` rows in its window, or a perfect fit.  ``days_bound`` limits the number of
    pair-days, one row of which is kept for each in the hedge table.
    """
    earlier = Window.partitionBy("pair_id").orderBy("day")
    usable = F.when((F.col("rows") >= min_rows) & (F.col("rms") > 0), F.struct("alpha", "beta", "rms"))
    known = (rolling_hedge_fit(session, days)
             .select("pair_id", "day", F.lag(usable).over(earlier).alias("hedge")))
    residual = F.col("leg0_close") - F.col("hedge.alpha") - F.col("hedge.beta") * F.col("leg1_close")
    return (session.join(bounded_broadcast(known, days_bound), ["pair_id", "day"])
            .withColumn("beta", F.col("hedge.beta"))
            .withColumn("z", residual / F.col("hedge.rms"))
            .drop("hedge"))


def reversion_episodes(distances: DataFrame, entry: float = ENTRY) -> DataFrame:
    """Times from ``|z| >= entry`` until ``z`` is 0 or changes sign.

    ``distances`` has ``pair_id, day, slot_ms, z``; minutes without ``z`` don't count.  Returns
    ``pair_id, opened_ms, closed_ms, side, minutes, peak``; ``closed_ms`` is NULL if the spread
    never reverts, ``side`` the sign of ``z``.

    An episode is the rest of a run of minutes with one sign, from the first that is far
    enough out.  Runs are found within each day.  Only a day's first and last run can
    belong to a longer one, so the window over a pair's days holds two rows for each.
    """
    day = Window.partitionBy("pair_id", "day")
    by_time, by_run = day.orderBy("slot_ms"), day.orderBy("run")
    side = F.signum("z").cast("int")
    minutes = (distances.where(F.col("z").isNotNull())
               .select("pair_id", "day", "slot_ms", side.alias("side"), F.abs("z").alias("size"))
               .withColumn("turn", F.coalesce(F.col("side") != F.lag("side").over(by_time), F.lit(True)))
               .withColumn("run", F.sum(F.col("turn").cast("int")).over(by_time))
               .withColumn("at", F.row_number().over(by_time)))
    far = F.col("size") >= entry
    runs = (minutes.groupBy("pair_id", "day", "run")
            .agg(F.first("side").alias("side"), F.min("slot_ms").alias("start"),
                 F.min(F.when(far, F.col("slot_ms"))).alias("opened"), F.count("*").alias("length"),
                 (F.max("at") - F.min(F.when(far, F.col("at"))) + 1).alias("since"), F.max("size").alias("peak"))
            .withColumn("next", F.lead("start").over(by_run)))
    inner = runs.where((F.col("run") > 1) & F.col("next").isNotNull())
    edges = runs.where((F.col("run") == 1) | F.col("next").isNull())

    pair = Window.partitionBy("pair_id").orderBy("start")
    goes_on = (F.col("run") == 1) & (F.col("side") == F.lag("side").over(pair))
    joined = (edges.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("chain", F.sum("new").over(pair)))
    whole = Window.partitionBy("pair_id", "chain")
    first = F.min("opened").over(whole)
    chains = (joined.withColumn("since", F.when(F.col("start") > first, F.col("length"))
                                .when(F.col("opened") == first, F.col("since")))
              .groupBy("pair_id", "chain")
              .agg(F.first("side").alias("side"), F.min("start").alias("start"), F.min("opened").alias("opened"),
                   F.sum("since").alias("since"), F.max("peak").alias("peak"), F.max("next").alias("next"))
              # A chain that lasts to the end of a day is followed by the next day's first run.
              .withColumn("next", F.coalesce("next", F.lead("start").over(pair))))
    return (inner.select("pair_id", "opened", "next", "side", "since", "peak")
            .unionByName(chains.select("pair_id", "opened", "next", "side", "since", "peak"))
            .where((F.col("side") != 0) & F.col("opened").isNotNull())
            .select("pair_id", F.col("opened").alias("opened_ms"), F.col("next").alias("closed_ms"), "side",
                    F.col("since").cast("long").alias("minutes"), "peak"))
