"""Backtest of mean-reversion trades on a pair's spread.

Without an open trade, a spread far from its hedge signals to open one; an open trade is to
close once the spread has come back.  A signal is carried out at the next minute in which both
legs really traded, at that minute's bid and ask, and until then no other signal counts.

What a minute does depends on what was pending before it, so days can't be judged alone.  There
are only six states to start a day in: each day is walked from all of them, in parallel, and a
pair's days are then chained by picking the walk that starts where the day before ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import utc_date
from tickprep.operators.reversion import ENTRY

# States: no trade, a signal to open, an open trade, a signal to close.  The two in the middle
# carry the sign of ``z`` at the opening signal.
FLAT, OPENING, OPEN, CLOSING = 0, 1, 2, 3
STATES = (FLAT, OPENING, -OPENING, OPEN, -OPEN, CLOSING)
SIGNAL, OPENED, CLOSED, END = range(4)

QUOTES = ["leg0_bid", "leg0_ask", "leg1_bid", "leg1_ask"]
MINUTE = ["slot_ms", "beta", *QUOTES]
STEP = "entry double, start int, number int, event int, state int, slot_ms long, beta double, " + ", ".join(
    f"{quote} double" for quote in QUOTES)
TRADE = "opened_ms long, closed_ms long, side int, beta double, profit double"


def walk(state: int, z: list[float], real: list[bool], entry: float) -> Iterator[tuple[int, int, int]]:
    """Events of successive minutes from ``state``: ``(minute, event, state after it)``.

    Minutes whose ``z`` is NaN give no signal.  The last event is ``END``.
    """
    for i, (distance, traded) in enumerate(zip(z, real)):
        if traded and abs(state) == OPENING:
            state *= OPEN
            yield i, OPENED, state
        elif traded and state == CLOSING:
            state = FLAT
            yield i, CLOSED, state
        if state == FLAT and abs(distance) >= entry:
            state = OPENING if distance > 0 else -OPENING
            yield i, SIGNAL, state
        elif abs(state) == OPEN and distance * state <= 0:
            state = CLOSING
    yield len(z) - 1, END, state


def cash(units: float, bid: float, ask: float) -> float:
    """Receipts less payments of buying ``units``, or of selling them if negative."""
    return -units * (ask if units > 0 else bid)


def trade(beta: float, opened, closed=None) -> tuple:
    """One trade: above its hedge, the first leg is sold and ``beta`` of the second bought."""
    side = -1 if opened.state > 0 else 1
    if closed is None:
        return opened.slot_ms, None, side, beta, None
    profit = sum(cash(way * side, at.leg0_bid, at.leg0_ask) + cash(-way * side * beta, at.leg1_bid, at.leg1_ask)
                 for way, at in ((1, opened), (-1, closed)))
    return opened.slot_ms, closed.slot_ms, side, beta, profit


def chain(steps: pd.DataFrame) -> list[tuple]:
    """Trades of one pair from the walks of all its days."""
    walks = {key: rows for key, rows in steps.sort_values("number").groupby(["day", "start"])}
    trades, state, beta, opened = [], FLAT, None, None
    for day in sorted(steps["day"].unique()):
        for step in walks[day, state].itertuples():
            if step.event == SIGNAL:
                beta = step.beta
            elif step.event == OPENED:
                opened = step
            elif step.event == CLOSED:
                trades.append(trade(beta, opened, step))
                opened = None
            state = step.state
    if opened is not None:
        trades.append(trade(beta, opened))
    return trades


def backtest(minutes: DataFrame, entries: tuple[float, ...] = (ENTRY,), by: tuple[str, ...] = ("pair_id",)) -> DataFrame:
    """Trades of every series ``by``, for each distance in ``entries`` at which they open.

    ``minutes`` has ``day, slot_ms, z, beta``, the bid and ask of both legs and ``real``, true if
    both traded in that minute; minutes with a NULL ``z`` give no signal but may carry one out.
    Returns ``by``, ``entry, opened_ms, closed_ms, side, beta, profit``, timed when carried out;
    ``closed_ms`` and ``profit`` are NULL for a trade that never closes.  ``side`` is 1 if the
    first leg was bought.
    """
    keys = list(by)
    types = ", ".join(f"{k} {minutes.schema[k].dataType.simpleString()}" for k in keys)

    def walk_day(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("slot_ms")
        z, real, rows = day["z"].tolist(), day["real"].tolist(), list(day[MINUTE].itertuples(index=False, name=None))
        steps = [(*key, entry, start, number, event, state, *rows[i])
                 for entry in entries for start in STATES
                 for number, (i, event, state) in enumerate(walk(start, z, real, entry))]
        return pd.DataFrame(steps)

    def chain_days(key: tuple, steps: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *found) for found in chain(steps)], columns=range(len(key) + 5), dtype=object)

    walked = (minutes.select(*keys, "day", "real", F.coalesce("z", F.lit(float("nan"))).alias("z"), *MINUTE)
              .groupBy(*keys, "day").applyInPandas(walk_day, f"{types}, day date, {STEP}"))
    return walked.groupBy(*keys, "entry").applyInPandas(chain_days, f"{types}, entry double, {TRADE}")


def monday(ms: str) -> Column:
    """The Monday (UTC) of an instant's week."""
    return F.trunc(utc_date(ms), "week")


def walk_forward(trades: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per pair and week, the setting that had earned most until then and what it earned next.

    ``trades`` has ``pair_id, entry, window`` (the setting), ``opened_ms, closed_ms, profit``;
    ``minutes`` has ``pair_id, slot_ms`` and says which weeks a pair has.  Only trades closed
    before a week speak for a setting in it.  Returns ``pair_id, week, entry, window,
    past_profit, trades, profit``, the last two over the setting's trades opened in the week and
    closed at any time.  Equal settings go to the lower entry, then the shorter window.
    """
    setting = ["pair_id", "entry", "window"]
    closed = trades.where(F.col("closed_ms").isNotNull())

    def weekly(time: str, count: str, total: str) -> DataFrame:
        return (closed.groupBy(*setting, monday(time).alias("week"))
                .agg(F.count("*").alias(count), F.sum("profit").alias(total)))

    weeks = minutes.select("pair_id", monday("slot_ms").alias("week")).distinct()
    past = Window.partitionBy(*setting).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    record = (weeks.join(closed.select(*setting).distinct(), "pair_id")
              .join(weekly("closed_ms", "ended", "earned"), [*setting, "week"], "left")
              .withColumn("past_profit", F.sum("earned").over(past))
              .where(F.col("past_profit").isNotNull()))
    best = F.max("past_profit").over(Window.partitionBy("pair_id", "week"))
    # Sums of the same profits in another order may differ in their last digits.
    level = F.col("past_profit") >= best - 1e-9 * F.greatest(F.abs(best), F.lit(1.0))
    chosen = (record.withColumn("level", level).where("level")
              .groupBy("pair_id", "week").agg(F.min(F.struct("entry", "window", "past_profit")).alias("best"))
              .select("pair_id", "week", "best.*"))
    return (chosen.join(weekly("opened_ms", "trades", "profit"), [*setting, "week"], "left")
            .select("pair_id", "week", "entry", "window", "past_profit",
                    F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                    F.coalesce("profit", F.lit(0.0)).alias("profit")))
