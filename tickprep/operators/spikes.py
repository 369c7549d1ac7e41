"""Bad prints that a spread filter can't see: both sides of the quote are off together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.quotes import mid_price
from tickprep.functions.time import unix_day
from tickprep.operators.clean import weighted_percentile
from tickprep.operators.joins import bounded_broadcast

MAX_DEVIATION = 0.2
MIN_TICKS = 3  # with fewer in a day there is no majority to judge by


def mark_price_spikes(clean: DataFrame, days_bound: int | None, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """Clean ticks with ``day_median``, ``deviation`` and ``spike``.

    ``day_median`` is the exact median mid of the symbol's UTC day, spikes included, and a tick
    is a spike when its mid is more than ``max_deviation`` above or below that.  Mids are counted
    per value first, so the median of a busy day is found by a window that spills.
    ``days_bound`` bounds the number of symbol-days, if known.
    """
    ticks = clean.withColumns({"day_no": unix_day("time_msc"), "mid": mid_price()})
    counted = ticks.groupBy("symbol", "day_no", "mid").agg(F.count("*").alias("n"))
    medians = weighted_percentile(counted, "mid", "n", 0.5, ("symbol", "day_no")).select(
        "symbol", "day_no", F.col("value").alias("day_median"), (F.col("total") >= MIN_TICKS).alias("judged"))
    off = F.abs(F.col("mid") - F.col("day_median")) > F.col("day_median") * max_deviation
    return (ticks.join(bounded_broadcast(medians, days_bound), ["symbol", "day_no"])
            .withColumns({"deviation": F.col("mid") / F.col("day_median") - 1, "spike": F.col("judged") & off})
            .drop("day_no", "mid", "judged"))
