"""Mid-price OHLC bars and the unfilled per-minute baseline.

Buckets are closed on the left and labelled by their start.  ``origin`` picks where
buckets start: ``"epoch"`` (multiples of the width since 1970, which is midnight of every
day when the width divides a day), ``"first_day"`` (midnight of each symbol's first tick
day, for widths that do not divide a day) or ``"session"`` (the session open plus
multiples of the width, so that bar labels meet the session grid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.functions.quotes import mid_price
from tickprep.functions.time import (MS_PER_DAY, MS_PER_MINUTE, bucket_start, clock_ms,
                                     unix_day, utc_timestamp, width_ms)
from tickprep.operators.joins import bounded_broadcast
from tickprep.schema import BAR_FIELDS


def bucket_offset(width, origin: str = "epoch", session_open: str = "16:31") -> int:
    """Offset of bucket starts from the epoch for ``"epoch"`` and ``"session"`` origins."""
    w = width_ms(width)
    if origin == "session":
        return clock_ms(session_open) % w
    return 0


def ohlc_bars(clean: DataFrame, width="1min", origin: str = "epoch",
              session_open: str = "16:31", symbols_bound: int | None = None) -> DataFrame:
    """Bars per symbol and non-empty bucket: ``symbol, bar_ms`` and seven doubles.

    One hash aggregate keyed by ``(symbol, bar_ms)``; open and close are ``min_by`` /
    ``max_by`` on the tick time, which is unique per symbol after cleaning.  Ticks may bring
    their own ``bar_ms`` from cleaning.
    """
    w = width_ms(width)
    if origin == "first_day" and MS_PER_DAY % w != 0:
        origins = clean.groupBy("symbol").agg(
            (unix_day(F.min("time_msc")).cast("long") * MS_PER_DAY).alias("origin_ms"))
        ticks = clean.join(bounded_broadcast(origins, symbols_bound), "symbol")
        bucket = bucket_start("time_msc", w, F.col("origin_ms"))
    else:
        ticks = clean
        bucket = bucket_start("time_msc", w, bucket_offset(w, origin, session_open))
    mid = mid_price()
    return ((ticks if "bar_ms" in ticks.columns else ticks.withColumn("bar_ms", bucket))
            .groupBy("symbol", "bar_ms")
            .agg(F.min_by(mid, "time_msc").alias("open"),
                 F.max(mid).alias("high"),
                 F.min(mid).alias("low"),
                 F.max_by(mid, "time_msc").alias("close"),
                 F.max_by("bid", "time_msc").alias("bid"),
                 F.max_by("ask", "time_msc").alias("ask"),
                 F.max("spread").alias("spread")))


def rollup_bars(bars: DataFrame, width, offset: int = 0) -> DataFrame:
    """Coarser bars from finer ones, without going back to the ticks.

    Exact when the finer width divides ``width`` and ``offset``: open is the first bar's
    open, close the last bar's close, high and low the extremes, bid and ask the last
    bar's, spread the widest.
    """
    w = width_ms(width)
    return (bars.withColumn("bucket", bucket_start("bar_ms", w, offset))
            .groupBy("symbol", "bucket")
            .agg(F.min_by("open", "bar_ms").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "bar_ms").alias("close"),
                 F.max_by("bid", "bar_ms").alias("bid"),
                 F.max_by("ask", "bar_ms").alias("ask"),
                 F.max("spread").alias("spread"))
            .withColumnRenamed("bucket", "bar_ms"))


def bars_with_datetime(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", utc_timestamp("bar_ms").alias("datetime_utc"), *BAR_FIELDS)


def raw_baseline(clean: DataFrame, width="1min") -> DataFrame:
    """Last mid per symbol and bucket, with a NULL row for every empty bucket between the
    symbol's first and last bar.

    The dense range is generated per day (never one sequence over the whole history) and
    the day rows are spread over the cluster before the buckets of each day are exploded.
    """
    w = width_ms(width)
    closes = (clean.withColumn("bar_ms", bucket_start("time_msc", w))
              .groupBy("symbol", "bar_ms")
              .agg(F.max_by(mid_price(), "time_msc").alias("raw")))
    spans = closes.groupBy("symbol").agg(F.min("bar_ms").alias("lo"), F.max("bar_ms").alias("hi"))
    day_ms = F.col("day_no").cast("long") * MS_PER_DAY
    days = (spans
            .select("symbol", "lo", "hi",
                    F.explode(F.sequence(unix_day("lo"), unix_day("hi"))).alias("day_no"))
            .repartition("symbol", "day_no"))
    first = F.greatest(F.col("lo"), day_ms + (F.lit(w) - F.pmod(day_ms - F.col("lo"), F.lit(w))) % w)
    last = F.least(F.col("hi"), day_ms + MS_PER_DAY - 1)
    # With buckets longer than a day, some days hold no bucket start.
    starts = F.when(first <= last, F.sequence(first, last, F.lit(w).cast("long")))
    dense = days.select("symbol", F.explode(starts).alias("bar_ms"))
    return (dense.join(closes, ["symbol", "bar_ms"], "left")
            .select("symbol", utc_timestamp("bar_ms").alias("datetime_utc"), "raw"))


def real_bars_approx(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per symbol, the exact clean tick count and a HyperLogLog++ count of active minutes."""
    minute = bucket_start("time_msc", MS_PER_MINUTE)
    return clean.groupBy("symbol").agg(
        F.count("*").alias("clean_ticks"),
        F.approx_count_distinct(minute, relative_sd).alias("active_minutes"))
