"""Quote cleaning: validation, keep-last deduplication and the spread-spike filter.

The order matters and is fixed: validation first, so an invalid later quote never
displaces a valid one; deduplication next, so a later spike removes its millisecond
altogether; the spike filter last, with a per-symbol threshold of five times the
99th-percentile spread of the deduplicated quotes over the whole loaded history.

Internally a tick is ``(symbol, time_msc, bid, ask, seq)``; ``datetime_utc`` is added
only on output, so keys stay plain longs in every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.quotes import (has_both_sides, is_valid_quote, nan_as_null,
                                       positive_sides, spread, uncrossed)
from tickprep.functions.time import bucket_start, utc_timestamp, width_ms
from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.profile import FeedInfo, feed_info

SPIKE_QUANTILE = 0.99
SPIKE_MULTIPLIER = 5.0
# Relative rank error 1e-4 of the approximate percentile: well inside a 1e-3 tolerance.
APPROX_ACCURACY = 10_000


def normalize_ticks(raw: DataFrame) -> DataFrame:
    """Raw feed rows as normalised ticks; repeats and invalid quotes are kept."""
    return raw.select(
        "symbol",
        utc_timestamp("time_msc").alias("datetime_utc"),
        nan_as_null("bid").alias("bid"),
        nan_as_null("ask").alias("ask"),
        "seq",
    )


def drop_missing_quotes(raw: DataFrame) -> DataFrame:
    """Rows with both a bid and an ask (neither NULL nor NaN), as normalised ticks."""
    return normalize_ticks(raw.where(has_both_sides()))


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Complete, positive, uncrossed quotes, as normalised ticks; repeats are kept."""
    return normalize_ticks(raw.where(is_valid_quote()))


def keep_last(raw: DataFrame, bar_width=None) -> DataFrame:
    """Valid quotes reduced to the highest ``seq`` per symbol and millisecond.

    A hash aggregate on ``(symbol, time_msc)`` with map-side partial aggregation; no sort
    and no window, so a hot symbol spreads over every reducer.  Rows equal in ``seq`` are
    copies, so the scalar ``max_by`` calls all pick the same row.  The key columns are
    required explicitly, so that every plan reading the deduplicated ticks scans the feed
    with the same filters and can share one shuffle.

    With ``bar_width`` the ticks also get the start of their bar, ``bar_ms``, and those of one
    bar stay together, so that building bars of that width shuffles nothing more.
    """
    keyed = F.col("symbol").isNotNull() & F.col("time_msc").isNotNull()
    valid, keys = raw.where(keyed & is_valid_quote()), ["symbol", "time_msc"]
    if bar_width is not None:
        valid = (valid.select(*keys, "bid", "ask", "seq", bucket_start("time_msc", width_ms(bar_width)).alias("bar_ms"))
                 .repartition("symbol", "bar_ms"))
        keys = [*keys, "bar_ms"]
    return (valid.groupBy(*keys)
            .agg(F.max_by("bid", "seq").alias("bid"),
                 F.max_by("ask", "seq").alias("ask"),
                 F.max("seq").alias("seq")))


def with_spread(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("spread", spread())


def spread_thresholds(deduped: DataFrame, quantile: float = SPIKE_QUANTILE,
                      multiplier: float = SPIKE_MULTIPLIER,
                      accuracy: int | None = None, with_seq: bool = False) -> DataFrame:
    """Per symbol: ``ticks``, ``p99_spread`` and ``threshold = multiplier * p99_spread``.

    Exact by default: spreads are first counted per ``(symbol, spread)`` - a shuffle on a
    well-spread key with map-side combining - and the interpolated percentile then runs
    over the distinct spreads of each symbol, weighted by their counts (see
    ``weighted_percentile``).  With
    ``accuracy`` the percentile is ``percentile_approx``, whose partial sketches have a
    fixed size however long the history is.

    ``with_seq`` makes the count read ``seq`` (which is never NULL), so that this branch
    needs the same deduplicated columns as a consumer that keeps ``seq``; both branches
    then share one deduplication shuffle.
    """
    spreads = deduped.select("symbol", spread().alias("spread"), "seq")
    if accuracy is None:
        counted_col = F.count("seq") if with_seq else F.count("*")
        counted = spreads.groupBy("symbol", "spread").agg(counted_col.alias("n"))
        per_symbol = weighted_percentile(counted, "spread", "n", quantile).select(
            "symbol", F.col("total").alias("ticks"), F.col("value").alias("p99_spread"))
    else:
        per_symbol = spreads.groupBy("symbol").agg(
            F.count("*").alias("ticks"),
            F.percentile_approx("spread", quantile, accuracy).alias("p99_spread"))
    return per_symbol.withColumn("threshold", F.col("p99_spread") * F.lit(multiplier))


def weighted_percentile(counted: DataFrame, value: str, weight: str, quantile: float,
                        by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Exact percentile per group of values given with their counts: the columns ``by``,
    ``total`` and ``value``.

    Linear interpolation between the sorted values at zero-based positions
    ``floor(q (n - 1))`` and the next, as ``percentile`` computes it.  Running counts come
    from a window sorted by value, which streams and spills, so a group with many distinct
    values never needs them all in memory at once; only the one or two rows holding the
    two positions reach the final aggregate.
    """
    group = Window.partitionBy(*by)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.withColumn("upto", F.sum(weight).over(running))
              .withColumn("total", F.sum(weight).over(group)))
    pos = (F.col("total") - 1) * F.lit(quantile)
    lo, hi = F.floor(pos), F.ceil(pos)
    holds = lambda rank: (F.col("upto") - F.col(weight) <= rank) & (rank < F.col("upto"))
    picked = (ranked.withColumn("pos", pos)
              .where(holds(lo) | holds(hi))
              .groupBy(*by, "total", "pos")
              .agg(F.max(F.when(holds(F.floor("pos")), F.col(value))).alias("lo_value"),
                   F.max(F.when(holds(F.ceil("pos")), F.col(value))).alias("hi_value")))
    lo, hi = F.floor("pos"), F.ceil("pos")
    mixed = (hi - F.col("pos")) * F.col("lo_value") + (F.col("pos") - lo) * F.col("hi_value")
    exact = (lo == hi) | (F.col("lo_value") == F.col("hi_value"))
    return picked.select(*by, F.col("total").cast("long").alias("total"),
                         F.when(exact, F.col("lo_value")).otherwise(mixed).alias("value"))


def drop_spread_outliers(ticks: DataFrame, thresholds: DataFrame,
                         symbols_bound: int | None) -> DataFrame:
    """Keep ticks whose spread is strictly below their symbol's threshold.

    The threshold table has one row per symbol; it is broadcast when the feed's symbol
    count allows, so the tick side is never shuffled by the skewed ``symbol`` key.
    """
    limits = bounded_broadcast(thresholds.select("symbol", "threshold"), symbols_bound)
    return (ticks.join(limits, "symbol")
            .where(F.col("spread") < F.col("threshold"))
            .drop("threshold"))


def clean_ticks(raw: DataFrame, info: FeedInfo | None = None,
                quantile: float = SPIKE_QUANTILE, multiplier: float = SPIKE_MULTIPLIER,
                accuracy: int | None = None, with_seq: bool = True, bar_width=None) -> DataFrame:
    """Validated, deduplicated, spike-free ticks: ``symbol, time_msc, bid, ask, spread``
    and, with ``with_seq``, ``seq``.

    Leave ``seq`` out when no consumer needs it (bars, spans): the deduplication shuffle
    is then shared with the threshold branch.  ``bar_width`` is that of ``keep_last``.
    """
    info = info or feed_info(raw)
    deduped = with_spread(keep_last(raw, bar_width))
    thresholds = spread_thresholds(deduped, quantile, multiplier, accuracy, with_seq)
    clean = drop_spread_outliers(deduped, thresholds, info.symbols)
    return clean if with_seq else clean.drop("seq")


def with_datetime(ticks: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``time_msc`` by ``datetime_utc`` and order the columns."""
    return ticks.withColumn("datetime_utc", utc_timestamp("time_msc")).select(*columns)


def cleaning_funnel(raw: DataFrame, info: FeedInfo | None = None,
                    quantile: float = SPIKE_QUANTILE,
                    multiplier: float = SPIKE_MULTIPLIER) -> DataFrame:
    """Per symbol, rows removed by each cleaning step and rows kept.

    ``raw_rows = missing + nonpositive + crossed + duplicates + spikes + kept``.
    """
    info = info or feed_info(raw)
    both = has_both_sides()
    positive = both & positive_sides()
    step_counts = raw.groupBy("symbol").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~both).alias("missing"),
        F.count_if(both & ~positive_sides()).alias("nonpositive"),
        F.count_if(positive & ~uncrossed()).alias("crossed"),
        F.count_if(positive & uncrossed()).alias("valid"))
    deduped = with_spread(keep_last(raw))
    thresholds = spread_thresholds(deduped, quantile, multiplier)
    limits = bounded_broadcast(thresholds.select("symbol", "threshold"), info.symbols)
    survivors = (deduped.join(limits, "symbol")
                 .groupBy("symbol")
                 .agg(F.count("*").alias("deduped"),
                      F.count_if(F.col("spread") < F.col("threshold")).alias("kept")))
    zero = F.lit(0).cast("long")
    return (step_counts.join(survivors, "symbol", "left")
            .select("symbol", "raw_rows", "missing", "nonpositive", "crossed",
                    (F.col("valid") - F.coalesce("deduped", zero)).alias("duplicates"),
                    (F.coalesce("deduped", zero) - F.coalesce("kept", zero)).alias("spikes"),
                    F.coalesce("kept", zero).alias("kept")))
