"""Fetch requests, the store catalog and per-day feed accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.functions.time import MS_PER_DAY, unix_day, utc_date
from tickprep.operators.joins import bounded_broadcast

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(text) -> Column:
    """An exact ``YYYY-MM-DD`` string of a real calendar date as a date, else NULL.

    Spaces, other layouts and impossible dates such as ``2024-02-30`` give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(DATE_TEXT) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: ``request_id, symbol, start_day, end_day, valid, days``."""
    start, end = parse_day("start_date"), parse_day("end_date")
    parsed = (requests.dropDuplicates(["request_id"])
              .select("request_id", "symbol", start.alias("start_day"), end.alias("end_day")))
    valid = (F.col("symbol").isNotNull() & F.col("start_day").isNotNull()
             & F.col("end_day").isNotNull() & (F.col("start_day") <= F.col("end_day")))
    return (parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("days", F.when(F.col("valid"),
                                       (F.datediff("end_day", "start_day") + 1).cast("int"))))


def requested_days(valid_requests: DataFrame) -> DataFrame:
    """``request_id, symbol, day`` for every calendar day of each valid request."""
    return valid_requests.where("valid").select(
        "request_id", "symbol", F.explode(F.sequence("start_day", "end_day")).alias("day"))


def stored_catalog(stored_days: DataFrame) -> DataFrame:
    """Distinct stored ``(symbol, day)``; listed repeats are copies."""
    return stored_days.select("symbol", "day").distinct()


def missing_days(valid_requests: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Distinct requested ``(symbol, day)`` without a stored row of exactly that symbol."""
    wanted = requested_days(valid_requests).select("symbol", "day").distinct()
    return wanted.join(stored_catalog(stored_days), ["symbol", "day"], "left_anti")


def tick_days(raw: DataFrame) -> DataFrame:
    """Distinct ``(symbol, day)`` with at least one feed row (map-side deduplicated)."""
    return raw.select("symbol", utc_date("time_msc").alias("day")).distinct()


def request_progress(valid_requests: DataFrame, stored_days: DataFrame, raw: DataFrame) -> DataFrame:
    """Per valid request: days requested, stored, missing, and missing but in the feed."""
    days = requested_days(valid_requests)
    stored = stored_catalog(stored_days).withColumn("stored", F.lit(True))
    fetchable = tick_days(raw).withColumn("in_feed", F.lit(True))
    flagged = (days.join(stored, ["symbol", "day"], "left")
               .join(fetchable, ["symbol", "day"], "left"))
    per_request = flagged.groupBy("request_id").agg(
        F.count("*").cast("int").alias("requested_days"),
        F.count_if(F.col("stored").isNotNull()).cast("int").alias("stored_days"),
        F.count_if(F.col("stored").isNull() & F.col("in_feed").isNotNull()).cast("int")
        .alias("fetchable_days"))
    return per_request.select("request_id", "requested_days", "stored_days",
                              (F.col("requested_days") - F.col("stored_days")).alias("missing_days"),
                              "fetchable_days")


def daily_tick_counts(raw: DataFrame) -> DataFrame:
    """Per symbol and UTC day: rows, distinct deliveries (``seq``), and rows that arrived
    at or after the next midnight.

    Counted in two hash aggregates - first per delivery, then per day - so the distinct
    count never gathers a day's deliveries in one task.
    """
    day_no = unix_day("time_msc")
    next_midnight_us = (day_no.cast("long") + 1) * (MS_PER_DAY * 1000)
    late = F.unix_micros("ingested_at") >= next_midnight_us
    per_delivery = (raw.withColumn("day_no", day_no)
                    .groupBy("symbol", "day_no", "seq")
                    .agg(F.count("*").alias("n"), F.count_if(late).alias("late")))
    return (per_delivery.groupBy("symbol", "day_no")
            .agg(F.sum("n").alias("rows"), F.count("*").alias("deliveries"),
                 F.sum("late").alias("late_rows"))
            .select("symbol", F.date_from_unix_date("day_no").alias("day"), "rows", "deliveries",
                    "late_rows"))


def stale_stored_days(raw: DataFrame, stored_days: DataFrame, stored_bound: int | None) -> DataFrame:
    """Stored symbol-days whose file misses feed rows that arrived after it was written."""
    stored = stored_days.dropDuplicates(["symbol", "day"]).select("symbol", "day", "written_at")
    ticks = raw.select("symbol", utc_date("time_msc").alias("day"), "ingested_at")
    missed = (ticks.join(bounded_broadcast(stored, stored_bound), ["symbol", "day"])
              .where(F.col("ingested_at") > F.col("written_at"))
              .groupBy("symbol", "day", "written_at").agg(F.count("*").alias("missed_rows")))
    return missed.select("symbol", "day", "written_at", "missed_rows")


def as_stored(raw: DataFrame, stored_days: DataFrame, stored_bound: int | None) -> DataFrame:
    """The feed as the store holds it: rows of a stored symbol-day only if they had arrived
    when its file was written; rows of other days whole."""
    stored = stored_days.dropDuplicates(["symbol", "day"]).select("symbol", "day", "written_at")
    with_day = raw.withColumn("_day", utc_date("time_msc"))
    joined = with_day.join(bounded_broadcast(stored.withColumnRenamed("day", "_day"), stored_bound),
                           ["symbol", "_day"], "left")
    keep = F.col("written_at").isNull() | (F.col("ingested_at") <= F.col("written_at"))
    return joined.where(keep).select(*raw.columns)


def validate_pairs(pairs: DataFrame, raw: DataFrame, symbols_bound: int | None) -> DataFrame:
    """Per listed pair: legs known to the feed, same legs, the earlier listing it repeats
    (either order), and whether it is usable."""
    known = bounded_broadcast(raw.select("symbol").distinct().withColumn("known", F.lit(True)),
                              symbols_bound)
    k0 = known.select(F.col("symbol").alias("leg0"), F.col("known").alias("leg0_known"))
    k1 = known.select(F.col("symbol").alias("leg1"), F.col("known").alias("leg1_known"))
    lo, hi = F.least("leg0", "leg1"), F.greatest("leg0", "leg1")
    listed = pairs.select("pair_id", "leg0", "leg1", lo.alias("lo"), hi.alias("hi"))
    first = listed.groupBy("lo", "hi").agg(F.min("pair_id").alias("first_id"))
    # The smallest other id with the same legs is the first listing, unless this is it.
    checked = (listed.join(first, ["lo", "hi"])
               .withColumn("repeat_of", F.when(F.col("first_id") < F.col("pair_id"), F.col("first_id")))
               .join(k0, "leg0", "left").join(k1, "leg1", "left"))
    leg0_known = F.coalesce("leg0_known", F.lit(False))
    leg1_known = F.coalesce("leg1_known", F.lit(False))
    same = F.col("leg0") == F.col("leg1")
    return checked.select(
        "pair_id", leg0_known.alias("leg0_known"), leg1_known.alias("leg1_known"),
        same.alias("same_legs"), "repeat_of",
        (leg0_known & leg1_known & ~same & F.col("repeat_of").isNull()).alias("usable"))
