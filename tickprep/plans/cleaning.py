"""Jobs over the quote feed: normalising, validating, deduplicating and cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.functions.time import MS_PER_DAY
from tickprep.operators import clean as C
from tickprep.operators.profile import feed_info
from tickprep.operators.spikes import mark_price_spikes
from tickprep.plans.common import load
from tickprep.schema import CLEAN_COLUMNS, TICK_COLUMNS
from tickprep.session import run_dir

# The day range of a range-limited load.
RANGE_FIRST_DAY = "2024-01-08"
RANGE_LAST_DAY = "2024-01-21"


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_ticks(load(spark, data_dir, "ticks"))


def drop_missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_missing_quotes(load(spark, data_dir, "ticks"))


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_quotes(load(spark, data_dir, "ticks"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_datetime(C.keep_last(load(spark, data_dir, "ticks")), TICK_COLUMNS)


def spread_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = C.keep_last(load(spark, data_dir, "ticks"))
    return C.spread_thresholds(deduped).select("symbol", "ticks", "p99_spread", "threshold")


def spread_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = C.keep_last(load(spark, data_dir, "ticks"))
    return (C.spread_thresholds(deduped, accuracy=C.APPROX_ACCURACY)
            .select("symbol", "ticks", "p99_spread", "threshold"))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_datetime(C.clean_ticks(load(spark, data_dir, "ticks")), CLEAN_COLUMNS)


def clean_ticks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "ticks")
    return C.with_datetime(C.clean_ticks(raw, accuracy=C.APPROX_ACCURACY), CLEAN_COLUMNS)


def clean_ticks_range(spark: SparkSession, data_dir: str, first_day: str = RANGE_FIRST_DAY,
                      last_day: str = RANGE_LAST_DAY) -> DataFrame:
    """Clean a day range as a range-limited load does: the spike threshold comes from the
    loaded days only, so results can differ from the full history's."""
    raw = load(spark, data_dir, "ticks")
    lo, hi = day_ms(first_day), day_ms(last_day) + MS_PER_DAY
    # A plain range on time_msc, so the bounds reach the Parquet scan as pushed filters.
    loaded = raw.where((F.col("time_msc") >= lo) & (F.col("time_msc") < hi))
    return C.with_datetime(C.clean_ticks(loaded, feed_info(loaded)), CLEAN_COLUMNS)


def day_ms(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on a ``YYYY-MM-DD`` day."""
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * MS_PER_DAY


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_funnel(load(spark, data_dir, "ticks"))


def sort_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ticks ordered by symbol (binary string order) and time."""
    return clean_ticks(spark, data_dir).orderBy("symbol", "datetime_utc")


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean ticks with bad prints apart from the rest, and return the bad prints."""
    raw = load(spark, data_dir, "ticks")
    info = feed_info(raw)
    marked = mark_price_spikes(C.clean_ticks(raw, info), info.symbols * info.span_days)
    path = run_dir(spark, "price-spikes")
    marked.write.partitionBy("spike").parquet(path)
    spikes = spark.read.schema(marked.schema).parquet(path).where("spike")
    return C.with_datetime(spikes, ["symbol", "datetime_utc", "bid", "ask", "day_median", "deviation"])
