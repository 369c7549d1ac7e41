"""When the broker actually quotes: per-day hours and runs of days with the same hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import clock_ms, hhmm, ms_of_day, unix_day, utc_timestamp

SESSION_OPEN = "16:31"
SESSION_LAST_MINUTE = "22:59"


def daily_tick_hours(clean: DataFrame, session_open: str = SESSION_OPEN,
                     session_last_minute: str = SESSION_LAST_MINUTE) -> DataFrame:
    """Per symbol and UTC day: tick count, first and last tick, and ticks outside the
    session (before its open or after the end of its last minute)."""
    tod = ms_of_day("time_msc")
    off = (tod < clock_ms(session_open)) | (tod >= clock_ms(session_last_minute) + 60_000)
    return (clean.withColumn("day_no", unix_day("time_msc"))
            .groupBy("symbol", "day_no")
            .agg(F.count("*").alias("ticks"),
                 F.min("time_msc").alias("first_ms"),
                 F.max("time_msc").alias("last_ms"),
                 F.count_if(off).alias("off_session_ticks"))
            .select("symbol", F.date_from_unix_date("day_no").alias("day"), "ticks",
                    utc_timestamp("first_ms").alias("first_tick"),
                    utc_timestamp("last_ms").alias("last_tick"), "off_session_ticks"))


def broker_hours_regimes(hours: DataFrame) -> DataFrame:
    """Maximal runs of a symbol's successive tick days with the same open and close minute.

    Gaps-and-islands over the per-day table: the difference of two row numbers is
    constant within a run.  The windows see one row per symbol and day, never ticks.
    """
    days = hours.select("symbol", "day",
                        hhmm(F.unix_millis("first_tick")).alias("open_minute"),
                        hhmm(F.unix_millis("last_tick")).alias("close_minute"))
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    by_hours = Window.partitionBy("symbol", "open_minute", "close_minute").orderBy("day")
    runs = days.withColumn("run", F.row_number().over(by_symbol) - F.row_number().over(by_hours))
    return (runs.groupBy("symbol", "open_minute", "close_minute", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").cast("int").alias("days"))
            .select("symbol", "first_day", "last_day", "open_minute", "close_minute", "days"))
