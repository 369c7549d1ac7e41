"""Streaming jobs run over the feed as it stands: each starts its stream with an
``availableNow`` trigger, waits for it, and returns the result read back from its sink.

Rerunning a job with the same folders resumes from its checkpoint and processes only
files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickprep.plans.common import load
from tickprep.session import run_dir, use_utc
from tickprep.sources.tick_store import TickStore
from tickprep.streaming import dedup as SD
from tickprep.streaming import session as SS
from tickprep.streaming.bars import MinuteBars
from tickprep.streaming.feed import read_feed_stream, run_available
from tickprep.streaming.ingest import start_store_ingest


def feed_path(data_dir: str) -> str:
    """The feed table among the input tables of ``data_dir``, be it one file or a folder of files.

    Streams take a single file only by a pattern, which the braces make of its name.
    """
    return f"{data_dir.rstrip('/')}/{{ticks.parquet}}"


def ingest_stream(spark: SparkSession, folder: str, out: str, file_glob: str = "*.parquet",
                  only_new: bool = False) -> DataFrame:
    """Load the feed files of ``folder`` into the store ``out/store``; returns the store."""
    use_utc(spark)
    run_available(start_store_ingest(read_feed_stream(spark, folder, file_glob), f"{out}/store",
                                     f"{out}/checkpoint", only_new=only_new))
    return TickStore(spark, f"{out}/store").read()


def dedup_stream(spark: SparkSession, folder: str, out: str, file_glob: str = "*.parquet") -> DataFrame:
    """Keep-last deduplication of the feed files of ``folder``; returns the current quotes."""
    use_utc(spark)
    run_available(SD.start_dedup(read_feed_stream(spark, folder, file_glob), f"{out}/quotes",
                                 f"{out}/checkpoint"))
    return SD.current_quotes(spark, f"{out}/quotes")


def minute_bar_stream(spark: SparkSession, folder: str, out: str, file_glob: str = "*.parquet") -> DataFrame:
    """Minute bars of the feed files of ``folder``, minutes still open included."""
    use_utc(spark)
    target = MinuteBars(spark, out)
    run_available(target.start(read_feed_stream(spark, folder, file_glob), f"{out}/checkpoint/bars"))
    return target.closed().unionByName(target.open())


def stream_ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_stream(spark, feed_path(data_dir), run_dir(spark, "stream-ingest"), "*")


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_stream(spark, feed_path(data_dir), run_dir(spark, "stream-dedup"), "*")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_bar_stream(spark, feed_path(data_dir), run_dir(spark, "stream-bars"), "*")


def session_table_stream(spark: SparkSession, folder: str, pairs: DataFrame, out: str,
                         file_glob: str = "*.parquet") -> DataFrame:
    """Stream the feed into minute bars, and the bars into every pair's session table."""
    minute_bar_stream(spark, folder, out, file_glob)
    run_available(SS.start_session_updates(spark, f"{out}/bars", pairs, f"{out}/session",
                                           f"{out}/checkpoint/session"))
    return SS.read_session_table(spark, f"{out}/session")


def stream_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_table_stream(spark, feed_path(data_dir), load(spark, data_dir, "pairs"),
                                run_dir(spark, "stream-session"), "*")
