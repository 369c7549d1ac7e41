"""The quote feed as a stream, and helpers to run a stream over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickprep.schema import TICKS


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed files landing in ``folder`` (those matching ``file_glob``) with the
    declared tick schema.

    Files are taken oldest first; within a file rows keep their delivery order.
    """
    reader = (spark.readStream.schema(TICKS).option("latestFirst", "false")
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
