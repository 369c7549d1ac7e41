"""Streaming validation and keep-last deduplication of quotes.

Each micro-batch drops invalid quotes, keeps the highest ``seq`` per symbol and
millisecond within the batch, and writes the survivors to its own partition
(``batch_id=<n>``) with overwrite, so a batch replayed after a failure replaces its
earlier attempt instead of adding to it.  The current quote per symbol and millisecond
is the highest ``seq`` over all batches, found when the quotes are read.
No spike filter runs here: its threshold needs the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickprep.functions.time import utc_date, utc_timestamp
from tickprep.operators.clean import keep_last

UPDATES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("time_msc", T.LongType()),
    T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
    T.StructField("seq", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def _write_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (keep_last(batch).withColumn("day", utc_date("time_msc"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))
    return write


def start_dedup(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                interval: str = "1 minute") -> StreamingQuery:
    feed.sparkSession.createDataFrame([], UPDATES).write.mode("ignore").partitionBy("batch_id").parquet(table)
    writer = (feed.writeStream.foreachBatch(_write_batch(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_quotes(spark: SparkSession, table: str) -> DataFrame:
    """One row per symbol and millisecond: the highest ``seq`` seen so far."""
    updates = spark.read.schema(UPDATES).parquet(table)
    latest = (updates.groupBy("symbol", "time_msc")
              .agg(F.max_by("bid", "seq").alias("bid"), F.max_by("ask", "seq").alias("ask"),
                   F.max("seq").alias("seq")))
    return latest.select("symbol", utc_timestamp("time_msc").alias("datetime_utc"), "bid", "ask", "seq")
