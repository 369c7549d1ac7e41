"""Streaming one-minute bars, closed by the clock of arrival.

A quote is late when it arrives (``ingested_at``) more than the allowed delay after its event
time (``time_msc``); late quotes are set aside and counted per symbol and day.  The feed is in
order of arrival, so once a quote has arrived later than a minute's end plus the delay, nothing
but late quotes can still fall into that minute, and its bar is final.  Only arrival moves this
clock: a quote stamped ahead of its arrival waits in its own minute and closes no other.

Each micro-batch joins its quotes with those of the minutes still open, builds the bars of the
minutes that are over, and hands the rest to the next batch.  Everything it writes goes to
folders of its batch number, so a batch repeated after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickprep.functions.quotes import is_valid_quote
from tickprep.functions.time import MS_PER_MINUTE, bucket_start, utc_timestamp
from tickprep.operators.bars import ohlc_bars
from tickprep.operators.clean import keep_last, with_spread
from tickprep.schema import BAR_COLUMNS, STORE
from tickprep.sources.store import store_rows

ALLOWED_DELAY_MS = 10 * MS_PER_MINUTE

BARS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("datetime_utc", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
])
OPEN_QUOTES = "symbol string, time_msc long, bid double, ask double, seq long"
CLOCK = "arrived_ms long"
START = -1  # the empty batch before the first
LATE_COUNTS = "symbol string, day date, late_rows long"


def is_late(delay_ms: int = ALLOWED_DELAY_MS) -> Column:
    return F.unix_micros("ingested_at") - F.col("time_msc") * 1000 > delay_ms * 1000


def minute_bars(quotes: DataFrame) -> DataFrame:
    """Bars of valid quotes, of which the last delivered counts in each millisecond."""
    bars = ohlc_bars(with_spread(keep_last(quotes)))
    return bars.withColumn("datetime_utc", utc_timestamp("bar_ms")).select(*BAR_COLUMNS)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """What all batches wrote under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


class MinuteBars:
    """The bar stream's tables under ``out``: ``bars``, ``late``, ``late_counts`` and ``state``."""

    def __init__(self, spark: SparkSession, out: str, delay_ms: int = ALLOWED_DELAY_MS):
        self.spark, self.out, self.delay_ms = spark, out.rstrip("/"), delay_ms
        for name, schema in (("bars", BARS), ("late", STORE), ("late_counts", LATE_COUNTS),
                             ("state/quotes", OPEN_QUOTES), ("state/clock", CLOCK)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.out}/{name}/batch={START}")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")

    def _state(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """What a batch left for the next one."""
        return self.spark.read.schema(schema).parquet(f"{self.out}/state/{name}/batch={batch_id}")

    def _clock(self, batch_id: int) -> int:
        """The latest arrival up to the end of a batch."""
        return self._state("clock", CLOCK, batch_id).agg(F.max("arrived_ms")).first()[0] or 0

    def _over(self, clock: int) -> Column:
        return bucket_start("time_msc", MS_PER_MINUTE) + MS_PER_MINUTE + self.delay_ms < clock

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of the feed.

        A quote whose minute an earlier batch has closed, such as a redelivery, is late too.
        """
        before = self._clock(batch_id - 1)
        aside = is_late(self.delay_ms) | self._over(before)
        late = store_rows(batch.where(aside))
        self._write(late, "late", batch_id)
        self._write(late.groupBy("symbol", "day").agg(F.count("*").alias("late_rows")), "late_counts", batch_id)
        arrived = batch.agg(F.greatest(F.max(F.unix_millis("ingested_at")), F.lit(before)).alias("arrived_ms"))
        self._write(arrived, "state/clock", batch_id)
        over = self._over(self._clock(batch_id))
        quotes = (batch.where(~aside & is_valid_quote()).select("symbol", "time_msc", "bid", "ask", "seq")
                  .unionByName(self._state("quotes", OPEN_QUOTES, batch_id - 1)))
        self._write(minute_bars(quotes.where(over)), "bars", batch_id)
        self._write(quotes.where(~over), "state/quotes", batch_id)

    def closed(self) -> DataFrame:
        """The final bars so far."""
        return read_batches(self.spark, f"{self.out}/bars", BARS)

    def open(self) -> DataFrame:
        """Bars of the minutes still open, as they stand."""
        batches = self.spark.read.schema(f"{CLOCK}, batch long").parquet(f"{self.out}/state/clock")
        return minute_bars(self._state("quotes", OPEN_QUOTES, batches.agg(F.coalesce(F.max("batch"), F.lit(START))).first()[0]))

    def late_counts(self) -> DataFrame:
        """Late quotes set aside, per symbol and day."""
        return (read_batches(self.spark, f"{self.out}/late_counts", LATE_COUNTS)
                .groupBy("symbol", "day").agg(F.sum("late_rows").alias("late_rows")))

    def start(self, feed: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        """Start building bars from a feed stream."""
        writer = feed.writeStream.foreachBatch(self.update).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()
