"""Spike thresholds kept current beside a tick store, as quotes arrive.

The threshold of a symbol rests on the spreads of its whole history.  Rather than reading that
history each night, the book keeps how often each spread occurs.  A run takes in the quotes that
arrived since the last one, takes from the store only the symbol-days they belong to, and works out
which spreads they add and which they displace.

::

    <path>/spreads/version=<v>/   symbol, spread, quotes: of the symbols that the run changed
    <path>/nights/version=<v>/    one row per symbol and night; a single file, written last
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.quotes import is_valid_quote, spread
from tickprep.operators.clean import SPIKE_MULTIPLIER, SPIKE_QUANTILE, weighted_percentile
from tickprep.operators.joins import bounded_broadcast
from tickprep.session import work_dir
from tickprep.sources.store import store_rows
from tickprep.sources.tick_store import TickStore

SPREADS = "symbol string, spread double, quotes long, version string"
NIGHTS = "symbol string, day date, quotes long, threshold double, flips long, version string"
BEFORE_ALL = "0001-01-01"


def spread_changes(rows: DataFrame, known: str) -> DataFrame:
    """Per symbol, spread and night, the quotes that came to stand and those displaced.

    ``rows`` are whole symbol-days as stored.  The last delivery of a millisecond stands; what
    arrived up to the night ``known`` only says what stood before.
    """
    quote = Window.partitionBy("symbol", "time_msc").orderBy("night")
    nightly = (rows.where(is_valid_quote())
               .withColumn("night", F.greatest(F.to_date("ingested_at"), F.lit(known).cast("date")))
               .groupBy("symbol", "time_msc", "night")
               .agg(F.max_by(spread(), "seq").alias("spread"), F.max("seq").alias("seq")))
    earlier = F.max("seq").over(quote.rowsBetween(Window.unboundedPreceding, -1))
    standing = (nightly.withColumn("earlier", earlier).where("earlier IS NULL OR seq > earlier")
                .withColumn("until", F.lead("night").over(quote)))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    change = F.explode(F.array(F.struct(F.col("night"), one.alias("added"), none.alias("removed")),
                               F.struct(F.col("until").alias("night"), none.alias("added"), one.alias("removed"))))
    return (standing.select("symbol", "spread", change.alias("change")).select("symbol", "spread", "change.*")
            .where(F.col("night") > F.lit(known).cast("date"))
            .groupBy("symbol", "spread", "night").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")))


class ThresholdBook:
    """Thresholds at ``path`` for the quotes of ``store``, which the book's runs fill."""

    def __init__(self, store: TickStore, path: str):
        self.store, self.spark, self.path = store, store.spark, path.rstrip("/")
        work_dir(self.spark)
        for name, schema in (("spreads", SPREADS), ("nights", NIGHTS)):
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("version").parquet(f"{self.path}/{name}")

    def nights(self) -> DataFrame:
        """``symbol, day, quotes, threshold, flips`` for each night on which rows of a symbol arrived.

        ``flips`` counts the older quotes that the night's threshold judges otherwise than the
        symbol's threshold before it.  Symbols appear with their first valid quote.
        """
        return self._nights().drop("version")

    def _nights(self) -> DataFrame:
        return self.spark.read.schema(NIGHTS).parquet(f"{self.path}/nights")

    def run(self, raw: DataFrame, through: str) -> None:
        """Take in the rows of ``raw`` that arrived since the last run, up to the end of a day.

        A run may cover several nights, as after an outage, and gives each its row.  One that
        failed can be repeated; repeating a finished one changes nothing.
        """
        last = self._nights().agg(F.max("day").cast("string")).first()[0] or BEFORE_ALL
        # Bounds on the plain column reach the scan.
        arrived = raw.where((F.col("ingested_at") >= F.date_add(F.lit(last).cast("date"), 1).cast("timestamp"))
                            & (F.col("ingested_at") < F.date_add(F.lit(through).cast("date"), 1).cast("timestamp")))
        arrived = store_rows(arrived)
        touched = (arrived.groupBy("symbol", "day", F.to_date("ingested_at").alias("night"))
                   .agg(F.count("*").alias("rows")).checkpoint())
        count, first_day, last_day = touched.agg(F.count("*"), F.min("day").cast("string"), F.max("day").cast("string")).first()
        if not count:
            return
        days = touched.where(F.col("day") >= F.lit(first_day).cast("date")).select("symbol", "day").distinct()
        # The store as it is before this load, whose rows need not be read back.
        earlier = (self.store.read(first_day, last_day).where(F.col("ingested_at") < F.date_add(F.lit(through).cast("date"), 1))
                   .join(bounded_broadcast(days, count), ["symbol", "day"]))
        self.store.write(arrived, label=f"arrived after {last} through {through}")
        rows = arrived.unionByName(earlier)
        self._record(spread_changes(rows, last).checkpoint(), touched.select("symbol", "night").distinct(), count)

    def _record(self, changes: DataFrame, arrivals: DataFrame, arrivals_bound: int) -> None:
        """Write what the spreads of each symbol with arrivals come to on each of its nights."""
        version = uuid.uuid4().hex
        before = self._nights().groupBy("symbol").agg(F.max_by(F.struct("version", "day", "threshold"), "day").alias("before"))
        before = (before.join(arrivals.select("symbol").distinct(), "symbol", "left_semi")
                  .select("symbol", "before.*").checkpoint())
        held = (self.spark.read.schema(SPREADS).parquet(f"{self.path}/spreads")
                .join(bounded_broadcast(before, arrivals_bound), ["symbol", "version"])
                .select("symbol", "spread", F.lit(None).cast("date").alias("since"), F.col("quotes").alias("added"),
                        F.lit(0).cast("long").alias("removed")))
        # Every night of a symbol sees all that was held and the changes up to it.
        fresh = F.when(F.col("since") == F.col("night"), F.col("added")).otherwise(0)
        counted = (held.unionByName(changes.withColumnRenamed("night", "since"))
                   .join(bounded_broadcast(arrivals, arrivals_bound), "symbol")
                   .where("since IS NULL OR since <= night")
                   .groupBy("symbol", "night", "spread")
                   .agg(F.sum(F.col("added") - F.col("removed")).alias("quotes"), F.sum(fresh).alias("fresh"))
                   .where("quotes > 0"))
        limits = (weighted_percentile(counted, "spread", "quotes", SPIKE_QUANTILE, ("symbol", "night"))
                  .select("symbol", "night", "total", (F.col("value") * SPIKE_MULTIPLIER).alias("threshold")))
        by_night = Window.partitionBy("symbol").orderBy("night")
        limits = (limits.join(before.select("symbol", F.col("threshold").alias("held")), "symbol", "left")
                  .withColumn("previous", F.coalesce(F.lag("threshold").over(by_night), "held", "threshold"))
                  .withColumn("latest", F.lead("night").over(by_night).isNull()).drop("held").checkpoint())
        judged = counted.join(bounded_broadcast(limits, arrivals_bound), ["symbol", "night"])
        (judged.where("latest").select("symbol", "spread", "quotes")
         .write.parquet(f"{self.path}/spreads/version={version}"))
        changed = (F.col("spread") < F.col("threshold")) != (F.col("spread") < F.col("previous"))
        (judged.groupBy("symbol", "night", "total", "threshold")
         .agg(F.sum(F.when(changed, F.col("quotes") - F.col("fresh")).otherwise(0)).alias("flips"))
         .select("symbol", F.col("night").alias("day"), F.col("total").alias("quotes"), "threshold", "flips")
         .coalesce(1).write.parquet(f"{self.path}/nights/version={version}"))
