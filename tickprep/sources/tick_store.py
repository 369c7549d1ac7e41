"""A tick store that batch loads, corrections and live streams share.

Every load writes its rows into a folder of its own, a version, partitioned by day and sorted by
symbol, and lists the symbol-days it holds.  It becomes visible when a file with one row names the
version: until then readers see the store as it was, afterwards all of the load.  A version
either adds to its symbol-days or replaces them; replaced rows stay on disk but are left out
when the store is read.

::

    <path>/ticks/version=<v>/day=<d>/   rows
    <path>/days/version=<v>/            symbol-days of the version
    <path>/versions/version=<v>/        one row, written last
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.requests import stale_stored_days
from tickprep.schema import STORE, STORE_COLUMNS
from tickprep.sources.store import in_days, store_rows

DAY = ["symbol", "day"]
TICKS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE.fields) + ", version string"
DAYS = "symbol string, day date, written_at timestamp, replaces boolean, version string"
VERSIONS = "number long, label string, version string"


class TickStore:
    """The store at ``path``, a folder that every executor sees; it is created if need be.

    Several readers may work at any time.  Loads may run side by side, but two that touch the
    same symbol-day must follow each other.

    With ``by_symbol`` rows lie in ``symbol=<s>/day=<d>`` folders, so that readers can pick single
    symbol-days; each of them costs a file per load.  All users of a store must agree on this.
    """

    def __init__(self, spark: SparkSession, path: str, by_symbol: bool = False):
        self.spark, self.path = spark, path.rstrip("/")
        self.folders = ("symbol", "day") if by_symbol else ("day",)
        for name, schema in (("ticks", TICKS), ("days", DAYS), ("versions", VERSIONS)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("version").parquet(f"{self.path}/{name}")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _write(self, rows: DataFrame, name: str, version: str, by: tuple[str, ...] = ()) -> None:
        rows.write.partitionBy(*by).parquet(f"{self.path}/{name}/version={version}")

    def _days(self, versions: DataFrame) -> DataFrame:
        return self._table("days", DAYS).join(F.broadcast(versions), "version").withColumn("order", F.struct("number", "version"))

    def has(self, label: str) -> bool:
        """Whether a load of this label is visible."""
        return not self._table("versions", VERSIONS).where(F.col("label") == label).isEmpty()

    def catalog(self) -> DataFrame:
        """The stored symbol-days and when each was last written: ``symbol, day, written_at``."""
        days = self._days(self._table("versions", VERSIONS))
        return days.groupBy(*DAY).agg(F.max_by("written_at", "order").alias("written_at"))

    def read(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """All visible rows, of an inclusive range of days if given."""
        # Versions are listed before rows: what is published in between stays out altogether.
        versions = self._table("versions", VERSIONS)
        days = self._days(versions)
        replaced = days.where("replaces").groupBy(*DAY).agg(F.max("order").alias("since"))
        outdated = days.join(replaced, DAY).where(F.col("order") < F.col("since")).select("version", *DAY)
        rows = self._table("ticks", TICKS)
        if first_day is not None:
            rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
        if last_day is not None:
            rows = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
        rows = rows.join(F.broadcast(versions.select("version")), "version", "left_semi")
        count = outdated.count()
        if count:
            rows = rows.join(bounded_broadcast(outdated, count), ["version", *DAY], "left_anti")
        return rows.select(*STORE_COLUMNS)

    def write(self, rows: DataFrame, replaces: bool = False, label: str | None = None,
              days: DataFrame | None = None) -> None:
        """Add stored ``rows``, or replace the symbol-days that they belong to.

        A load whose ``label`` is visible already does nothing, so it can be repeated after a
        failure.  ``days`` (``symbol, day, written_at``) is what the catalog is to say; by default
        the days of the rows, written now.
        """
        if label is not None and self.has(label):
            return
        version = uuid.uuid4().hex
        placed = rows.select(*STORE_COLUMNS).hint("rebalance", *self.folders).sortWithinPartitions(*dict.fromkeys((*self.folders, "symbol")))
        self._write(placed, "ticks", version, self.folders)
        if days is None:
            written = self._table("ticks", TICKS).where(F.col("version") == version)
            # Never older than what it holds, should clocks differ.
            days = written.groupBy(*DAY).agg(F.greatest(F.current_timestamp(), F.max("ingested_at")).alias("written_at"))
        self._write(days.select(*DAY, "written_at", F.lit(replaces).alias("replaces")), "days", version)
        self._publish(version, label)

    def _publish(self, version: str, label: str | None) -> None:
        last = self._table("versions", VERSIONS).agg(F.max("number")).first()[0] or 0
        self._write(self.spark.createDataFrame([(last + 1, label)], "number long, label string").coalesce(1), "versions", version)

    def add_new(self, rows: DataFrame, label: str | None = None) -> None:
        """Add those of the stored ``rows`` whose delivery (``seq``) the store lacks, each once.

        Only the days from the first to the last of ``rows`` are compared, by ``seq`` alone.
        """
        if label is not None and self.has(label):
            return
        first, last = rows.agg(F.min("day").cast("string"), F.max("day").cast("string")).first()
        if first is None:
            return
        known = self.read(first, last).select(*DAY, "seq")
        self.write(rows.dropDuplicates([*DAY, "seq"]).join(known, [*DAY, "seq"], "left_anti"), label=label)

    def refresh(self, raw: DataFrame) -> DataFrame:
        """Replace each stored symbol-day that misses rows of the feed ``raw``.

        These are the days with rows that arrived after the day was written.  Returns the days'
        rows as read back, with ``late`` true for those that had been missing.  Symbol-days that
        the store doesn't hold are not loaded.
        """
        catalog = self.catalog()
        stale = stale_stored_days(raw, catalog, catalog.count()).select(*DAY, "written_at").checkpoint()
        count, first, last = stale.agg(F.count("*"), F.min("day").cast("string"), F.max("day").cast("string")).first()
        stale = bounded_broadcast(stale, count)
        if count:
            self.write(store_rows(in_days(raw, first, last)).join(stale, DAY, "left_semi"), replaces=True)
        return (self.read(first, last).join(stale, DAY)
                .select(*STORE_COLUMNS, (F.col("ingested_at") > F.col("written_at")).alias("late")))
