"""Incremental load of requested symbol-days from a feed into the tick store.

Requests are validated first and invalid ones written apart.  The symbol-days to load
are the requested days that neither the catalog of stored days nor this store's own
catalog lists; only those partitions are written, with dynamic partition overwrite, so a
stored day is never touched and a rerun after a stop rewrites an unfinished day whole
instead of appending to it.  A day is recorded in the store's catalog only after its
partition has been committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators.joins import bounded_broadcast
from tickprep.operators.requests import requested_days, stored_catalog, tick_days, validate_requests
from tickprep.schema import STORE, STORE_COLUMNS, STORED_DAYS
from tickprep.session import work_dir
from tickprep.sources.store import in_days, read_store, store_rows, write_store

CATALOG = "_catalog"
QUARANTINE = "_quarantine/fetch_requests"


def store_catalog(spark: SparkSession, store: str) -> DataFrame:
    """Symbol-days this store has committed, as ``stored_days`` rows (empty when new)."""
    try:
        return spark.read.schema(STORED_DAYS).parquet(f"{store}/{CATALOG}")
    except Exception as err:  # a store without a catalog yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], STORED_DAYS)
        raise


def ingest_ticks(raw: DataFrame, requests: DataFrame, stored_days: DataFrame, store: str) -> DataFrame:
    """Load the missing requested symbol-days of ``raw`` into ``store``.

    Invalid requests are written to the store's quarantine folder.  Returns the rows
    written (read back from the store), one per feed row of a loaded symbol-day, repeats
    kept.  Days without feed rows write nothing and stay missing.
    """
    checked = validate_requests(requests)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{store}/{QUARANTINE}")
    wanted = requested_days(checked).select("symbol", "day")
    return load_days(raw, wanted, stored_days, store)


def load_days(raw: DataFrame, wanted: DataFrame, stored_days: DataFrame, store: str) -> DataFrame:
    """Write the feed rows of the wanted ``(symbol, day)`` not yet stored, and record them.

    ``stored_days`` is the catalog of days held elsewhere in the store; the store's own
    catalog is added to it, so a rerun skips what an earlier run committed.
    """
    spark = raw.sparkSession
    work_dir(spark)
    known = stored_days.select(*STORED_DAYS.fieldNames()).unionByName(store_catalog(spark, store))
    missing = wanted.distinct().join(stored_catalog(known), ["symbol", "day"], "left_anti")
    # Only days that the feed has, found in its two key columns: they bound what is read of the
    # feed and of the store.  Fixed before anything is written, as the catalog changes below.
    todo = missing.join(tick_days(raw), ["symbol", "day"], "left_semi").checkpoint(eager=True)
    todo_rows, first, last = todo.agg(F.count("*"), F.min("day").cast("string"), F.max("day").cast("string")).first()
    if not todo_rows:
        return spark.createDataFrame([], STORE).select(*STORE_COLUMNS)
    todo = bounded_broadcast(todo, todo_rows)
    write_store(store_rows(in_days(raw, first, last)).join(todo, ["symbol", "day"], "left_semi"), store)
    written = (read_store(spark, store).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
               .join(todo, ["symbol", "day"], "left_semi"))
    committed = (written.groupBy("symbol", "day").agg(F.count("*").alias("n"))
                 .select("symbol", "day",
                         F.concat("symbol", F.lit("_"), F.date_format("day", "yyyy-MM-dd"),
                                  F.lit(".parquet")).alias("file_name"),
                         F.current_timestamp().alias("written_at")))
    committed.write.mode("append").parquet(f"{store}/{CATALOG}")
    return written
