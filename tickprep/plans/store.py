"""Jobs over the tick store, fetch requests and the catalog of stored days.

Jobs that write take their output folder from the session's working folder
(``spark.checkpoint.dir``), each run in a new subfolder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators import requests as Q
from tickprep.operators.pairs import pair_bars_with_datetime
from tickprep.operators.profile import feed_info
from tickprep.operators.fill import session_rows_with_datetime
from tickprep.plans.common import load, pair_prep
from tickprep.session import run_dir
from tickprep.sources import daily_files, export, store
from tickprep.sources.ingest import QUARANTINE, ingest_ticks as ingest
from tickprep.sources.store import read_store, store_rows, write_store
from tickprep.sources.threshold_book import ThresholdBook
from tickprep.sources.tick_store import TickStore

SCAN_FIRST_DAY = "2024-01-08"
SCAN_LAST_DAY = "2024-01-14"


def write_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole feed to a new store and read it back."""
    path = run_dir(spark, "tick-store")
    write_store(store_rows(load(spark, data_dir, "ticks")), path)
    return read_store(spark, path)


def scan_ticks(spark: SparkSession, data_dir: str, first_day: str = SCAN_FIRST_DAY,
               last_day: str = SCAN_LAST_DAY) -> DataFrame:
    """Build a store from the feed, then read a day range of it, pruned by partition."""
    path = run_dir(spark, "tick-store")
    write_store(store_rows(load(spark, data_dir, "ticks")), path)
    return store.scan_ticks(spark, path, first_day, last_day)


def scan_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as one file per symbol and day, then read every file back."""
    root = run_dir(spark, "daily-files")
    daily_files.write_daily_files(load(spark, data_dir, "ticks"), root).agg(F.sum("rows")).collect()
    return daily_files.read_daily_files(spark, root)


def validate_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests; valid and invalid ones are written apart and read back."""
    out = run_dir(spark, "fetch-requests")
    checked = Q.validate_requests(load(spark, data_dir, "fetch_requests"))
    checked.where("valid").write.parquet(f"{out}/valid")
    checked.where("NOT valid").write.parquet(f"{out}/{QUARANTINE}")
    return (spark.read.parquet(f"{out}/valid")
            .unionByName(spark.read.parquet(f"{out}/{QUARANTINE}"))
            .select("request_id", "symbol", "start_day", "end_day", "valid", "days"))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = Q.validate_requests(load(spark, data_dir, "fetch_requests"))
    return Q.missing_days(checked, load(spark, data_dir, "stored_days"))


def request_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = Q.validate_requests(load(spark, data_dir, "fetch_requests"))
    return Q.request_progress(checked, load(spark, data_dir, "stored_days"),
                              load(spark, data_dir, "ticks"))


def daily_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_tick_counts(load(spark, data_dir, "ticks"))


def stale_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = load(spark, data_dir, "stored_days")
    return Q.stale_stored_days(load(spark, data_dir, "ticks"), stored, stored.count())


def validate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate listed pairs; usable and quarantined pairs are written apart."""
    out = run_dir(spark, "pairs")
    raw = load(spark, data_dir, "ticks")
    checked = Q.validate_pairs(load(spark, data_dir, "pairs"), raw, feed_info(raw).symbols)
    checked.where("usable").write.parquet(f"{out}/usable")
    checked.where("NOT usable").write.parquet(f"{out}/_quarantine/pairs")
    return spark.read.parquet(f"{out}/usable").unionByName(spark.read.parquet(f"{out}/_quarantine/pairs"))


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requested, not yet stored symbol-days into a new store."""
    return ingest(load(spark, data_dir, "ticks"), load(spark, data_dir, "fetch_requests"),
                  load(spark, data_dir, "stored_days"), run_dir(spark, "tick-store"))


def export_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every pair's strict CSV, session CSV and session Parquet; report the files."""
    out = run_dir(spark, "exports")
    prep = pair_prep(spark, data_dir)
    strict = pair_bars_with_datetime(prep.strict)
    session = session_rows_with_datetime(prep.session)
    export.write_pair_csv(strict, prep.pair_ids(), f"{out}/strict_csv")
    export.write_pair_csv(session, prep.pair_ids(), f"{out}/session_csv")
    export.write_pair_parquet(session, f"{out}/session_parquet")
    return export_report(spark, out, prep.pair_ids())


def export_report(spark: SparkSession, out: str, pair_ids: DataFrame) -> DataFrame:
    """Rows and columns of each pair's exported files, read back from the files."""
    parts = []
    for name in ("strict_csv", "session_csv"):
        files = spark.read.option("header", True).csv(f"{out}/{name}")
        width = len([c for c in files.columns if c != "pair_id"])
        parts.append(files.groupBy("pair_id").agg(F.count("*").alias("data_rows"))
                     .withColumn("output", F.lit(name)).withColumn("data_columns", F.lit(width)))
    files = spark.read.parquet(f"{out}/session_parquet")
    width = len([c for c in files.columns if c != "pair_id"])
    parts.append(files.groupBy("pair_id").agg(F.count("*").alias("data_rows"))
                 .withColumn("output", F.lit("session_parquet")).withColumn("data_columns", F.lit(width)))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    outputs = pair_ids.select("pair_id", F.explode(F.array(*[F.lit(n) for n in
                              ("strict_csv", "session_csv", "session_parquet")])).alias("output"))
    widths = counts.groupBy("output").agg(F.max("data_columns").alias("width"))
    return (outputs.join(counts.select("pair_id", "output", "data_rows"), ["pair_id", "output"], "left")
            .join(widths, "output", "left")
            .select(F.col("pair_id").cast("long").alias("pair_id"), "output",
                    F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                    F.coalesce("width", F.lit(len(export.DATA_COLUMNS))).cast("int").alias("data_columns")))


def nightly_thresholds(spark: SparkSession, data_dir: str, nights: int = 28) -> DataFrame:
    """Every symbol's spike threshold on each night that brought quotes of it.

    Fills a new store and its thresholds from the feed in order of arrival, ``nights`` at a time.
    """
    raw, out = load(spark, data_dir, "ticks"), run_dir(spark, "thresholds")
    book = ThresholdBook(TickStore(spark, f"{out}/store"), f"{out}/book")
    first, last = raw.agg(F.min(F.to_date("ingested_at")), F.max(F.to_date("ingested_at"))).first()
    while first is not None and first <= last:
        first += dt.timedelta(days=nights)
        book.run(raw, str(first - dt.timedelta(days=1)))
    return book.nights()
