"""Per-pair exports: strict and session tables as CSV, the session table as Parquet.

Each pair gets its own folder (``pair_id=<id>``) holding one file: rows are
hash-partitioned by pair and sorted by time within the task, so every CSV has exactly one
header line followed by its rows in time order.  A pair's table is bounded by its grid
(or its minutes), never by the tick volume.  Rewriting replaces only the pairs written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.schema import PAIR_BAR_COLUMNS

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
DATA_COLUMNS = [c for c in PAIR_BAR_COLUMNS if c != "pair_id"]


def _csv_line(cols: list[str]) -> F.Column:
    """A CSV line of ``cols``: the UTC time first as text, NULL as an empty field."""
    fields = [F.date_format("datetime_utc", CSV_TIME_FORMAT)]
    fields += [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols[1:]]
    return F.concat_ws(",", *fields)


def _write_lines(lines: DataFrame, path: str) -> None:
    (lines.select("pair_id", "value").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("pair_id").text(path))


def write_pair_csv(table: DataFrame, pair_ids: DataFrame, path: str) -> None:
    """One CSV per pair under ``path/pair_id=<id>/``, header first, rows in time order.

    Every listed pair first gets a file of the header alone, so an empty table still writes a
    header; the pairs with rows are then written whole.  Tables that are partitioned by pair
    already are not shuffled again.
    """
    header = F.lit(",".join(DATA_COLUMNS))
    _write_lines(pair_ids.distinct().withColumn("value", header), path)
    first = F.row_number().over(Window.partitionBy("pair_id").orderBy("datetime_utc")) == 1
    lines = (table.repartition("pair_id")
             .withColumn("value", F.concat_ws("\n", F.when(first, header), _csv_line(DATA_COLUMNS)))
             .sortWithinPartitions("pair_id", "datetime_utc"))
    _write_lines(lines, path)


def write_pair_parquet(table: DataFrame, path: str) -> None:
    """Snappy Parquet partitioned by pair, rows in time order within each file."""
    (table.select(*PAIR_BAR_COLUMNS).repartition("pair_id")
     .sortWithinPartitions("pair_id", "datetime_utc")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").partitionBy("pair_id").parquet(path))
