"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickprep.llm.tables import written

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def numbered(rows: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out``, the row's place (from 0) within its ``group`` by ``order``.

    The rows are range-partitioned by group and order, so that a group holding a third of
    all rows spreads over many tasks.  Each task numbers its own sorted rows; what is then
    added up per group is one count per task.  ``order`` must be total for repeatable
    numbers; rows equal in it are numbered in any order.  NULL is a group like any other.
    ``rows`` is evaluated twice (once for range bounds), so pass a written table.
    """
    low = (1 << _ROW_BITS) - 1
    keys = [F.col(group).asc_nulls_last(), *order]
    placed = written(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumns({"_task": F.spark_partition_id(),
                      "_place": F.monotonically_increasing_id().bitwiseAND(F.lit(low))}),
        "numbered")
    runs = placed.groupBy("_task", F.col(group).alias("_group")).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_task").alias("_run_task"), "_group",
                       (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = (F.col("_task") == F.col("_run_task")) & F.col(group).eqNullSafe(F.col("_group"))
    return (placed.join(runs, same)
            .withColumn(out, F.col("_place") + F.col("_shift"))
            .drop("_task", "_place", "_run_task", "_group", "_shift"))
