"""Input tables read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickprep.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several feed files or folders as one tick table, repeats kept: a single multi-path
    scan with the declared tick schema, not a chain of unions."""
    return spark.read.schema(TABLES["ticks"]).parquet(*paths)
