"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickprep.operators.prep import PairPrep
from tickprep.session import run_dir, use_utc
from tickprep.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def pair_prep(spark: SparkSession, data_dir: str, **options) -> PairPrep:
    """Pair tables of the whole feed and every listed pair, with the base bars written
    once to a new folder under the working folder."""
    options.setdefault("persist_dir", run_dir(spark, "pair-prep"))
    return PairPrep(load(spark, data_dir, "ticks"), load(spark, data_dir, "pairs"), **options)
