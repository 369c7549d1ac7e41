"""Jobs reporting on the strict and session tables of every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickprep.operators import reports as R
from tickprep.operators.fill import session_rows_with_datetime, with_fill_flags
from tickprep.operators.lead_lag import lead_lag_profile as profile
from tickprep.plans.common import pair_prep


def _session(prep) -> DataFrame:
    return session_rows_with_datetime(prep.session)


def sync_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    return R.correlations(prep.pair_ids(), {"strict": prep.strict, "session": prep.session})


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_coverage(_session(pair_prep(spark, data_dir)))


def row_count_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    rec = R.reconcile(prep.pair_ids(), prep.strict_keys(), prep.session_keys())
    return rec.select("pair_id", "strict_rows", "session_rows", "row_delta")


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    keys = prep.strict_keys()
    per_pair = keys.groupBy("pair_id").agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.count_distinct("minute_ms")).alias("duplicates"))
    return (prep.pair_ids().join(per_pair, "pair_id", "left")
            .select("pair_id", F.coalesce("rows", R.zero()).alias("rows"),
                    F.coalesce("duplicates", R.zero()).alias("duplicates")))


def lost_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    return R.key_difference(prep.strict_keys(), prep.session_keys())


def added_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    return R.key_difference(prep.session_keys(), prep.strict_keys())


def lost_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    lost = R.key_difference(prep.strict_keys(), prep.session_keys())
    return R.earliest(lost, n).select("pair_id", F.col("rank").cast("int").alias("rank"), "datetime_utc")


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.head_tail(_session(pair_prep(spark, data_dir)), n)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    return R.reconcile(prep.pair_ids(), prep.strict_keys(), prep.session_keys())


def fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    strict = prep.strict.withColumn("leg0_real", F.lit(True)).withColumn("leg1_real", F.lit(True))
    return R.fidelity(prep.pairs, {"strict": strict, "session": with_fill_flags(prep.session)})


def pair_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = pair_prep(spark, data_dir)
    return R.readiness(prep.pair_ids(), prep.strict_keys(), with_fill_flags(prep.session))


def lead_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the legs' one-minute returns at shifts of up to five minutes."""
    prep = pair_prep(spark, data_dir)
    return profile(prep.strict_bars, prep.legs, prep.legs_bound)
