"""Quality reports comparing the strict and the session table of each pair.

Every report is a DataFrame.  Per-pair reports start from the listed pairs, so a pair with
empty tables still gets its row of zeros.  Timestamps are compared as epoch milliseconds
(``minute_ms``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickprep.functions.time import utc_timestamp

def zero():
    return F.lit(0).cast("long")


def pearson(x: str, y: str):
    """Sample correlation; NULL under two rows or when either series is constant.

    ``corr`` would raise on a zero variance in ANSI mode, which filling can produce.
    """
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def per_pair_counts(keys: DataFrame, name: str) -> DataFrame:
    return keys.groupBy("pair_id").agg(F.count("*").alias(name))


def compare_keys(pair_ids: DataFrame, strict_keys: DataFrame, session_keys: DataFrame) -> DataFrame:
    """Per pair: strict and session rows, distinct timestamps lost and added, duplicates.

    One full outer join of the two tables' per-minute row counts, keyed by
    ``(pair_id, minute_ms)``, then conditional sums per pair.
    """
    s = strict_keys.groupBy("pair_id", "minute_ms").agg(F.count("*").alias("s"))
    t = session_keys.groupBy("pair_id", "minute_ms").agg(F.count("*").alias("t"))
    both = s.join(t, ["pair_id", "minute_ms"], "full")
    per_pair = both.groupBy("pair_id").agg(
        F.coalesce(F.sum("s"), zero()).alias("strict_rows"),
        F.coalesce(F.sum("t"), zero()).alias("session_rows"),
        F.count_if(F.col("s").isNotNull() & F.col("t").isNull()).alias("lost"),
        F.count_if(F.col("t").isNotNull() & F.col("s").isNull()).alias("added"),
        F.coalesce(F.sum(F.col("s") - 1), zero()).alias("duplicates"))
    out = pair_ids.join(per_pair, "pair_id", "left")
    return out.select("pair_id", *[F.coalesce(F.col(c), zero()).alias(c) for c in
                                   ["strict_rows", "session_rows", "lost", "added", "duplicates"]])


def reconcile(pair_ids: DataFrame, strict_keys: DataFrame, session_keys: DataFrame) -> DataFrame:
    cmp = compare_keys(pair_ids, strict_keys, session_keys)
    return cmp.select("pair_id", "strict_rows", "session_rows",
                      (F.col("strict_rows") - F.col("session_rows")).alias("row_delta"),
                      "lost", "added", "duplicates")


def key_difference(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Distinct ``(pair_id, minute)`` of the left table absent from the right table."""
    return (left_keys.select("pair_id", "minute_ms").distinct()
            .join(right_keys.select("pair_id", "minute_ms"), ["pair_id", "minute_ms"], "left_anti")
            .select("pair_id", utc_timestamp("minute_ms").alias("datetime_utc")))


def earliest(df: DataFrame, n: int, order_col: str = "datetime_utc") -> DataFrame:
    """The ``n`` earliest rows per pair with ``rank`` 1..n.

    ``row_number() <= n`` lets Spark cut each partition to n rows per pair before the
    shuffle (window group limit), so a pair's rows are never gathered in one task.
    """
    w = Window.partitionBy("pair_id").orderBy(order_col)
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def head_tail(session: DataFrame, n: int = 5) -> DataFrame:
    """Per pair the first and last ``n`` rows; ``rank`` 1 is the earliest / the latest."""
    head = earliest(session, n).withColumn("position", F.lit("head"))
    w = Window.partitionBy("pair_id").orderBy(F.col("datetime_utc").desc())
    tail = (session.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .withColumn("position", F.lit("tail")))
    cols = ["position", F.col("rank").cast("int").alias("rank")] + session.columns
    return head.select(*cols).unionByName(tail.select(*cols))


def correlations(pair_ids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per pair and table: rows and the sample correlation of the two closes."""
    parts = [t.groupBy("pair_id").agg(F.count("*").alias("rows"),
                                      pearson("leg0_close", "leg1_close").alias("correlation"))
             .withColumn("table_name", F.lit(name))
             for name, t in tables.items()]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    names = F.array(*[F.lit(n) for n in tables])
    grid = pair_ids.select("pair_id", F.explode(names).alias("table_name"))
    return (grid.join(stats, ["pair_id", "table_name"], "left")
            .select("pair_id", "table_name", F.coalesce("rows", zero()).alias("rows"), "correlation"))


def fidelity(pairs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per pair, table and leg: rows, rows whose minute holds a real bar of that leg, and
    their percentage (NULL for an empty table).

    Each table needs ``leg0_real`` and ``leg1_real`` flags.
    """
    parts = []
    for name, t in tables.items():
        agg = t.groupBy("pair_id").agg(
            F.count("*").alias("total_bars"),
            F.count_if("leg0_real").alias("real0"),
            F.count_if("leg1_real").alias("real1"))
        parts.append(agg.withColumn("table_name", F.lit(name)))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    legs = pairs.select("pair_id", F.inline(F.array(
        F.struct(F.lit(0).alias("leg"), F.col("leg0").alias("symbol")),
        F.struct(F.lit(1).alias("leg"), F.col("leg1").alias("symbol")))))
    names = F.array(*[F.lit(n) for n in tables])
    rows = legs.select("pair_id", "leg", "symbol", F.explode(names).alias("table_name"))
    joined = rows.join(stats, ["pair_id", "table_name"], "left")
    total = F.coalesce("total_bars", zero())
    real = F.coalesce(F.when(F.col("leg") == 0, F.col("real0")).otherwise(F.col("real1")), zero())
    return joined.select("pair_id", "table_name", F.col("leg").cast("int").alias("leg"), "symbol",
                         total.alias("total_bars"), real.alias("real_bars"),
                         F.try_divide(real * 100.0, total).alias("fidelity_pct"))


def time_coverage(session: DataFrame) -> DataFrame:
    return session.groupBy("pair_id").agg(F.count("*").alias("rows"),
                                          F.min("datetime_utc").alias("first_minute"),
                                          F.max("datetime_utc").alias("last_minute"))


def readiness(pair_ids: DataFrame, strict_keys: DataFrame, session: DataFrame) -> DataFrame:
    """One screening row per pair: table sizes, share of real bars per leg, correlation."""
    strict_rows = per_pair_counts(strict_keys, "strict_rows")
    stats = session.groupBy("pair_id").agg(
        F.count("*").alias("session_rows"),
        F.count_if("leg0_real").alias("real0"),
        F.count_if("leg1_real").alias("real1"),
        pearson("leg0_close", "leg1_close").alias("correlation"))
    session_rows = F.coalesce("session_rows", zero())
    return (pair_ids.join(strict_rows, "pair_id", "left").join(stats, "pair_id", "left")
            .select("pair_id", F.coalesce("strict_rows", zero()).alias("strict_rows"),
                    session_rows.alias("session_rows"),
                    F.try_divide(F.col("real0") * 100.0, session_rows).alias("leg0_fidelity_pct"),
                    F.try_divide(F.col("real1") * 100.0, session_rows).alias("leg1_fidelity_pct"),
                    "correlation"))
