"""Filters that spare exact work may let too much pass, but never lose anything."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickprep.llm.near_duplicates import PARITY_WORDS, _parity, least_difference
from tickprep.llm.tables import roughly_in


def test_rough_filter_keeps_every_wanted_row(spark):
    rows = spark.range(100_000).withColumn("_bits", F.lit(1))
    wanted = spark.range(0, 100_000, 50).union(spark.range(3)).toDF("w")
    kept = roughly_in(rows, "id", wanted)
    assert kept.columns == ["id", "_bits"]
    assert kept.where("id % 50 = 0").count() == 2000
    assert kept.count() < 2200
    assert roughly_in(rows, "id", wanted.limit(0)).count() == 0


def test_parity_never_exceeds_the_true_difference(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [base[:n] for n in (0, 1, 150, 3000)] + [base[20:170], draw.integers(0, 1 << 63, 150, dtype=np.uint64)]
    maps = _parity(np.array([len(s) for s in sets]), np.concatenate(sets))
    assert maps.shape == (len(sets), PARITY_WORDS)
    rows = [(i, j, maps[i].tolist(), maps[j].tolist()) for i in range(len(sets)) for j in range(len(sets))]
    found = spark.createDataFrame(rows, "i int, j int, a array<long>, b array<long>").select(
        "i", "j", least_difference(F.col("a"), F.col("b")).alias("least")).collect()
    for row in found:
        true = len(np.setxor1d(sets[row["i"]], sets[row["j"]]))
        assert row["least"] <= true and (row["least"] - true) % 2 == 0
    assert {(r["i"], r["j"]): r["least"] for r in found}[2, 4] >= 36  # of 40
