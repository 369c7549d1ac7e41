"""Weighted shards that keep their records when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickprep.llm.numbering import numbered
from tickprep.llm.tables import written


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that draws the highest score for ``key``.

    Every shard draws ``-weight / ln(u)`` with ``u`` a hash of key and shard in (0, 1), so a
    shard wins in proportion to its weight, and a further shard only takes keys it wins
    itself.  Ties go to the lower shard; a NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])

    def draw(s: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-s["weight"] / F.log(u)).alias("score"), (-s["shard"]).alias("minus"))

    return (-F.array_max(F.transform(shards, draw))["minus"]).cast("int")


def assign_shards(rows: DataFrame, key: str, weights: list[float], grown: list[float] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard, by key) and, with
    ``grown``, ``grown_shard``: the shard under those weights instead.

    Columns of ``rows`` with these names are replaced.  Key and weights alone decide the
    shard; rows repeating a key share it and get slots of their own.  An empty table gives
    an empty result.
    """
    made = {"shard": rendezvous(F.col(key), weights)}
    if grown is not None:
        made["grown_shard"] = rendezvous(F.col(key), grown)
    placed = written(rows.drop("slot").withColumns(made), "shards")
    return numbered(placed, "shard", [F.col(key).asc_nulls_last()], "slot")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """The shard manifest of all documents: size, checksum, shard and slot, and the shard
    each document would have with one shard more.

    A NULL text counts as empty: size 1, checksum 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(measured, "doc_id", [1.0] * shards, [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
