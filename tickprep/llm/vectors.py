"""Searching vectors shard by shard: shared steps of the vector indexes."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickprep.llm.tables import written

SHARD_VECTORS = 4096
QUERY_BLOCK = 2048

Arrays = dict[str, np.ndarray]


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    x = F.transform(vector, lambda c: c.cast("double"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, nearest_first: bool, score_type: str,
                  build: Callable[[np.ndarray], Arrays],
                  find: Callable[[Arrays, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector``.  Equal vectors become one entry with the
    ``k + 1`` smallest ids, since more can never be in a result; so a vector repeated
    countless times costs no more than one.  Entries are spread over shards of bounded size.
    ``build`` indexes the matrix of a shard; the indexes are written once.  ``find`` returns,
    for a block of queries, positions in the block, entries found and their scores.  Every
    block meets every shard and the shards' results are merged; ties go to the smaller id.
    A query never finds itself, and only vectors of its own length.
    """
    place = Window.partitionBy("vector").orderBy("vec_id")
    entries = written(vectors.withColumn("_nth", F.row_number().over(place)).where(F.col("_nth") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-entries.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def indexed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        raw = io.BytesIO()
        np.savez(raw, **build(matrix(table["vector"])))
        ids = pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))
        return pa.table({"shard": [key[0]], "dim": [key[1]], "ids": ids, "index": pa.array([raw.getvalue()], pa.binary())})

    dim = F.size("vector").alias("dim")
    index = written(entries.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), dim, "vector", "ids")
                    .groupBy("shard", "dim").applyInArrow(indexed, "shard int, dim int, ids array<array<long>>, index binary"),
                    "vector-index")
    asked = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), dim).agg(
        F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def searched(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(left) and len(right):
            arrays = dict(np.load(io.BytesIO(left["index"][0].as_py())))
            ids, query_ids = left["ids"][0].as_py(), right["query_ids"][0].as_py()
            found = find(arrays, matrix(right["queries"]).reshape(len(query_ids), -1), k + 1)
            for q, entry, score in zip(*(x.tolist() for x in found), strict=True):
                for vec_id in ids[entry]:
                    if vec_id != query_ids[q]:
                        out[0].append(query_ids[q])
                        out[1].append(vec_id)
                        out[2].append(score)
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], kind)})

    keys = ["shard", "dim", "block"]
    hits = offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        searched, f"query_id long, vec_id long, score {score_type}")
    best = F.col("score").asc() if nearest_first else F.col("score").desc()
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
