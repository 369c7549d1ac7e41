"""Exact top-k search by inner product over an impact-ordered index.

Each component of a vector is a posting, filed under its dimension, sign and coarse size.
Segments of postings are worked through by falling size, adding up approximate scores for
all entries at once.  What is still missing from a score is bounded by the length of the
part of the vector not yet counted, so the work stops as soon as few entries can still be
among the best, and those are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.vectors import Arrays, finite, search_shards

SCALE = 256
STEP = 4  # width of a size class
QUERIES = 256  # queries scored together
ROUNDING = 1e-7
FEW = 16  # possible members per place, on average, at which exact scoring starts


def build_postings(vectors: np.ndarray) -> Arrays:
    """Postings of a shard by falling size class, then dimension and sign.

    ``missing`` holds, after each size class, the length of what each entry's approximate
    vector still lacks.
    """
    sizes = np.abs(vectors) // STEP
    entry, dim = np.nonzero(vectors)
    size, sign = sizes[entry, dim], np.sign(vectors[entry, dim])
    order = np.lexsort((sign, dim, -size))
    entry, dim, size, sign = entry[order], dim[order], size[order], sign[order]
    new = np.ones(len(entry), bool)
    new[1:] = (size[1:] != size[:-1]) | (dim[1:] != dim[:-1]) | (sign[1:] != sign[:-1])
    starts = np.flatnonzero(new)
    classes = np.unique(size)[::-1]
    left, gone = (vectors.astype(np.float64) ** 2).sum(1), []
    off = np.abs(vectors) - (sizes * STEP + (STEP - 1) / 2)
    for c in classes:
        counted = (sizes == c) & (vectors != 0)
        left = left + np.where(counted, off**2 - vectors.astype(np.float64) ** 2, 0).sum(1)
        gone.append(np.sqrt(np.maximum(left, 0)))
    return {"vectors": vectors, "entries": entry.astype(np.int32), "starts": np.append(starts, len(entry)),
            "dims": dim[starts], "values": (sign * (size * STEP + (STEP - 1) / 2))[starts],
            "classes": size[starts], "missing": np.array(gone).reshape(len(classes), len(vectors))}


def _possible(scores: np.ndarray, slack: np.ndarray, k: int) -> np.ndarray:
    """Which entries (rows) can be among the ``k`` best of each query (column)."""
    if len(scores) <= k:
        return np.ones(scores.shape, bool)
    sure = np.partition(scores - slack, len(scores) - k, axis=0)[len(scores) - k]
    return scores + slack >= sure


def search_postings(index: Arrays, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The exact ``k`` best entries per query, ties at the last place included."""
    vectors, out = index["vectors"], ([], [], [])
    longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(1)).max(initial=0)
    ends = np.flatnonzero(np.append(np.diff(index["classes"]) != 0, True)) if len(index["classes"]) else []
    for at in range(0, len(queries), QUERIES):
        q = queries[at : at + QUERIES].astype(np.float64).T
        lengths = np.sqrt((q ** 2).sum(0))
        scores, segment = np.zeros((len(vectors), q.shape[1])), 0
        possible = np.ones(scores.shape, bool)
        for c, end in enumerate(ends):
            for s in range(segment, end + 1):
                rows = index["entries"][index["starts"][s] : index["starts"][s + 1]]
                scores[rows] += index["values"][s] * q[index["dims"][s]]
            segment = end + 1
            missing = index["missing"][c]
            if c == len(ends) - 1 or missing.mean() < 0.1 * index["missing"][0].mean():
                # Sums of doubles are off by far less than this share of the lengths.
                possible = _possible(scores, (missing + ROUNDING * longest)[:, None] * lengths, k)
                if possible.sum() <= FEW * k * q.shape[1]:
                    break
        column, entry = np.nonzero(possible.T)
        exact = np.einsum("ij,ij->i", vectors[entry], queries[at + column])
        order = np.lexsort((-exact, column))
        column, entry, exact = column[order], entry[order], exact[order]
        first = np.searchsorted(column, column)
        last = exact[np.minimum(first + k - 1, np.searchsorted(column, column, "right") - 1)]
        best = exact >= last
        for to, part in zip(out, (at + column, entry, exact), strict=True):
            to.append(part[best])
    return tuple(np.concatenate(x) for x in out)


def top_products(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products for each row whose ``vec_id`` is divisible by ``every``.

    Components are first turned into ``floor(256 * x)``.  Returns ``query_id, rank, vec_id,
    score``, exact, ties to the smaller vec_id.  Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do rows without a vec_id.  An empty table gives
    an empty result.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return search_shards(rows, rows.where(F.col("vec_id") % every == 0), k, False, "long", build_postings, search_postings)
