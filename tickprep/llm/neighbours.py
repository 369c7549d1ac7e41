"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Nodes enter in random order and link to near but mutually distant earlier nodes.  Since
shards are small, the candidates for these links come from exact distances instead of a
search of the unfinished graph.  Links lie in flat arrays, and many queries walk the graph
together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.vectors import Arrays, finite, search_shards

LINKS = 16  # per node and level; twice as many on the ground level
CANDIDATES = 64
BEAM = 128
STEPS = 4  # nodes that each query expands at once
ROWS = 256  # nodes linked at once


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[..., :, None] + (b * b).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2), 0)


def _select(points: np.ndarray, near: np.ndarray, gap: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per row from candidates sorted by distance (``gap``; inf: none).

    A candidate is taken unless one taken before lies closer to it than the node itself.
    """
    apart = _squared(points[near], points[near])
    closest = np.full(gap.shape, np.inf, np.float32)
    taken = np.zeros(gap.shape, bool)
    for j in range(gap.shape[1]):
        take = np.isfinite(gap[:, j]) & (closest[:, j] >= gap[:, j]) & (taken.sum(1) < most)
        taken[:, j] = take
        closest[take] = np.minimum(closest[take], apart[take, j])
    first = np.argsort(~taken, axis=1, kind="stable")[:, :most]
    links = np.where(np.take_along_axis(taken, first, 1), np.take_along_axis(near, first, 1), -1)
    return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)


def _link(points: np.ndarray, most: int) -> np.ndarray:
    """The links of one level, between positions in ``points``, in both directions."""
    n, width = len(points), min(CANDIDATES, max(len(points) - 1, 1))
    source, target = [], []
    for at in range(0, n, ROWS):
        rows = np.arange(at, min(at + ROWS, n))
        gap = _squared(points[rows], points[: rows[-1] + 1]).astype(np.float32)
        gap[np.arange(rows[-1] + 1)[None, :] >= rows[:, None]] = np.inf
        near = np.argsort(gap, axis=1)[:, :width]
        links = _select(points, near, np.take_along_axis(gap, near, 1), most // 2)
        i, j = np.nonzero(links >= 0)
        source.append(rows[i])
        target.append(links[i, j])
    a, b = np.concatenate(source), np.concatenate(target)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    gap = ((points[a] - points[b]) ** 2).sum(1)
    order = np.lexsort((gap, a))
    a, b, gap = a[order], b[order], gap[order]
    nth = np.arange(len(a)) - np.searchsorted(a, a)
    few = nth < CANDIDATES
    near, gaps = np.zeros((n, CANDIDATES), np.int64), np.full((n, CANDIDATES), np.inf, np.float32)
    near[a[few], nth[few]], gaps[a[few], nth[few]] = b[few], gap[few]
    out = np.where(np.isfinite(gaps), near, -1)[:, :most].astype(np.int32)
    full = np.flatnonzero(np.bincount(a, minlength=n) > most)
    for at in range(0, len(full), ROWS):
        rows = full[at : at + ROWS]
        out[rows] = _select(points, near[rows], gaps[rows], most)
    return out


def build_graph(vectors: np.ndarray) -> Arrays:
    """Index the rows of a matrix: points in entry order, and per level its nodes' links."""
    draw = np.random.default_rng(len(vectors))
    order = draw.permutation(len(vectors))
    points = vectors[order].astype(np.float64)
    height = np.floor(-np.log(draw.random(len(points)) + 1e-12) / np.log(LINKS)).astype(int)
    height[0] = max(height.max(), 1)
    graph = {"order": order, "points": points, "links0": _link(points, 2 * LINKS)}
    for level in range(1, height[0] + 1):
        nodes = np.flatnonzero(height >= level)
        links = _link(points[nodes], 2 * LINKS)
        graph[f"links{level}"] = np.full((len(points), 2 * LINKS), -1, np.int32)
        graph[f"links{level}"][nodes] = np.where(links >= 0, nodes[links], -1)
    return graph


def search_graph(graph: Arrays, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows found per query: query positions, rows and Euclidean distances."""
    points, q = graph["points"], queries.astype(np.float64)
    everyone = np.arange(len(q))

    def away(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        step = points[nodes] - q[rows][:, None, :]
        return np.einsum("ijk,ijk->ij", step, step)

    at = np.zeros(len(q), np.int64)
    gap = away(everyone, at[:, None])[:, 0]
    for level in range(sum(name.startswith("links") for name in graph) - 1, 0, -1):
        moving = everyone
        while len(moving):
            nodes = graph[f"links{level}"][at[moving]]
            far = np.where(nodes >= 0, away(moving, nodes), np.inf)
            best = far.argmin(1)
            closer = far[np.arange(len(moving)), best] < gap[moving]
            moving, nodes, far, best = moving[closer], nodes[closer], far[closer], best[closer]
            at[moving], gap[moving] = nodes[np.arange(len(moving)), best], far[np.arange(len(moving)), best]

    beam, gaps = np.zeros((len(q), BEAM), np.int64), np.full((len(q), BEAM), np.inf)
    done, seen = np.ones((len(q), BEAM), bool), np.zeros((len(q), len(points)), bool)
    beam[:, 0], gaps[:, 0], done[:, 0], seen[everyone, at] = at, gap, False, True
    open_ = everyone
    while len(open_):
        rows = np.arange(len(open_))[:, None]
        pick = np.argsort(done[open_], axis=1, kind="stable")[:, :STEPS]
        idle = done[open_][rows, pick]
        nodes = np.where(idle[:, :, None], -1, graph["links0"][beam[open_][rows, pick]]).reshape(len(open_), -1)
        done[open_[:, None], pick] = True
        nodes = np.sort(nodes, axis=1)
        new = (nodes >= 0) & ~seen[open_[:, None], nodes]
        new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
        i, j = np.nonzero(new)
        seen[open_[i], nodes[i, j]] = True
        far = np.full(nodes.shape, np.inf)
        step = points[nodes[i, j]] - q[open_[i]]
        far[i, j] = np.einsum("ij,ij->i", step, step)
        joint = np.concatenate([gaps[open_], far], axis=1)
        best = np.argsort(joint, axis=1, kind="stable")[:, :BEAM]
        gaps[open_] = np.take_along_axis(joint, best, 1)
        beam[open_] = np.take_along_axis(np.concatenate([beam[open_], nodes], axis=1), best, 1)
        done[open_] = np.take_along_axis(np.concatenate([done[open_], ~new], axis=1), best, 1)
        open_ = open_[~done[open_].all(1)]
    i, j = np.nonzero(np.isfinite(gaps[:, :k]))
    return i, graph["order"][beam[i, j]], np.sqrt(gaps[i, j])


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score`` with the Euclidean distance as score.  Vectors
    that are NULL, all zero, or hold NULL or non-finite components take no part, nor do rows
    without a vec_id.  An empty table gives an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists("embedding", lambda c: c != 0))
    return search_shards(rows, rows.where(F.col("vec_id") % every == 0), k, True, "double", build_graph, search_graph)
