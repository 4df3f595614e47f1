"""Approximate nearest neighbours by inner product on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard becomes a graph.
To find a vector's neighbours, a greedy search walks the graph towards it, and
everything it meets is proposed.  Robust pruning keeps the nearest proposal,
drops those that are closer to it (by the factor ``alpha``) than to the
vector, and goes on with the rest; that keeps edges in diverse directions
(Subramanya et al., "DiskANN", 2019).  A query runs a beam search in every
shard, and the best of all shards are ranked.

Inner products become distances by one more component, which gives all vectors
of a shard the same norm.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import vectors

DEGREE, BUILD_WIDTH, SEARCH_WIDTH, ALPHA = 32, 64, 120, 1.2
SHARD_ROWS, BLOCK_ROWS = 4096, 1024
# Nodes of a beam that are followed in one step, and vectors that are linked at a time.
STEP, TOGETHER = 4, 256


def beam_search(x: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a walk from ``entry`` meets for each query, nearest first, and their squared distances.

    Unused places hold node -1 at an infinite distance.
    """
    rows, norms = np.arange(len(queries))[:, None], np.einsum("ij,ij->i", x, x)
    own = np.einsum("ij,ij->i", queries, queries)
    nodes = np.full((len(queries), width), -1)
    far = np.full(nodes.shape, np.inf, np.float32)
    nodes[:, 0], far[:, 0] = entry, own + norms[entry] - 2 * queries @ x[entry]
    followed = nodes < 0
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column stands for node -1
    seen[:, [entry, -1]] = True
    while not followed.all():
        next_up = np.argsort(followed, axis=1, kind="stable")[:, :STEP]  # places are ordered by distance
        from_here = np.where(followed[rows, next_up], -1, nodes[rows, next_up])
        followed[rows, next_up] = True
        met = np.where((from_here < 0)[:, :, None], -1, edges[from_here]).reshape(len(queries), -1)
        met.sort(axis=1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
        met[seen[rows, met]] = -1
        seen[rows, met] = True
        away = own[:, None] + norms[met] - 2 * np.einsum("ijk,ik->ij", x[met], queries)
        away[met < 0] = np.inf
        far, nodes = np.hstack([far, away]), np.hstack([nodes, met])
        followed = np.hstack([followed, met < 0])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        far, nodes, followed = far[rows, order], nodes[rows, order], followed[rows, order]
    return nodes, far


def robust_prune(x: np.ndarray, points: np.ndarray, proposed: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point among its proposed nodes (-1: none)."""
    proposed = np.sort(np.where(proposed == points[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    rows, place = x[proposed], np.arange(len(points))
    norms = np.einsum("ijk,ijk->ij", rows, rows)
    between = norms[:, :, None] + norms[:, None, :] - 2 * rows @ rows.transpose(0, 2, 1)
    own = x[points]
    away = norms + np.einsum("ij,ij->i", own, own)[:, None] - 2 * np.einsum("ijk,ik->ij", rows, own)
    left = np.where(proposed < 0, np.inf, away)
    kept = np.full((len(points), degree), -1)
    for slot in range(degree):
        nearest = left.argmin(axis=1)
        there = np.isfinite(left[place, nearest])
        if not there.any():
            break
        kept[there, slot] = proposed[place, nearest][there]
        left[place, nearest] = np.inf
        left[(alpha**2 * between[place, nearest] <= away) & there[:, None]] = np.inf
    return kept


def build_graph(x: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH, alpha: float = ALPHA) -> tuple[np.ndarray, int]:
    """The neighbours of each row of ``x`` (-1: none), and the node where searches start."""
    random = np.random.default_rng(0)
    entry = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = random.integers(0, len(x), (len(x), degree))
    order = random.permutation(len(x))
    for factor in (1.0, alpha):
        for start in range(0, len(x), TOGETHER):
            points = order[start : start + TOGETHER]
            proposed = np.hstack([beam_search(x, edges, x[points], entry, width)[0], edges[points]])
            edges[points] = robust_prune(x, points, proposed, degree, factor)
            # Each new neighbour gets an edge back and prunes its own list again.
            back, source = edges[points].ravel(), np.repeat(points, degree)
            source, back = source[back >= 0], back[back >= 0]
            by_node = np.argsort(back, kind="stable")
            source, back = source[by_node], back[by_node]
            ends, first, count = np.unique(back, return_index=True, return_counts=True)
            incoming = np.full((len(ends), count.max(initial=0)), -1)
            incoming[np.repeat(np.arange(len(ends)), count), np.arange(len(back)) - np.repeat(first, count)] = source
            for low in range(0, len(ends), TOGETHER):
                part = slice(low, low + TOGETHER)
                edges[ends[part]] = robust_prune(x, ends[part], np.hstack([edges[ends[part]], incoming[part]]), degree, factor)
    return edges, entry


def _same_norm(x: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", x, x)
    return np.hstack([x, np.sqrt(np.maximum(square.max() - square, 0))[:, None]]).astype(np.float32)


def graph_index(base: DataFrame, k: int) -> DataFrame:
    """(dim, shard, node, vector, ids, neighbours, entry): the graphs over all usable vectors of (id, vector).

    ``ids`` are the ``k + 1`` smallest ids of the rows with this vector.
    """
    usable = base.where(vectors.all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    shards = vectors.dealt(vectors.classes(usable, k + 1).checkpoint(), SHARD_ROWS, "shard", F.col("vector"))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        edges, entry = build_graph(_same_norm(np.stack(shard["vector"]).astype(float)))
        return shard.assign(node=np.arange(len(shard)), neighbours=list(edges), entry=entry)

    kind = base.schema["vector"].dataType.simpleString()
    graphs = shards.groupBy("dim", "shard").applyInPandas(link, f"vector {kind}, ids array<long>, dim int, shard int, node int, neighbours array<int>, entry int")
    return graphs.checkpoint()


def nearest_neighbours(base: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, id, score): about the ``k`` rows of ``base`` with the largest inner products with each query.

    Both tables have (id, vector).  Scores are exact, in double precision; a
    row isn't its own neighbour, and ties go to smaller ids.  Only vectors of
    the same dimension are compared.  Vectors that are null, empty or zero or
    hold null or non-finite components take no part.
    """
    usable = queries.where(vectors.all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    blocks = vectors.dealt(usable, BLOCK_ROWS, "block", F.col("id"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node")
        x, q = np.stack(shard["vector"]).astype(float), np.stack(block["vector"]).astype(float)
        scale = np.abs(x).max(), np.abs(q).max(axis=1, keepdims=True)  # directions alone steer the search
        flat = np.hstack([q / scale[1], np.zeros((len(q), 1))]).astype(np.float32)
        met, _ = beam_search(_same_norm(x / scale[0]), np.stack(shard["neighbours"]), flat, int(shard["entry"].iloc[0]), max(width, k + 1))
        ids, rows = shard["ids"].to_numpy(), []
        for own, v, nodes in zip(block["id"], q, met):
            nodes = nodes[nodes >= 0]
            rows += [(own, i, s) for i, s in vectors.best_rows(x[nodes] @ v, ids[nodes], own, k)]
        return pd.DataFrame(rows, columns=["query_id", "id", "score"])

    found = vectors.meet(graph_index(base, k), blocks).applyInPandas(search, "query_id long, id long, score double")
    return vectors.ranked(found, k)
