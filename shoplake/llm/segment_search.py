"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments, each described by its mean and its deviation.
From these alone follows a lower bound of the distance between two vectors,
and so, as the norms are known, an upper bound of their inner product.  A
query is compared by a few long segments first.  The exact scores of the most
promising vectors give a threshold; vectors whose bound stays below it are
out.  The rest is bounded again by more, shorter segments, and only what
remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import vectors

# Segments by which vectors are bounded, coarse to fine.
RESOLUTIONS = (4, 16)
SHARD_ROWS, BLOCK_ROWS = 8192, 512


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of the rows of ``x`` from above.

    For two segments of n components, x . y <= n * (mean x * mean y + deviation x * deviation y).
    """
    starts = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))[:-1]
    size = np.diff(np.r_[starts, x.shape[1]])
    mean = np.add.reduceat(x, starts, axis=1) / size
    centred = x - np.repeat(mean, size, axis=1)
    spread = np.sqrt(np.add.reduceat(centred * centred, starts, axis=1))
    return np.hstack([mean * np.sqrt(size), spread])


def search_block(shard: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(query id, id, score) of the ``k`` best rows of one shard for each query."""
    x, q = np.stack(shard["vector"]).astype(np.int64), np.stack(queries["vector"]).astype(np.int64)
    ids, wide_x, wide_q = shard["ids"].to_numpy(), x.astype(float), q.astype(float)
    # The bounds are computed in floating point; scores are whole, so half a unit and a relative margin keep them safe.
    slack = 0.5 + 1e-9 * np.linalg.norm(wide_q, axis=1)[:, None] * np.linalg.norm(wide_x, axis=1)
    bounds = (segment_statistics(wide_q, n) @ segment_statistics(wide_x, n).T + slack for n in RESOLUTIONS)
    alive, least = np.ones((len(q), len(x)), bool), np.full(len(q), -np.inf)
    enough = min(k + 1, len(x))
    for bound in bounds:
        bound[~alive] = -np.inf
        seeds = np.argpartition(-bound, enough - 1, axis=1)[:, :enough]
        if len(x) > k:
            least = np.maximum(least, [(x[s] @ v).min() for s, v in zip(seeds, q)])
        alive &= bound >= least[:, None]
    for row, (own, v) in enumerate(zip(queries["id"], q)):
        left = np.flatnonzero(alive[row])
        for i, score in vectors.best_rows(x[left] @ v, ids[left], own, k):
            yield own, i, score


def exact_neighbours(base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``base`` with the largest inner products with each query.

    Both tables have (id, vector) with whole components; a row isn't its own
    neighbour, and ties go to smaller ids.  Only vectors of the same dimension
    are compared; vectors that are null, empty or hold nulls take no part.
    """
    usable = lambda df: df.where(vectors.all_finite(F.transform("vector", lambda x: x.cast("double"))))
    shards = vectors.dealt(vectors.classes(usable(base), k + 1).checkpoint(), SHARD_ROWS, "shard", F.col("vector"))
    blocks = vectors.dealt(usable(queries), BLOCK_ROWS, "block", F.col("id"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search_block(shard, block, k), columns=["query_id", "id", "score"])

    found = vectors.meet(shards, blocks).applyInPandas(search, "query_id long, id long, score long")
    return vectors.ranked(found, k)


def scaled_components(vector: str, scale: int) -> F.Column:
    """Every component x as the whole number floor(scale * x); null where a component isn't finite."""
    return F.when(vectors.all_finite(F.col(vector)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
