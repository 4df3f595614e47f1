"""Connected components of a graph given as a table of edges.

Alternating *large-star* and *small-star* steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewire every edge towards the
smallest node it can see.  The number of rounds grows with the logarithm of
the graph's size, not with its longest chain, and the number of edges never
grows.  Every round is checkpointed in the session's shared checkpoint folder,
so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of an edge set that doesn't depend on its order."""
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(node, component): every node that an edge joins to another node, with
    the smallest node it can reach.

    Edges have no direction.  Edges with a null end and edges from a node to
    itself join nothing and are ignored; repeated edges count once.
    """
    x, y = F.col(source), F.col(target)
    edges = edges.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    before, after = None, _state(edges)
    while after != before:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, after = after, _state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
