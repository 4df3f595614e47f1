"""What the vector searches share: usable vectors, classes of equal ones, and joining blocks of queries to shards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def all_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and none of them is null, NaN or infinite."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def classes(vectors: DataFrame, keep: int) -> DataFrame:
    """(vector, ids): every distinct vector of (id, vector) with its ``keep`` smallest ids.

    A search for fewer than ``keep`` rows that breaks ties by id can never
    return any of the others.  Spark drops them before the shuffle, so a
    vector that very many rows share is no hot key.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = vectors.withColumn("_rank", rank).where(F.col("_rank") <= keep)
    return first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def dealt(vectors: DataFrame, rows: int, at: str, key: Column) -> DataFrame:
    """``vectors`` with their dimension ``dim`` and a number ``at``, which about ``rows`` of them share."""
    parts = max(1, -(-vectors.count() // rows))
    return vectors.withColumns({"dim": F.size("vector"), at: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")})


def meet(shards: DataFrame, blocks: DataFrame):
    """Shards (dim, shard) and query blocks (dim, block) cogrouped by all pairs of a shard and a block of its dimension.

    Each pair is a group of its own, of bounded size.
    """
    blocks = blocks.select(*(F.col(c).alias(c) for c in blocks.columns))  # queries often come from the table searched
    pairs = shards.select("dim", "shard").distinct().join(blocks.select("dim", "block").distinct(), "dim")
    by_shard = pairs.groupBy("dim", "shard").agg(F.collect_list("block").alias("blocks"))
    by_block = pairs.groupBy("dim", "block").agg(F.collect_list("shard").alias("shards"))
    left = shards.join(by_shard, ["dim", "shard"]).withColumn("block", F.explode("blocks")).drop("blocks")
    right = blocks.join(by_block, ["dim", "block"]).withColumn("shard", F.explode("shards")).drop("shards")
    keys = ["dim", "shard", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def best_rows(scores: np.ndarray, ids: list[np.ndarray], own: int, k: int) -> list[tuple[int, object]]:
    """The ``k`` best (id, score) among classes of rows, without the query's own row; ties go to smaller ids."""
    if len(scores) > k + 1:  # every class has a row, and one row at most is the query's own
        least = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = range(len(scores))
    rows = [(-scores[c], i) for c in chosen for i in ids[c] if i != own]
    return [(i, -s) for s, i in sorted(rows)[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query in (query_id, id, score), with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
