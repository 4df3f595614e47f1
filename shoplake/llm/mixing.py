"""Mixing documents of several sources to target weights by hash thresholds.

Every source has a budget of words.  A document's place in its source is a hash
of its id and text, so which documents a budget takes does not depend on how
the table is stored, and a larger budget takes the same documents and more.

Words are summed by source and the leading bits of the hash.  Adding these sums
up shows the bucket in which a source's budget runs out.  Only the documents of
that one bucket are summed again by their next bits, until the threshold lies
between two documents.  A filter on hashes then makes the mix; nothing is sorted.

The document that no longer fits may be long and leave a gap.  Further
thresholds, each beyond the one before, fill the gap with documents that are
small enough for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import join_dimension, size_in_memory

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: No document is repeated more often than this.
MOST_REPEATS = 3
# Hashes have 60 bits; each round of sums looks at so many more of them.
HASH_BITS, ROUND_BITS = 60, 15
# Thresholds after the first one, which fill what it left of the budget.
FILLS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that the mix should take of each source.

    The sources in code point order, a null one last, share the words of all
    sources by ``weights``.  None gets more than ``most`` times its size; what
    it can't use is shared among the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * most
    # From the source that is full first: what is left for each weight once the sources before are full.
    fullest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    earlier, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0))
    each = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))
    shared = sizes.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_each", each)
    open_ended = F.when(F.col("_limit") >= F.col("_each") * F.col("_weight"), F.col("_each"))
    level = F.coalesce(F.max(open_ended).over(everything), F.lit(0.0))
    return shared.select("source", "source_size", F.least(F.col("_limit").cast("double"), level * F.col("_weight")).alias("target"))


def _with_budgets(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Rows of (_key, ...) beside their source's row; a source may hold most of all rows."""
    return join_dimension(rows, budgets, "_key", dim_bytes=size_in_memory(budgets))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(_key, limit, words): the documents with hashes below ``limit`` fit the source's budget, and one more would not.

    ``rows`` are (_key, hash, size) and ``budgets`` (_key, budget).  Sources
    whose documents all fit have no limit.
    """
    state = budgets.select("_key", "budget", F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("bucket"))
    done = None
    for shift in range(HASH_BITS - ROUND_BITS, -1, -ROUND_BITS):
        inside = _with_budgets(rows, state).where(F.shiftright("hash", shift + ROUND_BITS) == F.col("bucket"))
        keys = ["_key", "budget", "words", F.shiftright("hash", shift).alias("next")]
        sums = inside.groupBy(*keys).agg(F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        upto = F.sum("size").over(Window.partitionBy("_key").orderBy("next"))
        passed = sums.withColumn("_upto", F.col("words") + upto).where(F.col("_upto") > F.col("budget"))
        # The first bucket that the budget can't pay for whole.
        found = passed.groupBy("_key").agg(F.min_by(F.struct("budget", (F.col("_upto") - F.col("size")).alias("words"), F.col("next").alias("bucket"), "first", "last"), "next").alias("_b"))
        found = found.select("_key", "_b.*").checkpoint()
        single = found.where("first = last").select("_key", F.col("first").alias("limit"), "words")
        done = single if done is None else done.union(single)
        state = found.where("first < last").select("_key", "budget", "words", "bucket")
        if state.isEmpty():
            break
    return done


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, repeats): how often the mix takes each document.

    One row per row of ``docs``.  A null text has size 0.  Rows equal in id and
    text have one hash and are taken or left together.  An empty table gives none.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text_col), 64 - HASH_BITS)
    # A null source is a source too; the key says so where joins would drop it.
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("_key"), place.alias("hash"), size.alias("size")).checkpoint()
    source = F.when(F.col("_key") != "", F.substring("_key", 2, 2**31 - 1))
    sizes = rows.groupBy("_key").agg(F.sum("size").alias("source_size")).select(source.alias("source"), "source_size")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"), "source_size", "target", whole.cast("int").alias("whole")
    ).checkpoint()

    gap = targets.select("_key", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    no_steps = F.array().cast("array<struct<start:bigint,limit:bigint,most:double>>")
    state = gap.select("*", no_steps.alias("steps"), F.lit(0).cast("long").alias("start"), F.lit(float("inf")).alias("most"))
    for _ in range(1 + FILLS):
        fitting = _with_budgets(rows, state.select("_key", "start", "most")).where((F.col("hash") >= F.col("start")) & (F.col("size") <= F.col("most")))
        found = _threshold(fitting.select("_key", "hash", "size"), state.select("_key", "budget"))
        step = F.struct("start", F.coalesce("limit", F.lit(2**HASH_BITS)).alias("limit"), "most")
        left = F.when(F.col("limit").isNull(), F.lit(-1.0)).otherwise(F.col("budget") - F.col("words"))
        state = state.join(found, "_key", "left").select(
            "_key", F.array_append("steps", step).alias("steps"), left.alias("budget"), step["limit"].alias("start"), left.alias("most")
        ).checkpoint()
    taken = F.exists("steps", lambda s: (F.col("hash") >= s["start"]) & (F.col("hash") < s["limit"]) & (F.col("size") <= s["most"]))
    chosen = _with_budgets(rows, targets.join(state.select("_key", "steps"), "_key"))
    return chosen.select("id", "size", "source_size", "target", (F.col("whole") + taken.cast("int")).alias("repeats"))
