"""Joining a large fact table to a dimension.

The dimension is broadcast only when a proven bound of its bytes is small;
beyond that bound the join is a shuffle join.  Join keys that carry a large share of
the fact rows (a guest account can hold a third of all sales) are salted: the
fact rows of such a key are spread over ``buckets`` sub-keys by a hash of
their own columns, and the few dimension rows of the key are copied to every
sub-key, so no single task receives the whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A dimension up to this many bytes is broadcast to every executor.
BROADCAST_BYTES = 256 << 20
# What a value takes in memory beside its text.
VALUE_BYTES = 16
# A key is hot when it carries at least this share of the fact rows.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 64


def size_in_memory(df: DataFrame) -> int:
    """Bytes that the rows of a table take, long texts included.

    One pass over a stored table; tables derived from it by filters, renaming
    and grouping are no larger.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    row = sum(texts, F.lit(VALUE_BYTES * len(df.columns)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least ``share`` of the rows.

    ``freqItems`` keeps a bounded summary per partition (at most 1/share
    candidates), so this is one streaming pass with a tiny result; it may
    report a few extra keys, which only costs some extra salting.
    """
    row = fact.select(key).na.drop().stat.freqItems([key], support=share).first()
    return [k for k in (row[0] if row else []) if k is not None]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    dim_bytes: int | None = None,
    hot_in: DataFrame | None = None,
    unique_keys: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` with a size-checked strategy.

    ``dim_bytes`` is a proven upper bound of the dimension's size (such as
    ``size_in_memory`` of the raw table it was cleaned from); without one, it
    is never broadcast by force.  ``hot_in`` is the stored table that the
    fact's keys come from: hot keys are looked up there, so that a computed
    fact isn't computed twice.  ``unique_keys`` says the fact side has one row
    per key (for example after an aggregation by ``key``), so no key can be hot.
    """
    if dim_bytes is not None and dim_bytes <= broadcast_bytes:
        return fact.join(F.broadcast(dim), key, how)
    hot = [] if unique_keys else hot_keys(fact if hot_in is None else hot_in, key)
    if not hot:
        return fact.join(dim, key, how)
    salt = "_salt"
    is_hot = F.col(key).isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(buckets))
    salted_fact = fact.withColumn(salt, F.when(is_hot, spread).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(salt, F.explode(copies))
    return salted_fact.join(salted_dim, [key, salt], how).drop(salt)
