"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their key; all rows if there are no more.

    The choice depends on the keys and the table's size only, not on how the
    table is partitioned.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_PARTS)) < int(_PARTS * rows / total))
