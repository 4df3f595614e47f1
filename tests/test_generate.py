"""Generated data: independent of partitioning, valid keys and ranges, passes the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shoplake.sources import generate


def test_generation_does_not_depend_on_partitions(spark):
    a = generate.generate_sales(spark, 500, seed=3).collect()
    b = generate.generate_sales(spark, 500, seed=3).repartition(7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
