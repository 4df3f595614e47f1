"""Stored current records and change history: batch by batch equals all at once.  All small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.operators import history
from shoplake.plans import current
from shoplake.sources import schemas

D = dt.date
ATTRS = history.CUSTOMER_ATTRS


def rows(df):
    return sorted(map(str, df.collect()))


def merged(table, batch, *names):
    return table.merge(history.record_versions(batch, "customer_id", ATTRS), lambda v: history.merge_versions(v, "customer_id", ATTRS), set(names))


def test_files_that_come_later_are_merged_once(spark, scratch_dir):
    def folder(name, records):
        spark.createDataFrame(records, schemas.BRONZE_CUSTOMERS).write.parquet(f"{scratch_dir}/{name}/bronze_customers.parquet")
        return f"{scratch_dir}/{name}"

    first = [(1, "A", "Peru", "a@b.org", D(2025, 1, 1), "f1"), (1, "A", "Peru", "a@b.org", D(2025, 1, 5), "f5"), (2, None, None, None, D(2025, 1, 2), "f2"), (None, "x", "x", "x", D(2025, 1, 2), "f2")]
    late = [(1, "B", "Peru", "a@b.org", D(2025, 1, 3), "f3"), (2, "C", None, None, D(2025, 1, 2), "f2b"), (3, "N", "Chad", "n@b.org", D(2025, 1, 6), "f6")]
    root = f"{scratch_dir}/stored"
    assert len(current.customer_history(spark, folder("a", first), root).collect()) == 2
    both = folder("b", first + late)
    for _ in range(2):
        found = sorted(tuple(r) for r in current.customer_history(spark, both, root).select("customer_id", "name", "valid_from", "valid_to", "is_current").collect())
        assert found == [
            (1, "A", D(2025, 1, 1), D(2025, 1, 3), False),
            (1, "A", D(2025, 1, 5), None, True),
            (1, "B", D(2025, 1, 3), D(2025, 1, 5), False),
            (2, "C", D(2025, 1, 2), None, True),
            (3, "N", D(2025, 1, 6), None, True),
        ]
        states = sorted(tuple(r) for r in current.customer_current_state(spark, both, root).select("customer_id", "name", "versions").collect())
        assert states == [(1, "A", 2), (2, "C", 2), (3, "N", 1)]


def test_an_empty_table_has_no_current_records(spark, scratch_dir):
    spark.createDataFrame([], schemas.BRONZE_CUSTOMERS).write.parquet(f"{scratch_dir}/bronze_customers.parquet")
    assert current.customer_current_state(spark, scratch_dir).count() == current.customer_history(spark, scratch_dir).count() == 0
