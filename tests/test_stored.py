"""Stored versions, removed personal data and sales at their own time, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplake.operators import history
from shoplake.plans import stored
from shoplake.sources import schemas
from shoplake.sources.warehouse import list_children, path_exists, read_current

D = dt.date


def _customers(spark, rows):
    return spark.createDataFrame([(*r, "f.csv") for r in rows], schemas.BRONZE_CUSTOMERS)


def _products(spark, rows):
    return spark.createDataFrame([(*r, "f.csv") for r in rows], schemas.BRONZE_PRODUCTS)


def _sales(spark, rows):
    return spark.createDataFrame([(*r, "f.json") for r in rows], schemas.BRONZE_SALES)


@pytest.fixture()
def shop(spark, scratch_dir):
    """A folder with three months of customers, one product and a few sales."""
    folder = f"{scratch_dir}/shop"
    _customers(
        spark,
        [
            (1, "ann", "Peru", "a@example.com", D(2025, 1, 5)),
            (1, "ann", "Chad", "a@example.com", D(2025, 3, 5)),
            (2, "bob", "Peru", "b@example.com", D(2025, 2, 5)),
            (3, "cid", "Peru", None, D(2025, 1, 5)),
            (None, "dee", "Peru", "d@example.com", D(2025, 1, 5)),
        ],
    ).write.parquet(f"{folder}/bronze_customers.parquet")
    _products(spark, [(7, "lamp", "Home", 2.0, D(2025, 1, 1)), (7, "lamp", "Home", 3.0, D(2025, 2, 1))]).write.parquet(
        f"{folder}/bronze_products.parquet"
    )
    _sales(
        spark,
        [
            (100, 1, 7, 1, D(2024, 12, 1), D(2025, 1, 6)),
            (101, 1, 7, 2, D(2025, 3, 5), D(2025, 3, 6)),
            (102, 2, 7, None, None, D(2025, 2, 6)),
            (102, 2, 7, None, None, D(2025, 2, 6)),
            (103, 3, 7, 1, D(2025, 2, 6), D(2025, 2, 6)),
        ],
    ).write.parquet(f"{folder}/bronze_sales.parquet")
    return folder


def test_only_the_newest_versions_stay(spark, shop, scratch_dir):
    root = f"{scratch_dir}/lake"
    got = stored.retire_table_versions(spark, shop, keep=2, root=root)
    assert sorted(map(tuple, got.collect())) == [
        ("customers_clean", D(2025, 1, 31), 1, False),
        ("customers_clean", D(2025, 2, 28), 2, True),
        ("customers_clean", D(2025, 3, 31), 3, True),
        ("products_clean", D(2025, 1, 31), 1, True),
        ("products_clean", D(2025, 2, 28), 2, True),
    ]
    assert len(list_children(spark, f"{root}/silver/customers_clean")) == 2
    assert read_current(spark, root, "silver", "customers_clean").count() == 3
    # Versions of an earlier run belong to that run and are never removed.
    stored.retire_table_versions(spark, shop, keep=1, root=root)
    assert len(list_children(spark, f"{root}/silver/customers_clean")) == 3


def test_inactive_customers_lose_their_personal_data_only(spark, shop, scratch_dir):
    root = f"{scratch_dir}/lake"
    got = stored.anonymise_inactive_customers(spark, shop, as_of=D(2025, 3, 10), inactive_days=30, root=root)
    rows = {(r.customer_id, r.country): (r.name, r.email, r.anonymised) for r in got.collect()}
    assert rows == {
        (1, "Peru"): ("ann", "a@example.com", False),
        (1, "Chad"): ("ann", "a@example.com", False),
        (2, "Peru"): (None, "", True),
        (3, "Peru"): (None, None, True),
        (None, "Peru"): (None, "", True),
    }
    names = {r[0] for r in read_current(spark, root, "silver", "sales_enriched").select("customer_name").collect()}
    assert names == {"Ann", None}
    assert path_exists(spark, f"{root}/gold/client_activity")
    with pytest.raises(ValueError):
        stored.anonymise_inactive_customers(spark, shop, root=root)


def test_a_sale_takes_the_record_of_its_day(spark, shop):
    read = lambda name: spark.read.parquet(f"{shop}/bronze_{name}.parquet")
    for size in (0, None):  # broadcast and shuffle joins
        got = history.enrich_sales_point_in_time(read("sales"), read("customers"), read("products"), size, size)
        assert sorted((r.sale_id, r.country, r.total_amount) for r in got.collect()) == [
            (100, "PERU", 2.0),  # before the first records
            (101, "CHAD", 6.0),  # on the day of the newest
            (102, "PERU", None),
        ]
