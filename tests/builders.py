"""Small bronze tables built by the tests (every row is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shoplake.sources import schemas
from shoplake.sources.tables import Bronze

D = dt.date


def bronze(spark: SparkSession, customers, products, sales, batch=D(2025, 1, 1)) -> Bronze:
    def rows(data, n):
        out = []
        for r in data:
            r = tuple(r)
            if len(r) == n:
                r = r + (batch, "raw/test.csv")
            out.append(r)
        return out

    return Bronze(
        customers=spark.createDataFrame(rows(customers, 4), schemas.BRONZE_CUSTOMERS),
        products=spark.createDataFrame(rows(products, 4), schemas.BRONZE_PRODUCTS),
        sales=spark.createDataFrame(rows(sales, 5), schemas.BRONZE_SALES),
    )


# Dirty rows: padding, case, duplicates after normalising, nulls, orphans,
# a product cleaned away and a sale without an id.
DIRTY_CUSTOMERS = [
    (1, "  aNN lee ", " france", " Ann@Example.COM "),
    (1, "Ann Lee", "FRANCE", "ann@example.com"),
    (2, "mary-jane fox", "Peru", "mj@example.org"),
    (3, None, None, "bad-email"),
    (4, "No Mail", "Peru", None),
    (None, "No Key", "Peru", "nk@example.org"),
    (5, "Idle User", "Chad", "idle@example.net"),
]
DIRTY_PRODUCTS = [
    (10, " lamp", "home", 10.004),
    (11, "LAMP", "Home", 20.0),
    (12, "ball", "Sports", 5.5),
    (13, "free", "Books", 0.0),
    (14, "gadget", "Toys", 20000.0),
    (15, "unknown", None, None),
    (None, "ghost", "Books", 1.0),
]
DIRTY_SALES = [
    (100, 1, 10, 2, D(2025, 1, 1)),
    (101, 1, 11, 1, D(2025, 1, 3)),
    (102, 2, 12, 4, D(2025, 1, 2)),
    (102, 2, 12, 4, D(2025, 1, 2)),
    (103, 3, 12, None, None),
    (104, 4, 10, 1, D(2025, 1, 4)),
    (105, 99, 10, 1, D(2025, 1, 4)),
    (106, None, 10, 1, D(2025, 1, 4)),
    (107, 1, 13, 1, D(2025, 1, 5)),
    (None, 1, 10, 1, D(2025, 1, 5)),
]
