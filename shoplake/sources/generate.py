"""Seeded, distributed generation of customers, products and sales.

Rows are built from ``spark.range`` and every value is a hash of
``(seed, column, id)``, so the output is the same however the range is
partitioned (``rand(seed)`` would change with the partition count).  The
distributions follow the daily loads: uniform foreign keys, quantities 1-5,
prices uniform in [10, 1000] to the cent, sale dates from 1 January of the
``as_of`` year up to ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Name parts, countries and product words for generated rows.
FIRST_NAMES = ("Ann", "Bob", "Chloe", "Daniel", "Emily", "Farid", "Grace", "Hugo", "Ines", "Jonas")
LAST_NAMES = ("Lee", "Garcia", "Smith", "Okafor", "Novak", "Silva", "Tanaka", "Mueller", "Khan", "Rossi")
COUNTRIES = ("France", "Peru", "Japan", "Kenya", "Canada", "Norway", "India", "Brazil", "Chad", "Spain")
PRODUCT_WORDS = ("lamp", "ball", "mug", "chair", "tent", "kettle", "novel", "scarf", "drill", "poster")
CATEGORIES = ("Electronics", "Clothing", "Sports", "Home", "Books")


def hash32(seed: int, column: str, key: Column) -> Column:
    """A non-negative 32-bit hash of (seed, column, key)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _pick(values: tuple[str, ...], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """Customers 1..n with a generated name, country and e-mail."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    k = F.col("customer_id")
    first, last = _pick(FIRST_NAMES, hash32(seed, "first", k)), _pick(LAST_NAMES, hash32(seed, "last", k))
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), k.cast("string"), F.lit("@example.com"))
    return ids.select(
        "customer_id",
        F.concat_ws(" ", first, last).alias("name"),
        _pick(COUNTRIES, hash32(seed, "country", k)).alias("country"),
        email.alias("email"),
    )


def generate_products(
    spark: SparkSession, n: int = 50, categories: tuple[str, ...] = CATEGORIES, seed: int = 0
) -> DataFrame:
    """Products 1..n with a one-word name, a category and a price in [10, 1000]."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    k = F.col("product_id")
    price = (F.lit(1000) + F.pmod(hash32(seed, "price", k), F.lit(99001))) / F.lit(100)
    return ids.select(
        "product_id",
        _pick(PRODUCT_WORDS, hash32(seed, "name", k)).alias("name"),
        _pick(categories, hash32(seed, "category", k)).alias("category"),
        price.cast("double").alias("price"),
    )


def generate_sales(
    spark: SparkSession,
    n: int = 1000,
    n_customers: int = 100,
    n_products: int = 50,
    as_of: dt.date = dt.date(2025, 12, 31),
    seed: int = 0,
) -> DataFrame:
    """Sales 1..n with uniform keys, quantity 1-5 and a date in the as_of year."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "sale_id")
    k = F.col("sale_id")
    start = dt.date(as_of.year, 1, 1)
    span = (as_of - start).days + 1
    return ids.select(
        "sale_id",
        (F.lit(1) + F.pmod(hash32(seed, "customer", k), F.lit(n_customers))).alias("customer_id"),
        (F.lit(1) + F.pmod(hash32(seed, "product", k), F.lit(n_products))).alias("product_id"),
        (F.lit(1) + F.pmod(hash32(seed, "quantity", k), F.lit(5))).alias("quantity"),
        F.date_add(F.lit(start), F.pmod(hash32(seed, "day", k), F.lit(span)).cast("int")).alias("sale_date"),
    )
