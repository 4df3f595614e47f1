"""Silver layer: the cleaned dimensions and the enriched sales fact.

The join semantics follow the raw data as it is: a customer or product id
that was sent with different attributes has several clean rows, and a sale
pairs with every one of them.  Nothing is de-duplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import amount, line_total, round_price, rounded_price
from shoplake.functions.text import lower_trimmed, title_case, trim_spaces, upper_trimmed
from shoplake.operators.joins import join_dimension

ENRICHED_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_id",
    "customer_name",
    "country",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "total_amount",
)


def customer_records(customers: DataFrame, *more: str) -> DataFrame:
    """Keyed customers with an e-mail, text normalised; ``more`` columns come along as they are.

    The rows are hash-partitioned by ``customer_id`` first: the text
    normalisation then runs on every task whatever the input's layout, the
    later grouping by it needs no second exchange,
    and the result comes out partitioned by the key the sales join uses.
    """
    keyed = customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    return keyed.repartition("customer_id").select(
        "customer_id",
        title_case(trim_spaces("name")).alias("name"),
        upper_trimmed("country").alias("country"),
        lower_trimmed("email").alias("email"),
        *more,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Keyed customers with an e-mail, text normalised, whole-row duplicates removed."""
    return customer_records(customers).distinct()


def clean_products(products: DataFrame) -> DataFrame:
    """Keyed products with a positive price, text normalised, price in cents.

    The price test runs before rounding, and NaN (which Spark orders above
    every number) is excluded explicitly.  ``price`` is the rounded double;
    the exact cents are kept as the decimal ``price_cents`` by
    ``clean_products_exact`` for amount arithmetic.
    """
    return clean_products_exact(products).drop("price_cents")


def product_records(products: DataFrame, *more: str) -> DataFrame:
    """Keyed products with a positive price, text normalised, with ``price_cents``; ``more`` columns come along as they are."""
    return products.where(
        F.col("product_id").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")
    ).select(
        "product_id",
        title_case(trim_spaces("name")).alias("name"),
        title_case(trim_spaces("category")).alias("category"),
        rounded_price(F.col("price")).alias("price"),
        round_price(F.col("price")).alias("price_cents"),
        *more,
    )


def clean_products_exact(products: DataFrame) -> DataFrame:
    """``clean_products`` plus the exact cents of the price as ``price_cents``."""
    return product_records(products).distinct()


def enrich_sales_exact(
    sales: DataFrame,
    customers_clean: DataFrame,
    products_clean: DataFrame,
    customers_bytes: int | None = None,
    products_bytes: int | None = None,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """The enriched fact plus the exact decimal line amount ``amount_cents``.

    ``more`` columns come along as they are, each from the table that has it.

    ``products_clean`` may carry ``price_cents``; it is derived from ``price``
    when absent.  The ``*_bytes`` bounds (the sizes of the raw
    tables the dimensions were cleaned from) let the joins choose a broadcast
    without computing the clean tables.  The larger dimension comes first: if it
    needs a shuffle, the sales are still narrow, and not yet multiplied by the
    clean rows of the other one.
    """
    own = lambda table: [c for c in more if c in table.columns]
    facts = sales.where(F.col("sale_id").isNotNull()).select(
        "sale_id", "sale_date", "customer_id", "product_id", "quantity", *own(sales)
    )
    customers = customers_clean.select(
        "customer_id", F.col("name").alias("customer_name"), "country", *own(customers_clean)
    )
    if "price_cents" not in products_clean.columns:
        products_clean = products_clean.withColumn("price_cents", round_price(F.col("price")))
    products = products_clean.select(
        "product_id", F.col("name").alias("product_name"), "category", "price_cents", F.col("price").alias("_price"), *own(products_clean)
    )
    joined, dimensions = facts, [("customer_id", customers, customers_bytes), ("product_id", products, products_bytes)]
    for key, dimension, size in sorted(dimensions, key=lambda d: float("inf") if d[2] is None else d[2], reverse=True):
        joined = join_dimension(joined, dimension, key, dim_bytes=size, hot_in=sales)
    return joined.select(
        *ENRICHED_COLUMNS[:-1],
        line_total(F.col("quantity"), F.col("price_cents"), F.col("_price")).alias("total_amount"),
        amount(F.col("quantity"), F.col("price_cents")).alias("amount_cents"),
        *more,
    )


def enrich_sales(
    sales: DataFrame, customers_clean: DataFrame, products_clean: DataFrame
) -> DataFrame:
    """Every keyed sale paired with every matching clean customer and product row.

    ``total_amount`` = quantity x the rounded price (null when quantity is
    null).  Sales are not de-duplicated and quantity is not filtered.
    """
    return enrich_sales_exact(sales, customers_clean, products_clean).drop("amount_cents")
