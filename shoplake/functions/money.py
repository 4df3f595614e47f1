"""Money handling.

Raw prices are doubles.  Cleaning rounds them half away from zero on their
shortest decimal text (Spark's decimal cast does exactly that), and every
amount after that is carried as a decimal so that distributed sums are exact
and independent of partitioning.  Results are reported as doubles.

An amount too large for that, or of a price without cents, has no
``amount_cents``.  ``revenue`` adds such amounts as doubles, so that none is lost
and none can overflow the sum of the others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wide enough for any price below 10^26; a double that large has no cents.
MONEY = "decimal(28,2)"
TOTAL = "decimal(38,2)"
# Sums of 10^15 amounts up to this one still fit a decimal.
LARGEST_EXACT = Decimal(10**20)


def round_price(price: Column) -> Column:
    """Price rounded to cents as a decimal; null for NaN, infinities or overflow."""
    return F.when(~F.isnan(price), price.try_cast(MONEY))


def rounded_price(price: Column) -> Column:
    """Price rounded to cents as a double; a price too large for cents stays as it is."""
    return F.coalesce(round_price(price).cast("double"), price)


def to_money(c: Column) -> Column:
    """A double that holds a whole number of cents, back as an exact decimal."""
    return c.try_cast(TOTAL)


def _product(quantity: Column, price: Column) -> Column:
    return F.try_multiply(quantity.cast("decimal(20,0)"), price.cast(MONEY))


def amount(quantity: Column, price: Column) -> Column:
    """quantity x price as an exact decimal; null when either is null or the product is above ``LARGEST_EXACT``."""
    product = _product(quantity, price)
    return F.when(F.abs(product) <= F.lit(LARGEST_EXACT), product)


def line_total(quantity: Column, cents: Column, price: Column) -> Column:
    """quantity x price as a double: exact by the price in cents, where it has cents."""
    return F.coalesce(_product(quantity, cents).cast("double"), quantity * price)


def revenue_parts(copies: Column | None = None) -> list[Column]:
    """Aggregates ``amount_cents`` and ``amount_large`` of rows that have both, each row counted ``copies`` times.

    The results can be added up again in the same way.
    """
    cents, large = F.col("amount_cents"), F.col("amount_large")
    if copies is not None:
        cents, large = cents * copies, large * copies
    return [F.sum(cents).alias("amount_cents"), F.sum(large).alias("amount_large")]


def revenue() -> Column:
    """What ``revenue_parts`` summed up, as a double; null where there was no amount."""
    cents, large = F.col("amount_cents").cast("double"), F.col("amount_large")
    return F.when(large.isNull(), cents).otherwise(F.coalesce(cents, F.lit(0.0)) + large)


def with_amounts(rows: DataFrame) -> DataFrame:
    """Enriched rows with ``amount_cents``, and ``amount_large`` for amounts without it."""
    if "amount_cents" not in rows.columns:
        exact = to_money(F.col("total_amount"))
        rows = rows.withColumn("amount_cents", F.when(F.abs(exact) <= F.lit(LARGEST_EXACT), exact))
    return rows.withColumn("amount_large", F.when(F.col("amount_cents").isNull(), F.col("total_amount")))
