"""What the daily run would have reported on each past day.

Nothing is rebuilt day by day.  A clean row is born with the first batch that
sent it, and a pairing of rows with the youngest of them.  Every figure of a day
is then a sum over what was born until that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount, line_total, revenue, revenue_parts, with_amounts
from shoplake.operators.joins import join_dimension
from shoplake.operators.silver import customer_records, product_records
from shoplake.sources.tables import Bronze

COUNTS = ("customer_rows", "product_rows", "sale_rows", "violations", "countries_count", "products_count")


def run_history(b: Bronze, customers_bytes: int | None = None, products_bytes: int | None = None) -> DataFrame:
    """One row per batch date: row counts, gate result and gold summary over all batches up to it."""
    born = F.min("batch_date").alias("born")
    buyers = customer_records(b.customers, "batch_date").groupBy("customer_id", "name", "country", "email").agg(born)
    items = product_records(b.products, "batch_date").groupBy("product_id", "name", "category", "price", "price_cents").agg(born).checkpoint()
    first_seen = b.customers.where("customer_id is not null").groupBy("customer_id").agg(born)
    sales = b.sales.select("sale_id", "customer_id", "product_id", "quantity", "batch_date")

    # Each clean row of a customer pairs with each of them again, in the country of the second.
    rows = buyers.select("customer_id", "country", "born").checkpoint()
    twice = rows.join(rows.select("customer_id", F.col("born").alias("other")), "customer_id")
    twice = twice.groupBy("customer_id", "country", F.greatest("born", "other").alias("paired")).agg(F.count(F.lit(1)).alias("copies"))
    keyed = sales.where("sale_id is not null")
    lines = join_dimension(keyed, items.select("product_id", "price", "price_cents", F.col("born").alias("item_born")), "product_id", dim_bytes=products_bytes, hot_in=b.sales)
    lines = join_dimension(lines, twice, "customer_id", dim_bytes=customers_bytes, hot_in=b.sales)
    lines = lines.withColumn("amount_cents", amount(F.col("quantity"), F.col("price_cents")))
    lines = with_amounts(lines.withColumn("total_amount", line_total(F.col("quantity"), F.col("price_cents"), F.col("price"))))
    by_country = lines.groupBy("country", F.greatest("batch_date", "item_born", "paired").alias("day")).agg(*revenue_parts(F.col("copies"))).checkpoint()

    # A ranked name appears with the first sale that finds it and a clean row of its buyer.
    buyer_first = rows.groupBy("customer_id").agg(F.min("born").alias("buyer_born"))
    sold = join_dimension(keyed, buyer_first, "customer_id", dim_bytes=customers_bytes, hot_in=b.sales)
    sold = sold.groupBy("product_id").agg(F.min(F.greatest("batch_date", "buyer_born")).alias("sold"))
    names = items.join(sold, "product_id").groupBy("name", "category").agg(F.min(F.greatest("born", "sold")).alias("day"))

    # A sale is an orphan until its customer is first seen.
    seen = join_dimension(sales.select("customer_id", "batch_date"), first_seen, "customer_id", "left", dim_bytes=customers_bytes, hot_in=b.sales)
    orphans = seen.where("born is null or born > batch_date")

    def counted(table: DataFrame, day: str, column: str, sign: int = 1) -> DataFrame:
        counts = table.groupBy(F.col(day).alias("day")).agg((F.count(F.lit(1)) * sign).alias(column))
        return counts.select("day", *[(F.col(c) if c == column else F.lit(0)).cast("long").alias(c) for c in COUNTS])

    parts = [
        counted(b.customers, "batch_date", "customer_rows"),
        counted(b.products, "batch_date", "product_rows"),
        counted(b.sales, "batch_date", "sale_rows"),
        counted(orphans, "batch_date", "violations"),
        counted(orphans.where("born is not null"), "born", "violations", -1),
        counted(items.where("price <= 0"), "born", "violations"),
        counted(by_country.groupBy("country").agg(F.min("day").alias("day")), "day", "countries_count"),
        counted(names, "day", "products_count"),
    ]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.union(part)
    money = by_country.groupBy("day").agg(*revenue_parts())
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS]).join(money, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    totals = daily.select("day", *[F.sum(c).over(so_far).alias(c) for c in (*COUNTS, "amount_cents", "amount_large")])
    return totals.select(
        F.col("day").alias("batch_date"),
        *COUNTS[:4],
        (F.col("violations") == 0).alias("passed"),
        "countries_count",
        F.coalesce(revenue(), F.lit(0.0)).alias("total_revenue"),
        "products_count",
    )
