"""Gold layer: revenue by country, the product ranking and client activity.

Each gold table joins the enriched fact to a clean dimension *again*, so a
dimension id with k clean rows multiplies its enriched rows by k.  The
product ranking and client activity first aggregate the fact by the join key
(map-side partial aggregation makes that a small shuffle, and a hot key
collapses to one row) and join the per-key partials to the dimension.
Revenue by country needs distinct sale ids per country, so it joins the
enriched rows to one row per (customer_id, country) carrying the number of
clean rows behind it, and aggregates once.  Sums are exact decimals,
reported as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import revenue, revenue_parts, with_amounts
from shoplake.operators.joins import join_dimension


def sales_by_country(
    enriched: DataFrame,
    customers_clean: DataFrame,
    customers_bytes: int | None = None,
    raw_sales: DataFrame | None = None,
) -> DataFrame:
    """Revenue, distinct sales and distinct buying customers per country.

    The country is the re-joined clean customer row's; a repeated sale adds
    its revenue every time but counts once.
    """
    rows = with_amounts(enriched).select("customer_id", "sale_id", "amount_cents", "amount_large")
    countries = customers_clean.groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("copies")
    )
    joined = join_dimension(rows, countries, "customer_id", dim_bytes=customers_bytes, hot_in=raw_sales)
    totals = joined.groupBy("country").agg(
        *revenue_parts(F.col("copies")),
        F.count_distinct("sale_id").alias("number_of_sales"),
        F.count_distinct("customer_id").alias("number_of_customers"),
    )
    return totals.select("country", revenue().alias("total_sales"), "number_of_sales", "number_of_customers")


def top_products(
    enriched: DataFrame, products_clean: DataFrame, products_bytes: int | None = None
) -> DataFrame:
    """Units and revenue per (name, category), highest revenue first.

    Different ids with equal name and category merge.  No limit, no rank.
    Units beyond a 64-bit number are null.
    """
    per_product = (
        with_amounts(enriched)
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("decimal(20,0)")).alias("units"), *revenue_parts())
    )
    names = products_clean.select("product_id", "name", "category")
    joined = join_dimension(
        per_product, names, "product_id", unique_keys=True, dim_bytes=products_bytes
    )
    return (
        joined.groupBy("name", "category")
        .agg(
            F.sum("units").try_cast("long").alias("total_quantity_sold"),
            *revenue_parts(),
        )
        .select("name", "category", "total_quantity_sold", revenue().alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("name"), F.asc_nulls_last("category"))
    )


def client_activity(
    enriched: DataFrame, customers_clean: DataFrame, customers_bytes: int | None = None
) -> DataFrame:
    """Purchases (not distinct), spend and latest purchase per customer row."""
    per_customer = (
        with_amounts(enriched)
        .groupBy("customer_id")
        .agg(
            F.count("sale_id").alias("purchases"),
            *revenue_parts(),
            F.max("sale_date").alias("last_date"),
        )
    )
    rows = customers_clean.select("customer_id", "name", "country")
    joined = join_dimension(
        per_customer, rows, "customer_id", unique_keys=True, dim_bytes=customers_bytes
    )
    totals = joined.groupBy("customer_id", "name", "country").agg(
        F.sum("purchases").alias("number_of_purchases"),
        *revenue_parts(),
        F.max("last_date").alias("last_purchase_date"),
    )
    return totals.select("customer_id", "name", "country", "number_of_purchases", revenue().alias("total_spent"), "last_purchase_date")


GROUP_COLUMNS = ("gold_table", "customer_id", "name", "country", "category")


SUMS = {
    "pairs": "long",
    "priced": "long",
    "large_lines": "long",
    "units": "decimal(38,0)",
    "amount_cents": "decimal(38,2)",
    "amount_large": "double",
    "sales": "long",
    "buyers": "long",
}


def group_sums(enriched: DataFrame, customers_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Every row of the three gold tables by its group, with sums from which its measures follow.

    A paired row is an enriched row with a clean dimension row.  Columns that
    a table doesn't group by are null.  All sums can be added and taken away.
    Distinct sales and buyers of a country are left at 0.
    """

    def sold(clean: DataFrame, key: str, *names: str) -> DataFrame:
        lines = with_amounts(enriched).groupBy(key).agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count("total_amount").alias("priced"),
            F.count("amount_large").alias("large_lines"),
            F.sum(F.col("quantity").cast("decimal(20,0)")).alias("units"),
            *revenue_parts(),
        )
        copies = clean.groupBy(key, *names).agg(F.count(F.lit(1)).alias("copies"))
        return lines.join(copies, key).withColumns({c: F.coalesce(F.col(c), F.lit(0)) * F.col("copies") for c in SUMS if c in lines.columns})

    def rows(table: str, found: DataFrame, *group: str) -> DataFrame:
        totals = found.groupBy(*group).agg(*[(F.sum(c) if c in found.columns else F.lit(0)).cast(t).alias(c) for c, t in SUMS.items()])
        missing = {c: F.lit(None).cast("long" if c == "customer_id" else "string") for c in GROUP_COLUMNS[1:] if c not in group}
        return totals.withColumns({"gold_table": F.lit(table), **missing}).select(*GROUP_COLUMNS, *SUMS)

    buyers = sold(customers_clean, "customer_id", "name", "country")
    return (
        rows("client_activity", buyers, "customer_id", "name", "country")
        .union(rows("sales_by_country", buyers, "country"))
        .union(rows("top_products", sold(products_clean, "product_id", "name", "category"), "name", "category"))
    )


def group_revenue(row: Column | None = None) -> Column:
    """The revenue that ``group_sums`` hold, or a struct of them; null where no line has an amount."""
    part = (lambda name: F.col(name)) if row is None else (lambda name: row[name])
    cents = part("amount_cents").cast("double")
    return F.when(part("priced") > 0, F.when(part("large_lines") > 0, cents + part("amount_large")).otherwise(cents))
