"""Monitoring and audit jobs over the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import revenue, revenue_parts, to_money, with_amounts
from shoplake.operators import audits, breaks, provenance
from shoplake.operators.ranking import top_k_rank
from shoplake.plans.layers import Gold, Silver
from shoplake.sources.tables import Bronze


def _traced(bronze: Bronze) -> DataFrame:
    s = Silver.build(bronze)
    return audits.trace_sales(
        bronze.sales,
        bronze.customers,
        bronze.products,
        s.customers,
        s.products,
        s.customers_bytes,
        s.products_bytes,
    )


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and fractions for every column of the bronze tables."""
    b = Bronze.read(spark, folder)
    return audits.column_null_profile(
        {"bronze_customers": b.customers, "bronze_products": b.products, "bronze_sales": b.sales}
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Id values on several rows of their bronze table, with versions and batches."""
    b = Bronze.read(spark, folder)
    return (
        audits.duplicate_keys(b.customers, "bronze_customers", "customer_id")
        .unionByName(audits.duplicate_keys(b.products, "bronze_products", "product_id"))
        .unionByName(audits.duplicate_keys(b.sales, "bronze_sales", "sale_id"))
    )


def invalid_email_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows with a missing or malformed e-mail, and why."""
    return audits.invalid_email_rows(Bronze.read(spark, folder).customers)


def product_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product rows breaking the price range or category list."""
    return audits.product_rule_violations(Bronze.read(spark, folder).products)


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and clean rows per e-mail domain."""
    return audits.email_domain_counts(Silver.build(Bronze.read(spark, folder)).customers)


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings behind each normalised country."""
    return audits.country_spelling_variants(Bronze.read(spark, folder).customers)


def merged_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name-and-category pairs held by several product ids."""
    s = Silver.build(Bronze.read(spark, folder))
    return audits.merged_product_names(s.public().products)


def zero_price_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product rows whose price rounds to zero, with the raw price."""
    b = Bronze.read(spark, folder)
    return audits.zero_price_products(Silver.build(b).public().products, b.products)


def vanished_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales that never reach the enriched fact, with the first reason."""
    return audits.vanished_sales(_traced(Bronze.read(spark, folder)))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: raw rows reaching, vanishing from and multiplied in the fact."""
    return audits.batch_reconciliation(_traced(Bronze.read(spark, folder)))


def sale_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids whose enriched rows outnumber their raw rows."""
    return audits.sale_fanout_audit(_traced(Bronze.read(spark, folder)))


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: undated, late and future sale rows and the worst delay."""
    return audits.late_sales_report(Bronze.read(spark, folder).sales)


def _total(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(to_money(F.col(column))), F.lit(0)).cast("double").alias(alias))


def gold_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue of the fact and of each gold table; flags inflation by fan-out."""
    s = Silver.build(Bronze.read(spark, folder))
    g = Gold.build(s)
    totals = (
        _total(s.enriched, "total_amount", "enriched_total")
        .crossJoin(_total(g.sales_by_country, "total_sales", "by_country_total"))
        .crossJoin(_total(g.top_products, "total_revenue", "by_product_total"))
        .crossJoin(_total(g.client_activity, "total_spent", "by_client_total"))
    )
    base = F.col("enriched_total")

    def off(c: str):
        return F.abs(F.col(c) - base) > F.lit(1e-6) * F.abs(base)

    return totals.withColumn(
        "inflated", off("by_country_total") | off("by_product_total") | off("by_client_total")
    )


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every bronze, silver and gold table after a full rebuild."""
    b = Bronze.read(spark, folder)
    s = Silver.build(b)
    g = Gold.build(s)
    tables = [
        ("bronze", "customers", b.customers),
        ("bronze", "products", b.products),
        ("bronze", "sales", b.sales),
        ("silver", "customers_clean", s.customers),
        ("silver", "products_clean", s.products),
        ("silver", "sales_enriched", s.enriched),
        ("gold", "sales_by_country", g.sales_by_country),
        ("gold", "top_products", g.top_products),
        ("gold", "client_activity", g.client_activity),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, distinct sales and distinct buyers per sale date."""
    enriched = Silver.build(Bronze.read(spark, folder)).enriched
    totals = with_amounts(enriched).groupBy("sale_date").agg(
        *revenue_parts(),
        F.sum("quantity").alias("units"),
        F.count_distinct("sale_id").alias("sales"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    return totals.select("sale_date", revenue().alias("revenue"), "units", "sales", "buyers")


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue names per category (ties share a rank)."""
    ranking = Gold.build(Silver.build(Bronze.read(spark, folder))).top_products
    ranked = top_k_rank(ranking, ["category"], "total_revenue", 10)
    return ranked.select("category", "name", "total_revenue", "total_quantity_sold", "rank")


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred biggest-spending customer rows (ties share a rank)."""
    activity = Gold.build(Silver.build(Bronze.read(spark, folder))).client_activity
    ranked = top_k_rank(activity, [], "total_spent", 100)
    return ranked.select(
        "customer_id", "name", "country", "total_spent", "number_of_purchases", "rank"
    )


def gold_row_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files behind every row of the three gold tables."""
    b = Bronze.read(spark, folder)
    return provenance.gold_row_sources(b.customers, b.products, b.sales)


def run_metric_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which rows per batch or revenue per day moved to another level."""
    b = Bronze.read(spark, folder)
    revenue_days = daily_revenue(spark, folder).select(F.lit("revenue").alias("metric"), F.col("sale_date").alias("day"), F.col("revenue").alias("value"))
    series = revenue_days
    for name, table in (("customers", b.customers), ("products", b.products), ("sales", b.sales)):
        counts = table.groupBy(F.col("batch_date").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("value"))
        series = series.unionByName(counts.withColumn("metric", F.lit(name)))
    return breaks.level_breaks(series)
