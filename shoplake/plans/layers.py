"""Silver and gold built from the bronze tables of a folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import gold, quality, silver
from shoplake.operators.joins import size_in_memory
from shoplake.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from shoplake.sources.tables import Bronze
from shoplake.sources.warehouse import replace_table, workspace

DEFAULT_BATCH_DATE = dt.date(2025, 12, 31)


@dataclass(frozen=True)
class Silver:
    """The three silver tables (lazy).  ``products`` keeps ``price_cents`` and
    ``enriched`` keeps ``amount_cents``, the exact decimal forms."""

    customers: DataFrame
    products: DataFrame
    enriched: DataFrame
    customers_bytes: int | None = None
    products_bytes: int | None = None
    raw_sales: DataFrame | None = None

    @classmethod
    def build(cls, bronze: Bronze) -> "Silver":
        """Lazy silver tables.  The sizes of the raw dimensions bound those of
        the clean ones for the joins."""
        customers_bound = size_in_memory(bronze.customers.select(*CUSTOMER_COLUMNS))
        products_bound = size_in_memory(bronze.products.select(*PRODUCT_COLUMNS))
        customers = silver.clean_customers(bronze.customers)
        products = silver.clean_products_exact(bronze.products)
        enriched = silver.enrich_sales_exact(
            bronze.sales, customers, products, customers_bound, products_bound
        )
        return cls(customers, products, enriched, customers_bound, products_bound, bronze.sales)

    def public(self) -> "Silver":
        """The tables with their published columns only."""
        return Silver(
            customers=self.customers,
            products=self.products.drop("price_cents"),
            enriched=self.enriched.drop("amount_cents"),
            customers_bytes=self.customers_bytes,
            products_bytes=self.products_bytes,
            raw_sales=self.raw_sales,
        )


@dataclass(frozen=True)
class Gold:
    sales_by_country: DataFrame
    top_products: DataFrame
    client_activity: DataFrame

    @classmethod
    def build(cls, s: Silver) -> "Gold":
        return cls(
            sales_by_country=gold.sales_by_country(s.enriched, s.customers, s.customers_bytes, s.raw_sales),
            top_products=gold.top_products(s.enriched, s.products, s.products_bytes),
            client_activity=gold.client_activity(s.enriched, s.customers, s.customers_bytes),
        )


def build_silver(spark: SparkSession, folder: str) -> Silver:
    """The silver tables (lazy) built from the bronze tables of ``folder``."""
    return Silver.build(Bronze.read(spark, folder))


def gate_report(bronze: Bronze, s: Silver) -> DataFrame:
    """The quality-gate report on bronze and silver."""
    return quality.quality_report(s.customers, s.products, bronze.sales, bronze.customers)


# -- silver -----------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the cleaned customer dimension and return it."""
    table = silver.clean_customers(Bronze.read(spark, folder).customers)
    return replace_table(table, workspace(spark, root), "silver", "customers_clean")


def clean_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the cleaned product dimension and return it."""
    table = silver.clean_products(Bronze.read(spark, folder).products)
    return replace_table(table, workspace(spark, root), "silver", "products_clean")


def enrich_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the enriched sales fact and return it."""
    table = build_silver(spark, folder).public().enriched
    return replace_table(table, workspace(spark, root), "silver", "sales_enriched")


# -- gold -------------------------------------------------------------------


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct sales and distinct buyers per country (gold)."""
    return Gold.build(build_silver(spark, folder)).sales_by_country


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product name and category, highest revenue first (gold)."""
    return Gold.build(build_silver(spark, folder)).top_products


def client_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, spend and last purchase date per customer row (gold)."""
    return Gold.build(build_silver(spark, folder)).client_activity


# -- run metrics and the gate ------------------------------------------------


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three bronze tables, every row counted."""
    b = Bronze.read(spark, folder)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in (("customers", b.customers), ("products", b.products), ("sales", b.sales))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def summarise_run(
    by_country: DataFrame, ranking: DataFrame, batch_date: dt.date = DEFAULT_BATCH_DATE
) -> DataFrame:
    """One row: run date, country rows, total revenue (0 if none), product rows."""
    countries = by_country.agg(
        F.count(F.lit(1)).alias("countries_count"),
        F.coalesce(F.sum(F.col("total_sales").try_cast("decimal(38,2)")), F.lit(0))
        .cast("double")
        .alias("total_revenue"),
    )
    products = ranking.agg(F.count(F.lit(1)).alias("products_count"))
    summary = countries.crossJoin(products)
    return summary.select(
        F.lit(batch_date).cast("date").alias("batch_date"),
        "countries_count",
        "total_revenue",
        "products_count",
        F.concat(F.lit("$"), F.format_number("total_revenue", 2)).alias("revenue_text"),
    )


def run_summary(
    spark: SparkSession, folder: str, batch_date: dt.date = DEFAULT_BATCH_DATE
) -> DataFrame:
    """The run's date, country rows, total revenue and product rows."""
    g = Gold.build(build_silver(spark, folder))
    return summarise_run(g.sales_by_country, g.top_products, batch_date)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Every gate check's violations and whether it passed."""
    bronze = Bronze.read(spark, folder)
    return gate_report(bronze, Silver.build(bronze))


def gate_message(spark: SparkSession, folder: str) -> DataFrame:
    """The error a failed gate raises, or null, with the number of failed checks."""
    return quality.gate_message(quality_gate(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale rows whose customer is missing from the raw customers."""
    b = Bronze.read(spark, folder)
    return quality.orphan_sales(b.sales, b.customers)
