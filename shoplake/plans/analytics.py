"""Analytic, history and model jobs over the tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import analytics, history, identity, modeling, recommend
from shoplake.operators.joins import size_in_memory
from shoplake.operators.silver import clean_customers
from shoplake.plans.layers import Silver
from shoplake.sources.tables import Bronze

AS_OF = dt.date(2025, 12, 31)
CUTOFF = dt.date(2025, 11, 28)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return Silver.build(Bronze.read(spark, folder)).enriched


def enrich_sales_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale once, with the customer attributes and the price valid on its date."""
    b = Bronze.read(spark, folder)
    return history.enrich_sales_point_in_time(b.sales, b.customers, b.products, size_in_memory(b.customers), size_in_memory(b.products))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a product id's batch price, with old and new price."""
    return history.price_change_history(Bronze.read(spark, folder).products)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per (country, category), per country and in total."""
    return analytics.revenue_rollup(_enriched(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category with one column per month of 2025."""
    return analytics.monthly_category_revenue(_enriched(spark, folder))


def rolling_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing seven-day revenue per country."""
    return analytics.rolling_revenue_by_country(_enriched(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1-5."""
    return analytics.customer_rfm_scores(_enriched(spark, folder), as_of)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month buying again k months later."""
    return analytics.monthly_cohort_retention(_enriched(spark, folder))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase days per customer and the gaps between them."""
    return analytics.purchase_gaps(_enriched(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets (customer and day) holding each pair of product names."""
    return analytics.product_pair_counts(_enriched(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str, min_baskets: int = 20) -> DataFrame:
    """Sets of one to three product names found together in enough baskets."""
    return analytics.frequent_product_sets(_enriched(spark, folder), min_baskets)


def approx_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct buyers and exact revenue per country."""
    s = Silver.build(Bronze.read(spark, folder))
    return analytics.approx_buyers_by_country(
        s.enriched, s.customers, customers_bytes=s.customers_bytes
    )


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts per category."""
    return analytics.order_value_quantiles(_enriched(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped by shared valid e-mail addresses, chains included."""
    return identity.identity_clusters(Silver.build(Bronze.read(spark, folder)).customers)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural k-means segments of buying customers."""
    return modeling.customer_segments(_enriched(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category forecast for each of the seven days after the newest batch."""
    bronze = Bronze.read(spark, folder)
    newest = bronze.sales.agg(F.max("batch_date")).first()[0] or AS_OF
    return modeling.category_demand_forecast(Silver.build(bronze).enriched, newest)


def sale_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each enriched line is for its customer and product."""
    s = Silver.build(Bronze.read(spark, folder)).public()
    return modeling.sale_anomaly_scores(
        s.enriched, customers_bytes=s.customers_bytes, products_bytes=s.products_bytes, raw_sales=s.raw_sales
    )


def repurchase_predictions(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Who is likely to buy again within 30 days after the cutoff, and who did."""
    return modeling.repurchase_predictions(_enriched(spark, folder), cutoff)


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Products that each buying customer hasn't bought but may like, best first.

    How much customers' tastes differ is learned from the last month's purchases.
    """
    lines = _enriched(spark, folder).select("customer_id", "product_id", "quantity", "sale_date").checkpoint()
    return recommend.recommend_products(lines, k, recommend.best_tastes(lines, k=k))


def mistyped_email_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Customers registered twice because their e-mail address was mistyped."""
    return identity.mistyped_email_matches(clean_customers(Bronze.read(spark, folder).customers))
