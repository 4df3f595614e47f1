"""Reports that explain the raw data and where rows go between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import rounded_price
from shoplake.functions.text import EMAIL_PATTERN, fully_matches, upper_trimmed
from shoplake.operators.expectations import KNOWN_CATEGORIES
from shoplake.operators.joins import VALUE_BYTES, join_dimension
from shoplake.sources.schemas import LINEAGE_COLUMNS


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count, null_fraction) for every column.

    One aggregate per table; NaN and the empty string are values, not nulls.
    """
    parts = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        entries = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.col(f"_n{i}").alias("null_count"),
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(F.col(f"_n{i}") / F.col("_rows"))
                .alias("null_fraction"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Id values on two or more rows, with their rows, versions and batches.

    A version is a distinct combination of the non-lineage columns other
    than the key; grouping a struct treats nulls as equal.  Repeated keys
    are found first with a light count per key (partially aggregated before
    the shuffle); only their rows go through the distinct counts, so the
    bulk of single-row keys is never expanded.
    """
    others = [c for c in df.columns if c != key and c not in LINEAGE_COLUMNS]
    keyed = df.where(F.col(key).isNotNull())
    repeated = (
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(key)
    )
    rows_of_repeated = join_dimension(keyed, repeated, key, "left_semi", dim_bytes=VALUE_BYTES * df.count())
    counted = rows_of_repeated.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.count_distinct("batch_date").alias("batches"),
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("long").alias("key_value"),
        F.col("rows").cast("long"),
        F.col("versions").cast("long"),
        F.col("batches").cast("long"),
    )


def invalid_email_rows(customers: DataFrame) -> DataFrame:
    """Raw customer rows with a missing or malformed e-mail, and why."""
    valid = fully_matches(F.col("email"), EMAIL_PATTERN)
    reason = (
        F.when(F.col("email").isNull(), F.lit("missing"))
        .when(fully_matches(F.trim(F.col("email"), F.lit(" ")), EMAIL_PATTERN), F.lit("padded"))
        .otherwise(F.lit("malformed"))
    )
    return customers.where(F.col("email").isNull() | ~valid).select(
        *customers.columns, reason.alias("reason")
    )


def product_rule_violations(products: DataFrame) -> DataFrame:
    """Raw product rows breaking the price range or the known categories."""
    price = F.col("price")
    price_bad = price.isNotNull() & ~F.isnan(price) & ((price < 0) | (price > 10000))
    category_bad = F.col("category").isNotNull() & ~F.col("category").isin(list(KNOWN_CATEGORIES))
    failed = F.filter(
        F.array(
            F.when(price_bad, F.lit("price_between")),
            F.when(category_bad, F.lit("category_in_set")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        products.withColumn("failed_rules", failed)
        .where(F.size("failed_rules") > 0)
        .select(*products.columns, "failed_rules")
    )


def email_domain_counts(customers_clean: DataFrame) -> DataFrame:
    """Distinct customers and clean rows per e-mail domain (text after the last '@')."""
    after = F.substring_index(F.col("email"), "@", -1)
    domain = F.when(F.col("email").contains("@") & (F.length(after) > 0), after)
    return (
        customers_clean.withColumn("domain", domain)
        .groupBy("domain")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def country_spelling_variants(customers: DataFrame) -> DataFrame:
    """Raw spellings per normalised country, sorted by binary order.

    Spellings are counted first, so each normalised group only gathers its
    distinct spellings, never its rows.
    """
    spellings = (
        customers.where(F.col("country").isNotNull())
        .groupBy(upper_trimmed("country").alias("normalised"), F.col("country").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return spellings.groupBy("normalised").agg(
        F.array_sort(F.collect_list("raw")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("n").alias("rows"),
    ).select(F.col("normalised").alias("country"), "variants", "variant_count", "rows")


def merged_product_names(products_clean: DataFrame) -> DataFrame:
    """(name, category) pairs held by two or more product ids."""
    return (
        products_clean.groupBy("name", "category")
        .agg(
            F.count_distinct("product_id").alias("product_ids"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("product_ids") >= 2)
    )


def zero_price_products(products_clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean rows whose rounded price is not positive, with the raw price behind them."""
    bad = products_clean.where(F.col("price") <= 0).select("product_id", "name", "category", "price")
    raw = products.where(
        F.col("product_id").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")
    ).select(
        "product_id",
        F.col("price").alias("raw"),
        rounded_price(F.col("price")).alias("rounded"),
    )
    joined = bad.join(raw, (bad["product_id"] == raw["product_id"]) & (bad["price"] == raw["rounded"]))
    return joined.groupBy(bad["product_id"], "name", "category", "price").agg(
        F.min("raw").alias("raw_price")
    )


def trace_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customers_clean: DataFrame,
    products_clean: DataFrame,
    customers_bytes: int | None = None,
    products_bytes: int | None = None,
) -> DataFrame:
    """Every raw sale with how many clean customer and product rows it meets.

    Adds ``customer_known`` / ``product_known`` (the id is in the raw table)
    and ``customer_versions`` / ``product_versions`` (clean rows of the id,
    0 when none).  The enriched rows a sale yields are the product of the two
    version counts, so no fan-out is materialised.
    """

    def id_stats(raw: DataFrame, clean: DataFrame, key: str, prefix: str) -> DataFrame:
        known = raw.select(key).where(F.col(key).isNotNull()).distinct()
        versions = clean.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_versions"))
        return known.join(versions, key, "left").select(
            key,
            F.lit(True).alias(f"{prefix}_known"),
            F.coalesce(F.col(f"{prefix}_versions"), F.lit(0)).alias(f"{prefix}_versions"),
        )

    traced = join_dimension(
        sales,
        id_stats(customers, customers_clean, "customer_id", "customer"),
        "customer_id",
        "left",
        dim_bytes=customers_bytes,
    )
    traced = join_dimension(
        traced,
        id_stats(products, products_clean, "product_id", "product"),
        "product_id",
        "left",
        dim_bytes=products_bytes,
        hot_in=sales,
    )
    return traced.select(
        *sales.columns,
        F.coalesce(F.col("customer_known"), F.lit(False)).alias("customer_known"),
        F.coalesce(F.col("customer_versions"), F.lit(0)).cast("long").alias("customer_versions"),
        F.coalesce(F.col("product_known"), F.lit(False)).alias("product_known"),
        F.coalesce(F.col("product_versions"), F.lit(0)).cast("long").alias("product_versions"),
    )


def _yield(traced: DataFrame) -> DataFrame:
    reaches = (
        F.col("sale_id").isNotNull() & (F.col("customer_versions") > 0) & (F.col("product_versions") > 0)
    )
    enriched = F.when(reaches, F.col("customer_versions") * F.col("product_versions")).otherwise(0)
    return traced.withColumn("reaches", reaches).withColumn("enriched_rows", enriched)


def vanished_sales(traced: DataFrame) -> DataFrame:
    """Raw sales that yield no enriched row, with the first reason they drop out."""
    reason = (
        F.when(F.col("sale_id").isNull(), F.lit("no_sale_id"))
        .when(F.col("customer_id").isNull() | ~F.col("customer_known"), F.lit("customer_unknown"))
        .when(F.col("customer_versions") == 0, F.lit("customer_cleaned"))
        .when(F.col("product_id").isNull() | ~F.col("product_known"), F.lit("product_unknown"))
        .when(F.col("product_versions") == 0, F.lit("product_cleaned"))
    )
    return (
        _yield(traced)
        .where(~F.col("reaches"))
        .select(
            "sale_id", "customer_id", "product_id", "batch_date", "source_file", reason.alias("reason")
        )
    )


def batch_reconciliation(traced: DataFrame) -> DataFrame:
    """Per batch: raw rows, rows reaching the fact, rows vanishing, enriched rows."""
    return (
        _yield(traced)
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if("reaches").cast("long").alias("reached_rows"),
            F.count_if(~F.col("reaches")).cast("long").alias("vanished_rows"),
            F.sum("enriched_rows").cast("long").alias("enriched_rows"),
        )
    )


def sale_fanout_audit(traced: DataFrame) -> DataFrame:
    """Sale ids whose enriched rows outnumber the raw rows that produced them."""
    return (
        _yield(traced)
        .where(F.col("reaches"))
        .groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum("enriched_rows").cast("long").alias("enriched_rows"),
            F.max("customer_versions").alias("customer_versions"),
            F.max("product_versions").alias("product_versions"),
        )
        .where(F.col("enriched_rows") > F.col("raw_rows"))
    )


def late_sales_report(sales: DataFrame) -> DataFrame:
    """Per batch: rows, undated, late (> 1 day before the batch), future, worst delay."""
    delay = F.datediff(F.col("batch_date"), F.col("sale_date"))
    return sales.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sale_date").isNull()).cast("long").alias("undated_rows"),
        F.count_if(delay > 1).cast("long").alias("late_rows"),
        F.count_if(delay < 0).cast("long").alias("future_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
