"""Jobs that look after stored tables: versions kept for rollback, and personal data removed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import backfill, silver
from shoplake.operators.joins import size_in_memory
from shoplake.plans.layers import Gold, Silver
from shoplake.sources.tables import Bronze
from shoplake.sources.warehouse import StoredVersions, current_version, new_run_folder, replace_table


def retire_table_versions(spark: SparkSession, folder: str, keep: int = 3, root: str | None = None) -> DataFrame:
    """Store a month-end version of both clean dimensions for each month with a batch; keep the newest ``keep``.

    Each version adds the month's records to the version before.  A version is
    removed only after a newer one is complete.  Returns a row for every
    version stored, with its rows and whether it remains.
    """
    bronze, root = Bronze.read(spark, folder), root or new_run_folder(spark, "versions")
    rows = []
    for name, raw, clean in (
        ("customers_clean", bronze.customers, silver.clean_customers),
        ("products_clean", bronze.products, silver.clean_products),
    ):
        month_end = F.last_day("batch_date")
        months = sorted(r[0] for r in raw.where("batch_date is not null").select(month_end).distinct().collect())
        versions, newest, stored = StoredVersions(spark, root, "silver", name), None, []
        for month in months:
            added = clean(raw.where(month_end == F.lit(month)))
            newest = versions.store(added if newest is None else newest.union(added).distinct())
            stored.append((month, newest.count()))
            versions.keep_newest(keep)
        left = len(stored) - len(versions.paths)
        rows += [(name, month, count, at >= left) for at, (month, count) in enumerate(stored)]
    return spark.createDataFrame(rows, "table_name string, version_date date, row_count bigint, retained boolean")


def without_inactive_names(customers: DataFrame, sales: DataFrame, as_of: dt.date, inactive_days: int = 180) -> DataFrame:
    """Raw customers with ``anonymised``: whether name and e-mail went because the customer was inactive.

    A customer's last activity is the latest batch date or sale date; a row
    without an id has only its own batch date.  E-mails become empty, not
    null, so that the customer's sales still find the row.
    """
    seen = customers.select("customer_id", F.col("batch_date").alias("day")).union(sales.select("customer_id", "sale_date"))
    last = seen.where("customer_id is not null").groupBy("customer_id").agg(F.max("day").alias("_last"))
    # Rows without an id match nothing and would all meet in one task, so they stay out of the join.
    joined = customers.where("customer_id is not null").join(last, "customer_id")
    joined = joined.unionByName(customers.where("customer_id is null").withColumn("_last", F.col("batch_date")))
    inactive = F.coalesce(F.datediff(F.lit(as_of), "_last") > inactive_days, F.lit(False))
    return joined.withColumn("anonymised", inactive).select(
        "customer_id",
        F.when(~F.col("anonymised"), F.col("name")).alias("name"),
        "country",
        F.when(F.col("anonymised") & F.col("email").isNotNull(), F.lit("")).otherwise(F.col("email")).alias("email"),
        "batch_date",
        "source_file",
        "anonymised",
    )


def anonymise_inactive_customers(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 12, 28), inactive_days: int = 180, root: str | None = None
) -> DataFrame:
    """Store the customers without the personal data of inactive ones, and rebuild what holds names from them.

    The result goes to a lakehouse that has no customer tables yet, so no
    earlier version there can hold removed values; the old lakehouse is then
    its owner's to delete.
    """
    root = root or new_run_folder(spark, "anonymised")
    tables = (("bronze", "customers"), ("silver", "customers_clean"), ("silver", "sales_enriched"), ("gold", "client_activity"))
    held = [f"{layer}/{name}" for layer, name in tables if current_version(spark, root, layer, name)]
    if held:
        raise ValueError(f"{root} already holds {', '.join(held)}, whose versions may hold personal data")
    bronze = Bronze.read(spark, folder)
    customers = replace_table(without_inactive_names(bronze.customers, bronze.sales, as_of, inactive_days), root, "bronze", "customers")
    built = Silver.build(Bronze(customers.drop("anonymised"), bronze.products, bronze.sales))
    replace_table(built.customers, root, "silver", "customers_clean")
    replace_table(built.public().enriched, root, "silver", "sales_enriched")
    replace_table(Gold.build(built).client_activity, root, "gold", "client_activity")
    return customers


def backfill_run_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the report of every past daily run as it stood on its day, and return them all."""
    b = Bronze.read(spark, folder)
    history = backfill.run_history(b, size_in_memory(b.customers), size_in_memory(b.products))
    return replace_table(history, root or new_run_folder(spark, "history"), "metrics", "run_history")
