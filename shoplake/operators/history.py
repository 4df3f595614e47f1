"""Current state and change history of ids sent again with new attributes.

Every function here is a grouped aggregation or a window over one id's
batches, so an id's work is bounded by the number of batches it appears in.
What the ``merge_*`` functions return can be stored and merged again with a new
batch, which gives the same as merging all of bronze at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import line_total
from shoplake.operators.joins import join_dimension
from shoplake.operators.silver import ENRICHED_COLUMNS, customer_records, product_records

CUSTOMER_ATTRS = ["name", "country", "email"]
SALE_ATTRS = ["customer_id", "product_id", "quantity", "sale_date"]


def record_versions(records: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """(key, attrs, newest, copies): each distinct version of an id, when and where it came last, and how often.

    Rows without an id are left out.  Nulls equal each other.
    """
    newest = F.struct("batch_date", "source_file")
    return records.where(F.col(key).isNotNull()).select(key, *attrs, newest.alias("newest"), F.lit(1).cast("long").alias("copies"))


def merge_versions(versions: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Several lists of ``record_versions`` as one."""
    return versions.groupBy(key, *attrs).agg(F.max("newest").alias("newest"), F.sum("copies").alias("copies"))


def current_records(versions: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per id: the attributes and batch of its newest record, the number of copies and of versions.

    Of one batch, the record with the greatest (source_file, attributes) counts.
    """
    found = versions.groupBy(key).agg(
        F.max(F.struct("newest", *attrs)).alias("_current"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return found.select(key, *[F.col(f"_current.{a}") for a in attrs], F.col("_current.newest.batch_date"), "copies", "versions")


def customer_days(customers: DataFrame) -> DataFrame:
    """(customer_id, valid_from, valid_to, starts, record): raw records before ``merge_days`` places them in time."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("batch_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("starts"),
        F.struct("source_file", *CUSTOMER_ATTRS).alias("record"),
    )


def merge_days(days: DataFrame) -> DataFrame:
    """Several lists of ``customer_days`` as one, with the version that each starts, if any, and its end.

    Of one id and batch, the greatest record counts.  A version starts where the
    attributes differ from the batch before, and ends the version before it.
    Batches may come in any order.
    """
    one = days.groupBy("customer_id", "valid_from").agg(F.max("record").alias("record"))
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    attrs = F.struct(*[F.col(f"record.{a}") for a in CUSTOMER_ATTRS])
    before = F.lag(attrs).over(by_date)
    starting = one.withColumn("starts", before.isNull() | ~before.eqNullSafe(attrs))
    later = F.min(F.when(F.col("starts"), F.col("valid_from"))).over(by_date.rowsBetween(1, Window.unboundedFollowing))
    return starting.select("customer_id", "valid_from", F.when(F.col("starts"), later).alias("valid_to"), "starts", "record")


def customer_versions(days: DataFrame) -> DataFrame:
    """The validity intervals in a list of ``merge_days``."""
    attrs = [F.col(f"record.{a}") for a in CUSTOMER_ATTRS]
    return days.where("starts").select("customer_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def sales_latest_version(sales: DataFrame) -> DataFrame:
    """One row per sale id: the latest batch's record, copies and versions."""
    versions = merge_versions(record_versions(sales, "sale_id", SALE_ATTRS), "sale_id", SALE_ATTRS)
    return current_records(versions, "sale_id", SALE_ATTRS)


def price_change_history(products: DataFrame) -> DataFrame:
    """Every change of an id's batch price (the smallest valid price of the batch)."""
    batch_price = (
        products.where(
            F.col("product_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
        )
        .groupBy("product_id", "batch_date")
        .agg(F.min("price").alias("new_price"))
    )
    by_date = Window.partitionBy("product_id").orderBy("batch_date")
    with_old = batch_price.withColumn("old_price", F.lag("new_price").over(by_date))
    changes = with_old.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.when(
        F.col("old_price") != 0,
        F.lit(100.0) * (F.col("new_price") - F.col("old_price")) / F.col("old_price"),
    )
    return changes.select("product_id", "batch_date", "old_price", "new_price", pct.alias("change_pct"))


def valid_periods(records: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """(key, attrs, valid_from, valid_to): which record of an id counts on which day.

    ``records`` have ``batch_date`` and ``source_file``.  Of one id and batch,
    the greatest record by (source_file, attrs) counts, until the id's next
    batch.  An id's first record has no ``valid_from``: it counts for all
    earlier days too.
    """
    per_batch = records.groupBy(key, "batch_date").agg(F.max(F.struct("source_file", *attrs)).alias("_r"))
    by_date = Window.partitionBy(key).orderBy("batch_date")
    return per_batch.select(
        key,
        *[F.col(f"_r.{a}").alias(a) for a in attrs],
        F.when(F.row_number().over(by_date) > 1, F.col("batch_date")).alias("valid_from"),
        F.lead("batch_date").over(by_date).alias("valid_to"),
    )


def enrich_sales_point_in_time(
    sales: DataFrame, customers: DataFrame, products: DataFrame, customers_bytes: int | None = None, products_bytes: int | None = None
) -> DataFrame:
    """Each sale once, with the customer's attributes and the price of its day.

    All three tables are raw.  A sale without a date counts on its batch date;
    sales whose customer or product has no clean record are left out.  The
    ``*_bytes`` bounds are the sizes of the raw dimensions.
    """
    buyers = valid_periods(customer_records(customers, "batch_date", "source_file"), "customer_id", ["name", "country", "email"])
    items = valid_periods(product_records(products, "batch_date", "source_file"), "product_id", ["name", "category", "price", "price_cents"])
    on_day = F.coalesce(F.col("_day") >= F.col("valid_from"), F.lit(True)) & F.coalesce(F.col("_day") < F.col("valid_to"), F.lit(True))
    rows = sales_latest_version(sales).withColumn("_day", F.coalesce("sale_date", "batch_date"))
    rows = join_dimension(rows, items.withColumnRenamed("name", "product_name"), "product_id", dim_bytes=products_bytes, hot_in=sales)
    rows = rows.where(on_day).drop("valid_from", "valid_to")
    rows = join_dimension(rows, buyers.withColumnRenamed("name", "customer_name"), "customer_id", dim_bytes=customers_bytes, hot_in=sales)
    total = line_total(F.col("quantity"), F.col("price_cents"), F.col("price"))
    return rows.where(on_day).select(*ENRICHED_COLUMNS[:-1], total.alias("total_amount"))
