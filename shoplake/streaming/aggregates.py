"""Gold measures kept current while sales arrive.

The sales stream is joined to clean dimensions that are built once and held
fixed (stream-static joins).  Each aggregate is a streaming query with its
own checkpoint:

* revenue by country: a streaming sum, plus exact distinct sales and buyers
  from streaming de-duplication of (country, sale_id) and
  (country, customer_id) pairs; the pairs live in Spark's keyed state store,
  spread over tasks by key, and only the per-country counts are output;
* client activity: an update-mode aggregation that emits only the customers
  a micro-batch touched; they are merged into the activity table on read;
* daily units: a per-micro-batch watermark (the latest sale date of all
  earlier micro-batches minus seven days), late rows quarantined.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount
from shoplake.sources.schemas import BRONZE_SALES
from shoplake.sources.warehouse import path_exists

LATE_DAYS = 7


def sales_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Bronze sales read as a stream, oldest source files first."""
    return (
        spark.readStream.schema(BRONZE_SALES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def _enrich_stream(
    sales: DataFrame, customers_clean: DataFrame, products_clean: DataFrame
) -> DataFrame:
    """Streaming enriched rows: sale x clean customer row x clean product row."""
    products = products_clean.select("product_id", F.col("price").alias("_price"), "category")
    customers = customers_clean.select("customer_id", F.col("name").alias("customer_name"), "country")
    facts = sales.where(F.col("sale_id").isNotNull()).select(
        "sale_id", "sale_date", "customer_id", "product_id", "quantity", "batch_date"
    )
    return (
        facts.join(products, "product_id")
        .join(customers, "customer_id")
        .withColumn("amount_cents", amount(F.col("quantity"), F.col("_price")))
    )


def hold_fixed(dimension: DataFrame) -> DataFrame:
    """Materialise a dimension once (a reliable checkpoint in the session's
    checkpoint folder) so every micro-batch joins the same rows without
    recomputing them."""
    return dimension.checkpoint()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshot_writer(path: str):
    """foreachBatch sink that keeps each batch's complete result by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(last, "batch_id").drop("batch_id")


def streaming_sales_by_country(
    spark: SparkSession,
    source: str,
    customers_clean: DataFrame,
    products_clean: DataFrame,
    root: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Run the revenue-by-country stream until caught up; return the current table."""
    customers_clean, products_clean = hold_fixed(customers_clean), hold_fixed(products_clean)
    enriched = _enrich_stream(sales_stream(spark, source, files_per_trigger), customers_clean, products_clean)
    # The gold table re-joins clean customers: every enriched row counts once
    # per clean row of its customer id, grouped by that row's country.
    regrouped = enriched.select("sale_id", "customer_id", "amount_cents").join(
        customers_clean.select("customer_id", "country"), "customer_id"
    )
    revenue = regrouped.groupBy("country").agg(F.sum("amount_cents").alias("total_sales"))
    sales = (
        regrouped.select("country", "sale_id").dropDuplicates(["country", "sale_id"])
        .groupBy("country").agg(F.count(F.lit(1)).alias("number_of_sales"))
    )
    buyers = (
        regrouped.select("country", "customer_id").dropDuplicates(["country", "customer_id"])
        .groupBy("country").agg(F.count(F.lit(1)).alias("number_of_customers"))
    )
    parts = {"revenue": revenue, "sales": sales, "buyers": buyers}
    # The three measures are independent queries, each with its own
    # checkpoint; they run side by side.
    queries = [
        frame.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(f"{root}/sales_by_country/{name}"))
        .option("checkpointLocation", f"{root}/_checkpoints/sales_by_country_{name}")
        .trigger(availableNow=True)
        .start()
        for name, frame in parts.items()
    ]
    for query in queries:
        _run(query)
    base = f"{root}/sales_by_country"
    rev = _latest_snapshot(spark, f"{base}/revenue")
    cnt = _latest_snapshot(spark, f"{base}/sales")
    buy = _latest_snapshot(spark, f"{base}/buyers")
    joined = rev.join(cnt, rev["country"].eqNullSafe(cnt["country"])).join(
        buy, rev["country"].eqNullSafe(buy["country"])
    )
    return joined.select(
        rev["country"],
        rev["total_sales"].cast("double").alias("total_sales"),
        cnt["number_of_sales"].cast("long").alias("number_of_sales"),
        buy["number_of_customers"].cast("long").alias("number_of_customers"),
    )


def streaming_client_activity(
    spark: SparkSession,
    source: str,
    customers_clean: DataFrame,
    products_clean: DataFrame,
    root: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Run the client-activity stream until caught up; return the merged table.

    Update mode emits, per micro-batch, the new totals of the customer rows
    that batch touched; they are appended by batch id and the activity table
    is the latest version of each row.
    """
    customers_clean, products_clean = hold_fixed(customers_clean), hold_fixed(products_clean)
    enriched = _enrich_stream(sales_stream(spark, source, files_per_trigger), customers_clean, products_clean)
    paired = enriched.select("sale_id", "sale_date", "customer_id", "amount_cents").join(
        customers_clean.select("customer_id", "name", "country"), "customer_id"
    )
    activity = paired.groupBy("customer_id", "name", "country").agg(
        F.count("sale_id").alias("number_of_purchases"),
        F.sum("amount_cents").alias("total_spent"),
        F.max("sale_date").alias("last_purchase_date"),
    )
    path = f"{root}/client_activity/changes"
    query = (
        activity.writeStream.outputMode("update")
        .foreachBatch(_snapshot_writer(path))
        .option("checkpointLocation", f"{root}/_checkpoints/client_activity")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return current_client_activity(spark, root)


def current_client_activity(spark: SparkSession, root: str) -> DataFrame:
    """Merge-on-read: the newest change of each (customer_id, name, country)."""
    changes = spark.read.parquet(f"{root}/client_activity/changes")
    newest = changes.groupBy("customer_id", "name", "country").agg(
        F.max_by(F.struct("number_of_purchases", "total_spent", "last_purchase_date"), "batch_id").alias("_c")
    )
    return newest.select(
        "customer_id",
        "name",
        "country",
        F.col("_c.number_of_purchases").cast("long").alias("number_of_purchases"),
        F.col("_c.total_spent").cast("double").alias("total_spent"),
        F.col("_c.last_purchase_date").alias("last_purchase_date"),
    )


def streaming_daily_units(
    spark: SparkSession, source: str, root: str, files_per_trigger: int = 1, late_days: int = LATE_DAYS
) -> DataFrame:
    """Run the daily-units stream until caught up; return units and records per day.

    Each load (batch date) is one logical micro-batch, taken in arrival
    order and, within one Spark micro-batch, in date order.  Its watermark
    is the latest sale date of all loads before it minus ``late_days``.
    Rows with a null date or a date before the watermark go to
    ``<root>/daily_units/late/``; the rest are aggregated into per-batch
    partial sums.  The latest sale date of every micro-batch is kept in
    ``progress`` so the watermark survives restarts.  Several loads can share
    one Spark micro-batch without changing the result.
    """
    base = f"{root}/daily_units"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        before = None
        if path_exists(spark, f"{base}/progress"):
            earlier = spark.read.parquet(f"{base}/progress").where(F.col("batch_id") < batch_id)
            before = earlier.agg(F.max("latest_date")).first()[0]
        loads = rows.groupBy("batch_date").agg(F.max("sale_date").alias("_latest"))
        previous = F.max("_latest").over(
            Window.orderBy(F.col("batch_date").asc_nulls_first()).rowsBetween(
                Window.unboundedPreceding, -1
            )
        )
        carried = F.lit(before).cast("date")
        seen = F.greatest(previous, carried) if before is not None else previous
        marks = loads.select(
            "batch_date", F.date_sub(seen, late_days).alias("_watermark")
        )
        marked = rows.join(F.broadcast(marks), rows["batch_date"].eqNullSafe(marks["batch_date"])).drop(
            marks["batch_date"]
        )
        late = F.col("sale_date").isNull() | F.coalesce(
            F.col("sale_date") < F.col("_watermark"), F.lit(False)
        )
        marked = marked.withColumn("_late", late)
        marked.where("_late").drop("_late", "_watermark").write.mode("overwrite").parquet(
            f"{base}/late/batch_id={batch_id}"
        )
        marked.where(~F.col("_late")).groupBy("sale_date").agg(
            F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("records")
        ).write.mode("overwrite").parquet(f"{base}/partials/batch_id={batch_id}")
        rows.agg(F.max("sale_date").alias("latest_date")).write.mode("overwrite").parquet(
            f"{base}/progress/batch_id={batch_id}"
        )
        rows.unpersist()

    query = (
        sales_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/daily_units")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return current_daily_units(spark, root)


def current_daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and records per sale date from the stream's partial sums."""
    partials = spark.read.parquet(f"{root}/daily_units/partials")
    return partials.groupBy("sale_date").agg(
        F.sum("units").cast("long").alias("units"), F.sum("records").cast("long").alias("records")
    )


def late_daily_unit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the daily-units stream dropped as late or undated."""
    return spark.read.parquet(f"{root}/daily_units/late").drop("batch_id")
