"""Tables of current records and of changes, kept up to date batch by batch.

Each job merges the batches that its stored table lacks into the buckets whose
ids they hold.  A table that is far behind takes all old batches in one merge,
and the last ``SINGLE_BATCHES`` one after the other, as they would arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import history
from shoplake.sources.keyed import BUCKET, KeyedTable
from shoplake.sources.tables import read_table
from shoplake.sources.warehouse import new_run_folder

SINGLE_BATCHES = 2


def merge_waiting(table: KeyedTable, raw: DataFrame, prepare: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame], dealt: bool = False) -> DataFrame:
    """Merge the records of every file that the table lacks, oldest batch first; return the table's rows.

    Files are told apart by batch date and path, so one that comes late for an
    old batch is merged too.  ``dealt`` works as in ``KeyedTable.merge``.
    """
    file = F.concat_ws("|", F.coalesce(F.col("batch_date").cast("string"), F.lit("")), F.coalesce("source_file", F.lit("")))
    waiting: dict[str, set[str]] = {}
    for (name,) in raw.select(file).distinct().collect():
        if name not in table.batches:
            waiting.setdefault(name.partition("|")[0], set()).add(name)
    days = sorted(waiting)
    alone = max(0, len(days) - SINGLE_BATCHES)
    for group in [days[:alone], *([day] for day in days[alone:])]:
        names = set().union(*(waiting[day] for day in group))
        if names:
            # One row for each landed file, never for a record.
            files = table.spark.createDataFrame([(n,) for n in names], "_file string")
            batch = raw.withColumn("_file", file).join(F.broadcast(files), "_file", "left_semi").drop("_file")
            table.merge(prepare(batch), combine, names, dealt)
    rows = table.read()
    return combine(prepare(raw.limit(0))) if rows is None else rows


def _current_records(spark: SparkSession, folder: str, root: str | None, entity: str, key: str, attrs: list[str]) -> DataFrame:
    root = root or new_run_folder(spark, f"current-{entity}")
    table = KeyedTable(spark, root, f"{entity}_versions", [key])
    rows = merge_waiting(
        table,
        read_table(spark, folder, f"bronze_{entity}"),
        lambda batch: history.record_versions(batch, key, attrs),
        lambda versions: history.merge_versions(versions, key, [*attrs, *(c for c in versions.columns if c == BUCKET)]),
        dealt=True,
    )
    return history.current_records(rows, key, attrs)


def customer_current_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per customer id: its newest raw record and its number of versions."""
    return _current_records(spark, folder, root, "customers", "customer_id", history.CUSTOMER_ATTRS).drop("copies")


def product_current_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per product id: its newest raw record and its number of versions."""
    return _current_records(spark, folder, root, "products", "product_id", ["name", "category", "price"]).drop("copies")


def sales_latest_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per sale id: the latest batch's record, its copies and versions."""
    return _current_records(spark, folder, root, "sales", "sale_id", history.SALE_ATTRS)


def customer_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validity intervals of each customer id's attributes over batch dates."""
    table = KeyedTable(spark, root or new_run_folder(spark, "customer-history"), "customer_days", ["customer_id"])
    rows = merge_waiting(table, read_table(spark, folder, "bronze_customers"), history.customer_days, history.merge_days)
    return history.customer_versions(rows)
