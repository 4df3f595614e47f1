"""Writing tables out in the landing-zone layout.

``raw/<entity>/batch_date=YYYY-MM-DD/part-*.csv|json`` below an output root,
written by the executors with Spark's partitioned file writers; one folder
per batch date.  Dates that already have a folder are skipped, so running a
writer again writes nothing new.  Files written here read back through the
landing parsers to exactly the rows they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_to_epoch_millis
from shoplake.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from shoplake.sources.warehouse import list_children

_DATE_FOLDER = "batch_date="
# About how many records of a batch date one task writes.
RECORDS_PER_FILE = 1_000_000


def landed_dates(df: DataFrame, folder: str) -> list[str]:
    """Batch dates that already have a folder below ``folder``."""
    names = list_children(df.sparkSession, folder)
    return [n[len(_DATE_FOLDER):] for n in names if n.startswith(_DATE_FOLDER)]


def _new_batches(df: DataFrame, folder: str) -> DataFrame:
    done = landed_dates(df, folder)
    rows = df.where(F.col("batch_date").isNotNull())
    if done:
        rows = rows.where(~F.date_format("batch_date", "yyyy-MM-dd").isin(done))
    return rows


def _spread(rows: DataFrame, counts: list) -> DataFrame:
    """``rows`` with every batch date dealt over as many tasks as its records need."""
    files = 1 + max(r["records"] for r in counts) // RECORDS_PER_FILE
    return rows.repartition("batch_date", F.pmod(F.xxhash64(*rows.columns), F.lit(files)))


def _written(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("records"))


def write_csv_batches(df: DataFrame, root: str, entity: str) -> DataFrame:
    """Write each new batch date of a customer or product table as CSV files.

    A header names the four data columns; a null is an unquoted empty field,
    an empty string is written as ``""``; a field with a comma, quote or line
    break is quoted with ``""`` for a quote; spaces are kept.  Returns
    (batch_date, records) per batch written.
    """
    columns = CUSTOMER_COLUMNS if entity == "customers" else PRODUCT_COLUMNS
    folder = f"{root.rstrip('/')}/raw/{entity}"
    rows = _new_batches(df, folder).select(*columns, "batch_date")
    counts = _written(rows).collect()
    if counts:
        (
            _spread(rows, counts)
            .write.mode("append")
            .partitionBy("batch_date")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n")
            .csv(folder)
        )
    spark = df.sparkSession
    return spark.createDataFrame(
        [(entity, r["batch_date"], r["records"]) for r in counts],
        "entity string, batch_date date, records bigint",
    )


def write_sales_batches(df: DataFrame, root: str) -> DataFrame:
    """Write each new batch date of a sales table as JSON lines.

    One object per row with sale_id, customer_id, product_id, quantity and
    sale_date as epoch milliseconds at UTC midnight; null fields are left
    out.  Rows without a batch date are not written.
    """
    folder = f"{root.rstrip('/')}/raw/sales"
    rows = _new_batches(df, folder).select(
        "sale_id",
        "customer_id",
        "product_id",
        "quantity",
        date_to_epoch_millis(F.col("sale_date")).alias("sale_date"),
        "batch_date",
    )
    counts = _written(rows).collect()
    if counts:
        _spread(rows, counts).write.mode("append").partitionBy("batch_date").json(folder)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(r["batch_date"], r["records"]) for r in counts], "batch_date date, records bigint"
    )


def read_landing_folder(spark, root: str) -> DataFrame:
    """A landing folder as landed-file rows: path relative to ``root``,
    modification time as arrival, and the whole file as text."""
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base)
    )
    relative = F.regexp_replace(F.col("path"), r"^.*?/raw/", "raw/")
    return files.select(
        relative.alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )
