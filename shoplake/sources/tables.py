"""Reading the input tables of a folder.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads always go through an explicit schema so a changed file cannot silently
change column types, and Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources import schemas

_SCHEMAS = {
    "bronze_customers": schemas.BRONZE_CUSTOMERS,
    "bronze_products": schemas.BRONZE_PRODUCTS,
    "bronze_sales": schemas.BRONZE_SALES,
    "landed_files": schemas.LANDED_FILES,
    "rule_suites": schemas.RULE_SUITES,
}


def table_path(folder: str, name: str) -> str:
    """Location of a table's Parquet dataset inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``, cast to its fixed schema when it has one."""
    df = spark.read.parquet(table_path(folder, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Bronze:
    """The three raw tables as loaded so far."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Bronze":
        return cls(
            customers=read_table(spark, folder, "bronze_customers"),
            products=read_table(spark, folder, "bronze_products"),
            sales=read_table(spark, folder, "bronze_sales"),
        )

    def union(self, other: "Bronze") -> "Bronze":
        return Bronze(
            customers=self.customers.unionByName(other.customers),
            products=self.products.unionByName(other.products),
            sales=self.sales.unionByName(other.sales),
        )
