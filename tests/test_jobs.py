"""Writers, the landing-zone load, the daily job and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplake.plans import  layers
from shoplake.sources import landing


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _write_bronze_folder(spark, b, folder, landed_rows):
    b.customers.write.parquet(f"{folder}/bronze_customers.parquet")
    b.products.write.parquet(f"{folder}/bronze_products.parquet")
    b.sales.write.parquet(f"{folder}/bronze_sales.parquet")
    spark.createDataFrame(landed_rows, "file_path string, arrived_at timestamp, body string").write.parquet(
        f"{folder}/landed_files.parquet"
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark, sf001):
    plan = _plan(layers.sales_by_country(spark, sf001))
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]
