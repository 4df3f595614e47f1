"""The quality gate run between silver and gold.

Three checks, each a one-row count of violating rows.  All of them are
always computed (they are unioned into one small report, so there is no
early stop), and only the three report rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import join_dimension, size_in_memory

CHECK_ORDER = ("customers_null_check", "products_price_check", "sales_orphan_check")
MESSAGE_PREFIX = "Data quality checks failed: "


class QualityGateError(ValueError):
    """Raised when at least one gate check finds violations."""


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(name).alias("check_name"),
        F.col("violations").cast("long").alias("violations"),
    )


def customers_null_check(customers_clean: DataFrame) -> DataFrame:
    """Clean customer rows with a null id or e-mail (one-row count)."""
    bad = F.col("customer_id").isNull() | F.col("email").isNull()
    return _check("customers_null_check", customers_clean.agg(F.count_if(bad).alias("violations")))


def products_price_check(products_clean: DataFrame) -> DataFrame:
    """Clean product rows whose rounded price is at most 0 (one-row count)."""
    bad = F.col("price") <= 0
    return _check("products_price_check", products_clean.agg(F.count_if(bad).alias("violations")))


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw sale rows whose customer_id is null or absent from the raw customers.

    ``left_anti`` keeps null keys (they match nothing), exactly the rows an
    outer join with an ``IS NULL`` test would keep.  The customer side is
    reduced to its distinct ids first; the raw ids bound its size, and
    beyond the broadcast limit the hot customer ids of the sales are salted.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    bound = size_in_memory(customers.select("customer_id"))
    return join_dimension(sales, ids, "customer_id", "left_anti", dim_bytes=bound).select(
        *sales.columns
    )


def sales_orphan_check(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw sale rows with no raw customer, null ids included (one-row count)."""
    return _check(
        "sales_orphan_check",
        orphan_sales(sales, customers).agg(F.count(F.lit(1)).alias("violations")),
    )


def quality_report(
    customers_clean: DataFrame,
    products_clean: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """(check_name, violations, passed), one row per check, all computed."""
    report = (
        customers_null_check(customers_clean)
        .unionByName(products_price_check(products_clean))
        .unionByName(sales_orphan_check(sales, customers))
    )
    return report.withColumn("passed", F.col("violations") == 0)


def gate_message(report: DataFrame) -> DataFrame:
    """One row: the error text of a failed gate (null when it passed) and the count."""
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check_name"))
    items = F.filter(
        F.array_sort(
            F.collect_list(
                F.struct(
                    order.alias("pos"),
                    F.concat(
                        F.col("check_name"),
                        F.lit(": "),
                        F.col("violations").cast("string"),
                        F.lit(" issues found"),
                    ).alias("text"),
                    F.col("passed"),
                )
            )
        ),
        lambda s: ~s["passed"],
    )
    failed = F.size(items)
    return report.agg(
        F.when(failed > 0, F.concat(F.lit(MESSAGE_PREFIX), F.array_join(items["text"], ", ")))
        .alias("message"),
        failed.cast("int").alias("failed_checks"),
    )


def enforce(report_rows: list) -> None:
    """Raise one error naming every failed check; do nothing when all passed."""
    by_name = {r["check_name"]: r for r in report_rows}
    failed = [
        f"{name}: {by_name[name]['violations']} issues found"
        for name in CHECK_ORDER
        if name in by_name and not by_name[name]["passed"]
    ]
    if failed:
        raise QualityGateError(MESSAGE_PREFIX + ", ".join(failed))
