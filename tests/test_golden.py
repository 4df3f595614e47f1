"""Golden results on small dirty tables: normalising, nulls, duplicates and fan-out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shoplake.functions.text import EMAIL_PATTERN, fully_matches, title_case, trim_spaces
from shoplake.operators import gold, quality, silver
from shoplake.plans.layers import Gold, Silver, summarise_run
from tests.builders import DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_SALES, bronze

D = dt.date


def test_title_case_and_trim(spark):
    values = ["mary-jane o'neil", "ANN LEE DDS", "j.r. smith", "", None, "\tzoë  lewis", "ßtraße", "a/b(c)d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_case(trim_spaces("v"))).collect()]
    assert got == ["Mary-Jane O'neil", "Ann Lee Dds", "J.R. Smith", "", None, "\tZoë  Lewis", "SStraße", "A/B(C)D"]


def test_email_pattern_is_whole_value(spark):
    df = spark.createDataFrame([("a@b.co",), ("a@b.co\n",), (" a@b.co",), ("a@b",), ("@@",)], "e string")
    got = [r[0] for r in df.select(fully_matches(F.col("e"), EMAIL_PATTERN)).collect()]
    assert got == [True, False, False, False, False]


def test_price_rounding_on_shortest_text(spark):
    products = [(i, "x", "y", p) for i, p in enumerate([1.005, 0.004, 2.675, 240.92499999999998, float("nan"), -1.0])]
    b = bronze(spark, [], products, [])
    got = sorted((r[0], r[1]) for r in silver.clean_products(b.products).select("product_id", "price").collect())
    assert got == [(0, 1.01), (1, 0.0), (2, 2.68), (3, 240.92)]


def test_clean_dimensions(spark):
    b = bronze(spark, DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_SALES)
    customers = silver.clean_customers(b.customers)
    assert sorted(map(tuple, customers.collect()), key=str) == sorted(
        [
            (1, "Ann Lee", "FRANCE", "ann@example.com"),
            (2, "Mary-Jane Fox", "PERU", "mj@example.org"),
            (3, None, None, "bad-email"),
            (5, "Idle User", "CHAD", "idle@example.net"),
        ],
        key=str,
    )
    products = silver.clean_products(b.products)
    assert sorted(tuple(r) for r in products.collect()) == [
        (10, "Lamp", "Home", 10.0),
        (11, "Lamp", "Home", 20.0),
        (12, "Ball", "Sports", 5.5),
        (14, "Gadget", "Toys", 20000.0),
    ]
    again = silver.clean_customers(customers.withColumn("batch_date", F.lit(None)))
    assert sorted(map(str, again.collect())) == sorted(map(str, customers.collect()))


def test_enriched_and_gold(spark):
    b = bronze(spark, DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_SALES)
    s = Silver.build(b)
    amounts = sorted((r[0], r[1]) for r in s.public().enriched.select("sale_id", "total_amount").collect())
    assert amounts == [(100, 20.0), (101, 20.0), (102, 22.0), (102, 22.0), (103, None)]
    g = Gold.build(s)
    assert sorted(map(tuple, g.sales_by_country.collect()), key=str) == sorted(
        [("FRANCE", 40.0, 2, 1), ("PERU", 44.0, 1, 1), (None, None, 1, 1)], key=str
    )
    assert [tuple(r) for r in g.top_products.collect()] == [("Ball", "Sports", 8, 44.0), ("Lamp", "Home", 3, 40.0)]
    assert sorted(map(tuple, g.client_activity.collect()), key=str) == sorted(
        [
            (1, "Ann Lee", "FRANCE", 2, 40.0, D(2025, 1, 3)),
            (2, "Mary-Jane Fox", "PERU", 2, 44.0, D(2025, 1, 2)),
            (3, None, None, 1, None, None),
        ],
        key=str,
    )
    summary = summarise_run(g.sales_by_country, g.top_products, D(2025, 1, 5)).first()
    assert (summary.countries_count, summary.total_revenue, summary.products_count) == (3, 84.0, 2)
    assert summary.revenue_text == "$84.00"


def test_gate_and_message(spark):
    b = bronze(spark, DIRTY_CUSTOMERS, DIRTY_PRODUCTS + [(16, "tiny", "Home", 0.004)], DIRTY_SALES)
    s = Silver.build(b)
    report = quality.quality_report(s.customers, s.products, b.sales, b.customers)
    rows = {r.check_name: (r.violations, r.passed) for r in report.collect()}
    assert rows == {
        "customers_null_check": (0, True),
        "products_price_check": (1, False),
        "sales_orphan_check": (2, False),
    }
    message = quality.gate_message(report).first()
    expected = (
        "Data quality checks failed: products_price_check: 1 issues found, "
        "sales_orphan_check: 2 issues found"
    )
    assert (message.message, message.failed_checks) == (expected, 2)
    try:
        quality.enforce(report.collect())
    except quality.QualityGateError as error:
        assert str(error) == expected
    else:
        raise AssertionError("a failed gate must raise")


def test_reused_ids_fan_out(spark):
    customers = [(1, "Ann", "France", "a@example.com"), (1, "Bob", "Peru", "b@example.com")]
    products = [(10, "Lamp", "Home", 10.0), (10, "Ball", "Sports", 30.0)]
    sales = [(1, 1, 10, 1, D(2025, 1, 1)), (1, 1, 10, 2, D(2025, 1, 2))]
    s = Silver.build(bronze(spark, customers, products, sales))
    enriched = s.public().enriched
    assert enriched.count() == 8
    assert enriched.agg(F.sum("total_amount")).first()[0] == 240.0
    by_country = sorted(tuple(r) for r in gold.sales_by_country(s.enriched, s.customers).collect())
    assert by_country == [("FRANCE", 240.0, 1, 1), ("PERU", 240.0, 1, 1)]
    ranking = sorted(tuple(r) for r in gold.top_products(s.enriched, s.products).collect())
    assert ranking == [("Ball", "Sports", 12, 240.0), ("Lamp", "Home", 12, 240.0)]
    activity = [r.number_of_purchases for r in gold.client_activity(s.enriched, s.customers).collect()]
    assert activity == [8, 8]
