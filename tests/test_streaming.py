"""Streaming loaders and aggregates: exactly-once across restarts, equal to batch."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from shoplake.operators import gold, silver
from shoplake.plans.layers import Silver
from shoplake.sources import landing
from shoplake.sources.tables import Bronze
from shoplake.streaming import aggregates


def _land(rows, root):
    """Write landed files as real ones; late files keep their old times."""
    for row in rows:
        path = os.path.join(root, row.file_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(row.body)
        os.utime(path, (row.arrived_at.timestamp(),) * 2)


def _sales_source(spark, bronze_sales, path):
    bronze_sales.repartition("batch_date").write.partitionBy("batch_date").parquet(path)


def test_streaming_gold_equals_batch(spark, sf001, scratch_dir):
    b = Bronze.read(spark, sf001)
    customers, products = silver.clean_customers(b.customers), silver.clean_products(b.products)
    source = f"{scratch_dir}/sales"
    _sales_source(spark, b.sales, source)
    s = Silver.build(b)
    streamed = aggregates.streaming_sales_by_country(
        spark, source, customers, products, f"{scratch_dir}/lake", files_per_trigger=50
    )
    batch = gold.sales_by_country(s.enriched, s.customers)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
    activity = aggregates.streaming_client_activity(
        spark, source, customers, products, f"{scratch_dir}/lake2", files_per_trigger=50
    )
    expected = gold.client_activity(s.enriched, s.customers)
    assert sorted(map(str, activity.collect())) == sorted(map(str, expected.collect()))


def _daily_units_by_hand(rows, late_days=7):
    """Loads in date order; each load's watermark is the latest earlier date minus late_days."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_date"], []).append(r)
    latest, units, records = None, {}, Counter()
    for day in sorted(by_batch):
        mark = None if latest is None else latest - dt.timedelta(days=late_days)
        for r in by_batch[day]:
            d = r["sale_date"]
            if d is None or (mark is not None and d < mark):
                continue
            records[d] += 1
            if r["quantity"] is not None:
                units[d] = units.get(d, 0) + r["quantity"]
        dates = [r["sale_date"] for r in by_batch[day] if r["sale_date"] is not None]
        if dates:
            latest = max([latest, max(dates)] if latest else dates)
    return {d: (units.get(d), n) for d, n in records.items()}


def test_daily_units_watermark(spark, sf001, scratch_dir):
    sales = Bronze.read(spark, sf001).sales
    source = f"{scratch_dir}/sales"
    _sales_source(spark, sales, source)
    for per_trigger in (7, 400):
        got = aggregates.streaming_daily_units(
            spark, source, f"{scratch_dir}/lake{per_trigger}", files_per_trigger=per_trigger
        )
        result = {r["sale_date"]: (r["units"], r["records"]) for r in got.collect()}
        assert result == _daily_units_by_hand(sales.collect())
    late = aggregates.late_daily_unit_rows(spark, f"{scratch_dir}/lake400").count()
    assert late + sum(n for _, n in result.values()) == sales.count()
