"""Analytic jobs without a SQL statement: brute-force and error-bound checks."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.operators import identity
from shoplake.operators.joins import join_dimension
from shoplake.plans import analytics, layers
from shoplake.plans.layers import Silver
from shoplake.sources.tables import Bronze

EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")


def test_identity_clusters_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    customers = Silver.build(Bronze.read(spark, folder)).customers.collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for r in customers:
        parent.setdefault(r.customer_id, r.customer_id)
        if r.email is not None and EMAIL.fullmatch(r.email):
            by_email[r.email].append(r.customer_id)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    want = {cid: (min(m), len(m)) for m in members.values() for cid in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in analytics.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_chained_links(spark):
    # Made-up customers whose e-mails chain ids 1-2-3 together.
    rows = [(1, "a", "x", "p@q.org"), (2, "b", "x", "p@q.org"), (2, "b", "x", "r@s.org"),
            (3, "c", "x", "r@s.org"), (4, "d", "x", "bad"), (5, "e", "x", "bad")]
    df = spark.createDataFrame(rows, "customer_id long, name string, country string, email string")
    got = sorted(tuple(r) for r in identity.identity_clusters(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_approx_buyers_within_five_percent(spark, sf01):
    exact = {r.country: r.number_of_customers for r in layers.sales_by_country(spark, sf01).collect()}
    approx = analytics.approx_buyers_by_country(spark, sf01).collect()
    assert {r.country for r in approx} == set(exact)
    for r in approx:
        want = exact[r.country]
        if want < 20:
            assert r.approx_customers == want
        else:
            assert abs(r.approx_customers - want) <= 0.05 * want


def test_quantiles_within_one_percent_rank(spark, sf001):
    enriched = Silver.build(Bronze.read(spark, sf001)).public().enriched
    values = defaultdict(list)
    for r in enriched.where(F.col("total_amount").isNotNull()).select("category", "total_amount").collect():
        values[r.category].append(r.total_amount)
    for r in analytics.order_value_quantiles(spark, sf001).collect():
        data = sorted(values[r.category])
        n = len(data)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in data if x < v)
            hi = sum(1 for x in data if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(i, 7 if i % 3 else i) for i in range(300)], "id long, key long")
    dim = spark.createDataFrame([(7, "hot"), (7, "hot2"), (3, "x"), (6, "y")], "key long, label string")
    salted = join_dimension(fact, dim, "key", broadcast_bytes=0, buckets=8)
    plain = fact.join(dim, "key")
    assert sorted(map(tuple, salted.select("id", "key", "label").collect())) == sorted(
        map(tuple, plain.select("id", "key", "label").collect())
    )


def test_frequent_sets_law(spark, sf001):
    sets = {tuple(r.items): r.support for r in analytics.frequent_product_sets(spark, sf001, 5).collect()}
    for items, support in sets.items():
        assert list(items) == sorted(items)
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1 :]
            if sub:
                assert sets[sub] >= support


def test_models_cover_every_buyer(spark, sf001):
    segments = analytics.customer_segments(spark, sf001)
    rfm = analytics.customer_rfm_scores(spark, sf001)
    assert segments.count() == rfm.count()
    assert segments.select("segment").distinct().count() <= 5
    forecast = analytics.category_demand_forecast(spark, sf001)
    assert forecast.where(F.col("forecast_units") < 0).count() == 0
    scores = analytics.sale_anomaly_scores(spark, sf001)
    enriched = Silver.build(Bronze.read(spark, sf001)).enriched
    assert scores.count() == enriched.count()
