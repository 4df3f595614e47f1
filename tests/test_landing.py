"""Landing-zone parsing checked against the plain-Python statement of the rules."""

from __future__ import annotations

import math
import os

import pytest
from shoplake.sources import landing
from shoplake.sources.tables import read_table
from tests import landing_rules

SCALES = ["sf0.001", "sf0.01", "odd"]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def expected(spark, data_dir):
    out = {}
    for scale in SCALES:
        folder = os.path.join(data_dir, scale)
        rows = read_table(spark, folder, "landed_files").select("file_path", "arrived_at", "body").collect()
        out[scale] = landing_rules.parse_all([tuple(r) for r in rows])
    return out


def test_loaded_plus_rejected_is_every_record(spark, sf001):
    landed = read_table(spark, sf001, "landed_files")
    for entity in ("customers", "products", "sales"):
        parsed = landing.parse_entity(landed, entity)
        per_file = {r["file_path"]: r["count"] for r in parsed.groupBy("file_path").count().collect()}
        for path, _arrived, body in landed.where(landed.file_path.startswith(f"raw/{entity}/")).collect():
            if entity == "sales":
                loaded, rejects = landing_rules.parse_sales(path, body)
            else:
                loaded, rejects = landing_rules.parse_csv(entity, path, body)
            assert per_file.get(path, 0) == len(loaded) + len(rejects)


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_path string, arrived_at timestamp, body string")


def test_csv_quoting_rules(spark):
    import datetime as dt

    # A made-up product file covering quoting, short, long and malformed records.
    body = (
        "id,name,category,price\n"
        '1,"a, b",Home,1.5\n'
        '2,"say ""hi"", x",Home,2\n'
        "x,bad,Home,3\n"
        "4,short\n"
        "5,long,Home,1,9\n"
        "6,,Home,1\n"
        '7,"",Home,1\n'
        '8,"two\nlines",Home,1\n'
        "9,n,Home,N/A\n"
        '10,n,Home,"1,250.00"\n'
        "11,n,Home,NaN\n"
        "1.5,frac,Home,1\n"
    )
    files = _files(spark, [("raw/products/batch_date=2025-01-02/a.csv", dt.datetime(2025, 1, 3), body)])
    parsed = landing.parse_entity(files, "products")
    loaded = {r["product_id"]: r["name"] for r in parsed.where("loaded").collect()}
    assert loaded == {1: "a, b", 2: 'say "hi", x', 6: None, 7: "", 8: "two\nlines", 11: "n"}
    rejects = sorted(r["raw_record"] for r in parsed.where("not loaded").collect())
    assert rejects == sorted(
        ["x,bad,Home,3", "4,short", "5,long,Home,1,9", "9,n,Home,N/A", '10,n,Home,"1,250.00"', "1.5,frac,Home,1"]
    )


def test_bom_crlf_and_header_only(spark):
    import datetime as dt

    # Made-up customer files: a byte-order mark with CRLF, a header-only file,
    # an empty marker file and a file outside the entity folders.
    rows = [
        ("raw/customers/batch_date=2025-01-02/a.csv", dt.datetime(2025, 1, 3),
         "﻿customer_id,name,country,email\r\n1,Ann,Peru,a@x.org\r\n\r\n,,,\r\n"),
        ("raw/customers/batch_date=2025-01-02/b.csv", dt.datetime(2025, 1, 3), "customer_id,name,country,email\n"),
        ("raw/customers/batch_date=2025-01-02/_SUCCESS", dt.datetime(2025, 1, 3), ""),
        ("raw/customers.csv", dt.datetime(2025, 1, 3), "customer_id,name,country,email\n3,a,b,c\n"),
    ]
    parsed = landing.parse_entity(_files(spark, rows), "customers")
    got = sorted(((r["customer_id"] or 0), r["name"] or "", r["loaded"]) for r in parsed.collect())
    assert got == [(0, "", True), (1, "Ann", True)]


def test_sales_shapes(spark):
    import datetime as dt

    # Made-up sales files: one column-oriented body and JSON lines with bad records.
    column_body = (
        '{"sale_id":{"0":100,"1":101},"customer_id":{"0":1,"1":1},"product_id":{"0":10,"1":11},'
        '"quantity":{"1":1,"0":2},"sale_date":{"0":1735689600000,"1":1735862400000}}'
    )
    lines_body = (
        '{"sale_id":100,"customer_id":1,"product_id":10,"quantity":2,"sale_date":1735689600000}\n'
        '{"sale_id":101,"customer_id":1,"product_id":11,"quantity":1,"sale_date":"2025-01-03","extra":true}\n'
        '{"sale_id":102,"quantity":"2"}\n'
        '{"sale_id":103,"quantity":2.0}\n'
        '{"sale_id":104,"customer_id":null}\n'
        '{"sale_id":105,"custo\n'
    )
    rows = [
        ("raw/sales/batch_date=2025-01-03/c.json", dt.datetime(2025, 1, 4), column_body),
        ("raw/sales/batch_date=2025-01-03/l.json", dt.datetime(2025, 1, 4), lines_body),
    ]
    parsed = landing.parse_entity(_files(spark, rows), "sales")
    loaded = sorted(
        (r["sale_id"], r["quantity"], r["sale_date"]) for r in parsed.where("loaded").collect()
    )
    d1, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 3)
    assert loaded == [(100, 2, d1), (100, 2, d1), (101, 1, d3), (101, 1, d3), (104, None, None)]
    rejects = sorted(r["raw_record"] for r in parsed.where("not loaded").collect())
    assert rejects == sorted(
        ['{"sale_id":102,"quantity":"2"}', '{"sale_id":103,"quantity":2.0}', '{"sale_id":105,"custo']
    )
