"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_sales",
    "landed_files",
    "rule_suites",
    "validation_results",
)


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_result(folder: str, sql: str, enriched: str | None = None) -> Result:
    """Run ``sql`` over a folder's tables; ``enriched`` holds the Parquet files of the enriched fact."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if enriched:
        con.execute(f"CREATE VIEW sales_enriched AS SELECT * FROM read_parquet('{enriched}/*.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, [tuple(r) for r in cur.fetchall()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple(
        (x is None, type(x).__name__, round(x, 3) if isinstance(x, float) else x)
        if not isinstance(x, tuple)
        else (False, "tuple", str(x))
        for x in t
    )


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: Result, ordered: bool = False) -> None:
    assert list(spark_df.columns) == expected.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b)
        assert all(_same(x, y) for x, y in zip(a, b)), (a, b)
