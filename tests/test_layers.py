"""Silver, gold and gate jobs against their SQL statement on a second engine."""

from __future__ import annotations

import os
import re

import pytest

from shoplake.operators import silver
from tests.builders import DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_SALES, bronze


@pytest.mark.parametrize("sizes, order", [((2 << 30, 1 << 20), ["customer_id", "product_id"]), ((1 << 20, 2 << 30), ["product_id", "customer_id"])])
def test_narrow_sales_meet_the_larger_dimension_first(spark, sizes, order):
    b = bronze(spark, DIRTY_CUSTOMERS, DIRTY_PRODUCTS, DIRTY_SALES)
    lines = silver.enrich_sales_exact(b.sales, silver.clean_customers(b.customers), silver.clean_products_exact(b.products), *sizes)
    joins = re.findall(r"Join Inner, \(+(\w+)#", lines._jdf.queryExecution().analyzed().toString())
    assert joins[::-1] == order
