"""Files behind gold rows and mistyped addresses, against plain versions.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re

from shoplake.operators.identity import mistyped_email_matches
from shoplake.operators.provenance import gold_row_sources
from shoplake.operators.silver import clean_customers, clean_products
from tests.builders import bronze


def slips(a, b):
    """Edit distance over characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_mistyped_addresses_equal_all_pairs(spark):
    r = random.Random(6)
    emails = ["ann@x.org", "anna@x.org", "nan@x.org", "ann@x.or", "ann@xx.org", "bob@y.com", "bbo@y.com", "bob@y.con", "bo@y.com", "aab@y.com", "aba@y.com", "ann@@x.org", "a.b@y.com"]
    names = ["ann lee", "Ann Le", "an lee", "bob", "Zoë", "zoe", None]
    rows = [(r.randint(1, 25), r.choice(names), "Peru", r.choice(emails)) for _ in range(60)]
    clean = clean_customers(bronze(spark, rows, [], []).customers)
    held = {(c["customer_id"], c["name"], c["email"]) for c in clean.collect() if c["name"] and re.fullmatch(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", c["email"])}
    pairs = {}
    for i, name, email in held:
        for j, other, address in held:
            swaps = {email[:n] + email[n + 1] + email[n] + email[n + 2 :] for n in range(len(email) - 1)} - {email}
            if i < j and slips(name, other) <= 2 and (slips(email, address) == 1 or address in swaps):
                pairs[i, j] = min(pairs.get((i, j), (9,)), (slips(name, other), email, address))
    addresses = lambda i: {email for k, _, email in held if k == i}
    expected = {(i, j, a, b, n) for (i, j), (n, a, b) in pairs.items() if not addresses(i) & addresses(j)}
    assert expected and {tuple(r) for r in mistyped_email_matches(clean).collect()} == expected
    assert mistyped_email_matches(clean.limit(0)).count() == 0


def test_forms_of_addresses_are_never_broadcast(spark):
    rows = [(i, "Ann", "PERU", f"ann{i}@x.org") for i in range(3)]
    found = mistyped_email_matches(spark.createDataFrame(rows, "customer_id long, name string, country string, email string"))
    assert len(found.collect()) == 3
    assert "BroadcastHashJoin [form" not in found._jdf.queryExecution().executedPlan().toString()
