"""A plain-Python statement of the landing-file rules, used to check the Spark parsers.

It walks each file character by character; it is slow and only meant for
the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ENTITY = re.compile(r"^raw/(customers|products|sales)/")
BATCH = re.compile(r"batch_date=(\d{4}-\d{2}-\d{2})")
INTEGER = re.compile(r"[+-]?\d+")
DECIMAL = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}")


def route(path: str):
    m = ENTITY.match(path)
    entity = m.group(1) if m else None
    b = BATCH.search(path)
    day = None
    if b:
        try:
            day = dt.date.fromisoformat(b.group(1))
        except ValueError:
            day = None
    return entity, day


def csv_records(body: str) -> list[str]:
    if body.startswith("﻿"):
        body = body[1:]
    records, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "\n" and not quoted:
            records.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        records.append("".join(cur))
    records = [r[:-1] if r.endswith("\r") else r for r in records]
    return [r for r in records if r != ""]


def csv_fields(record: str):
    """Values of a record, or None when it is not well-formed CSV."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, text = i + 1, []
            while True:
                k = record.find('"', j)
                if k < 0:
                    return None
                text.append(record[j:k])
                if k + 1 < n and record[k + 1] == '"':
                    text.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(text))
        else:
            k = record.find(",", i)
            end = n if k < 0 else k
            raw = record[i:end]
            if '"' in raw:
                return None
            fields.append(raw if raw != "" else None)
            i = end
        if i == n:
            return fields
        if record[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _int(text):
    if text is None or text == "":
        return True, None
    if INTEGER.fullmatch(text):
        v = int(text)
        if -(2**63) <= v < 2**63:
            return True, v
    return False, None


def _price(text):
    if text is None or text == "":
        return True, None
    if text == "NaN":
        return True, float("nan")
    if DECIMAL.fullmatch(text):
        return True, float(text)
    return False, None


def parse_csv(entity: str, path: str, body: str):
    """(loaded rows, rejected raw records) of one customer or product file."""
    _, day = route(path)
    loaded, rejects = [], []
    for raw in csv_records(body)[1:]:
        fields = csv_fields(raw)
        if fields is None or len(fields) != 4:
            rejects.append(raw)
            continue
        ok, key = _int(fields[0])
        values = [key, fields[1], fields[2]]
        if entity == "products":
            good, price = _price(fields[3])
            ok = ok and good
            values.append(price)
        else:
            values.append(fields[3])
        if ok:
            loaded.append(tuple(values) + (day, path))
        else:
            rejects.append(raw)
    return loaded, rejects


def _json_int(v):
    return v is None or (type(v) is int and -(2**63) <= v < 2**63)


def _json_date(v):
    if v is None:
        return True, None
    if type(v) is int:
        try:
            return True, dt.date(1970, 1, 1) + dt.timedelta(days=v // 86_400_000)
        except OverflowError:
            return False, None
    if isinstance(v, str) and ISO.fullmatch(v):
        try:
            return True, dt.date.fromisoformat(v)
        except ValueError:
            return False, None
    return False, None


COLUMNS = ("sale_id", "customer_id", "product_id", "quantity", "sale_date")


def _sale(obj, raw, day, path, loaded, rejects):
    if not isinstance(obj, dict):
        rejects.append(raw)
        return
    ok = all(_json_int(obj.get(c)) for c in COLUMNS[:4])
    good, date = _json_date(obj.get("sale_date"))
    if ok and good:
        loaded.append(tuple(obj.get(c) for c in COLUMNS[:4]) + (date, day, path))
    else:
        rejects.append(raw)


def parse_sales(path: str, body: str):
    _, day = route(path)
    loaded, rejects = [], []
    try:
        whole = json.loads(body)
    except ValueError:
        whole = None
    if isinstance(whole, dict) and all(isinstance(v, dict) for v in whole.values()):
        keys = []
        for inner in whole.values():
            for k in inner:
                if k not in keys:
                    keys.append(k)
        for k in keys:
            record = {c: whole[c].get(k) for c in whole if c in COLUMNS}
            _sale(record, k, day, path, loaded, rejects)
        return loaded, rejects
    for line in body.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            rejects.append(line)
            continue
        _sale(obj, line, day, path, loaded, rejects)
    return loaded, rejects


def parse_all(landed_rows):
    """{entity: (loaded rows, rejects as (entity, path, raw))} for all routed files."""
    out = {e: ([], []) for e in ("customers", "products", "sales")}
    for path, _arrived, body in landed_rows:
        entity, _ = route(path)
        if entity is None:
            continue
        if entity == "sales":
            loaded, rejects = parse_sales(path, body)
        else:
            loaded, rejects = parse_csv(entity, path, body)
        out[entity][0].extend(loaded)
        out[entity][1].extend((entity, path, r) for r in rejects)
    return out
