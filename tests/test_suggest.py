"""Suggested rules hold for the usual values and catch the odd ones."""

from __future__ import annotations
from shoplake.operators.suggest import suggest_rules

SCHEMA = "id long, code string, mail string, size string, price double, note string"


def _row(i: int):
    return (i, f"AB-{i % 200 + 100}", f"user{i}.x@mail{i % 7}.example", "SML"[i % 3], 3.0 + i % 90, None)


def test_nothing_is_suggested_for_no_rows(spark):
    assert suggest_rules(spark.createDataFrame([], SCHEMA), "made_up").collect() == []
    assert suggest_rules(spark.createDataFrame([(None,) * 6], SCHEMA), "made_up").collect() == []
