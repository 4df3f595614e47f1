"""Level changes in daily series, against all possible cuts.  All series are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from shoplake.operators.breaks import cut_levels, level_breaks


def best_of_all_cuts(values):
    size, mean = len(values), lambda v: sum(v) / len(v)
    penalty = 3 * math.log(size) * mean([(a - b) ** 2 for a, b in zip(values, values[1:])]) / 2
    found = []
    for n in range(size // 5):
        for cuts in itertools.combinations(range(5, size - 4), n):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, size))]
            if min(map(len, parts)) >= 5:
                found.append((round(sum((x - mean(p)) ** 2 for p in parts for x in p) + n * penalty, 6), n, cuts))
    return [0, *min(found)[2]]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    r = np.random.default_rng(seed)
    values = np.concatenate([r.integers(0, 4, r.integers(5, 9)) + level for level in r.integers(0, 3, 3) * 12.0])
    assert cut_levels(values) == best_of_all_cuts(values.tolist())


def test_steady_series_have_no_breaks_and_shifts_are_dated(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    rows = [("steady", day(n), 0.1) for n in range(50)]
    rows += [("shifted", day(n), (10.0 if n < 20 else 30.0) + n % 2) for n in range(40) if n != 39]
    rows += [("short", day(0), 1.0), ("short", day(8), None), ("short", None, 99.0)]
    found = {(r.metric, r.first_date): r for r in level_breaks(spark.createDataFrame(rows, "metric string, day date, value double")).collect()}
    assert set(found) == {("steady", day(0)), ("shifted", day(0)), ("shifted", day(20)), ("short", day(0))}
    assert found["shifted", day(0)].change is None and found["shifted", day(20)].change == pytest.approx(20, abs=0.1)
    assert found["short", day(0)].level == pytest.approx(1 / 9) and found["short", day(0)].last_date == day(8)
    assert level_breaks(spark.createDataFrame([], "metric string, day date, value double")).count() == 0
