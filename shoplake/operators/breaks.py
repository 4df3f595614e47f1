"""Days on which the level of a daily series changed for good.

A series has one value for each day, so it stays small however many rows its
values stand for; each series is cut in one task.
"""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get these functions by value, so the package has to be installed where the job starts only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 5


def cut_levels(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the stretches of a series start.

    The cuts make the squared distances from each stretch's mean, plus a
    penalty for each cut, as small as possible.  The penalty follows the
    series' own changes from day to day.  Of equally good cuts, the fewest
    and then the earliest count.
    """
    size = len(values)
    if size < 2 * shortest:
        return [0]
    values = values - values[0]  # keeps the sums of a constant series exact
    penalty = 3 * math.log(size) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    close = 1e-12 * squares[-1]
    # Best sum for the rest of the series from each day on, its number of stretches and where the next one starts.
    rest, stretches, following = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.full(size + 1, size)
    rest[size] = -penalty
    for start in range(size - shortest, -1, -1):
        ends = np.r_[np.arange(start + shortest, size - shortest + 1), size]
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = apart + penalty + rest[ends]
        best = np.flatnonzero(total <= total.min() + close)
        chosen = ends[best[np.argmin(stretches[ends[best]])]]
        rest[start], stretches[start], following[start] = total.min(), 1 + stretches[chosen], chosen
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def level_breaks(series: DataFrame) -> DataFrame:
    """``series`` (metric, day, value) as stretches of one level: metric, first_date, last_date, level, change.

    Missing days and null values count as 0; rows without a day are left out.
    """

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.array([day.toordinal() for day in rows["day"]])
        values = np.zeros(days.max() - days.min() + 1)
        np.add.at(values, days - days.min(), rows["value"].fillna(0).to_numpy(float))
        starts = cut_levels(values)
        ends = [*starts[1:], len(values)]
        levels = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        date = lambda at: dt.date.fromordinal(int(days.min()) + at)
        found = {"metric": rows["metric"].iloc[0], "first_date": [date(a) for a in starts], "last_date": [date(b - 1) for b in ends], "level": levels}
        return pd.DataFrame({**found, "change": [None, *(b - a for a, b in zip(levels, levels[1:]))]})

    dated = series.where(F.col("day").isNotNull())
    return dated.groupBy("metric").applyInPandas(stretches, "metric string, first_date date, last_date date, level double, change double")
