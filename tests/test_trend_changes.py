"""Periods of a steady accident rate against an exhaustive search."""

import datetime as dt
import random
from itertools import combinations
from math import log

import numpy as np
import pytest

from crashlens.plans.trend_changes import best_periods, city_trend_changes_of

COLUMNS = "City string, ID string, Start_Time string"


def cost(series, ends):
    """The cost of splitting ``series`` before each of ``ends``."""
    total = 0.0
    for start, end in zip([0, *ends], [*ends, len(series)], strict=True):
        s = sum(series[start:end])
        total += 2 * log(len(series)) - (s * log(s / (end - start)) if s else 0.0)
    return total


def test_no_split_is_better():
    rng = random.Random(3)
    for _ in range(150):
        length, change = rng.randint(1, 11), rng.randint(0, 11)
        series = [rng.choice([0, 0, 1, 2]) if day < change else rng.choice([0, 9, 12, 30]) for day in range(length)]
        days = np.array([day for day, n in enumerate(series) if n], dtype=int)
        periods = best_periods(days, np.array([n for n in series if n], dtype=int), length)
        assert [p[0] for p in periods] == [0, *[p[1] for p in periods[:-1]]] and periods[-1][1] == length
        assert all(total == sum(series[start:end]) for start, end, total in periods)
        splits = (ends for k in range(length) for ends in combinations(range(1, length), k))
        assert cost(series, [p[0] for p in periods[1:]]) == pytest.approx(min(cost(series, ends) for ends in splits), abs=1e-6)


def test_planted_change_is_found(spark):
    # Made-up accidents: city A goes from one a day to six after 40 days, and B has a single one on the last day.
    start = dt.date(2020, 2, 1)
    rows = [("A", f"A{day}-{i}", f"{start + dt.timedelta(day)} 23:59:59") for day in range(80) for i in range(1 if day < 40 else 6)]
    rows += [("B", "B1", "2020-04-20T08:00:00.000000000"), (None, "N", "2019-01-01 00:00:00"), ("B", "B2", "not a time"), ("B", "B3", None)]
    found = city_trend_changes_of(spark.createDataFrame(rows * 2, COLUMNS)).orderBy("City", "first_day").collect()
    assert [tuple(r) for r in found] == [
        ("A", start, dt.date(2020, 3, 11), 40, 1.0, None),
        ("A", dt.date(2020, 3, 12), dt.date(2020, 4, 20), 240, 6.0, 6.0),
        ("B", start, dt.date(2020, 4, 20), 1, 1 / 80, None)]
    assert city_trend_changes_of(spark.createDataFrame([], COLUMNS)).collect() == []
