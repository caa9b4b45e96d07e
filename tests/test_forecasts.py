"""Forecasts against the weeks that followed, which they did not see."""

import datetime as dt
from math import log

import numpy as np
import pytest

from crashlens.plans.forecasts import city_accident_forecast_of

COLUMNS = "City string, ID string, Start_Time string"
START = dt.date(2022, 1, 3)


def made_up(rng, rates):
    """Accidents by city and day, Poisson distributed around ``rates``."""
    return {(city, day): rng.poisson(rate) for city, daily in rates.items() for day, rate in enumerate(daily)}


def test_forecast_follows_rates_and_weekdays(spark):
    # Made-up cities: one steady, one whose rate tripled lately, one small; all quieter at weekends.
    week = np.tile([1.2, 1.2, 1.2, 1.2, 1.2, 0.5, 0.5], 64)
    rates = {"Steady": 8 * week, "Risen": np.where(np.arange(448) < 300, 3, 9) * week, "Small": 0.1 * week}
    counts = made_up(np.random.default_rng(4), rates)
    rows = [(city, f"{city}{day}-{i}", f"{START + dt.timedelta(day)} 12:00:00") for (city, day), n in counts.items() if day < 420 for i in range(n)]
    rows += [("Steady", "last", f"{START + dt.timedelta(419)} 13:00:00"), (None, "N", "2030-01-01 00:00:00"), ("Small", "M", "soon")]
    found = {(r.City, (r.day - START).days): r for r in city_accident_forecast_of(spark.createDataFrame(rows + rows[::2], COLUMNS)).collect()}
    assert found.keys() == {(city, day) for city in rates for day in range(420, 448)}
    for city in ("Steady", "Risen"):
        assert all(found[city, day].expected == pytest.approx(rates[city][day], rel=0.3) for day in range(420, 448))
    assert sum(counts[at] <= r.likely_most for at, r in found.items()) / len(found) > 0.85

    def loss(expected):
        return sum(expected[at] - counts[at] * log(expected[at]) for at in found)

    mean = {at: sum(counts[at[0], day] for day in range(420)) / 420 for at in found}
    assert loss({at: r.expected for at, r in found.items()}) < loss(mean) - 20


def test_a_single_day_and_no_accidents(spark):
    frame = spark.createDataFrame([("A", "1", "2022-01-03 00:00:00"), ("A", "2", "2022-01-03T00:00:00")], COLUMNS)
    found = city_accident_forecast_of(frame).collect()
    assert len(found) == 28 and all(0 < r.expected < 4 for r in found)
    assert city_accident_forecast_of(frame.limit(0)).collect() == []
