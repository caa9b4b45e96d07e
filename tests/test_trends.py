"""Trend reports on a few rows, with results worked out by hand."""

from datetime import date

import pytest

from crashlens.plans import trends


def accidents(spark, *rows):
    return spark.createDataFrame([*rows], "City string, Start_Time string")


def test_daily_mean_fills_gaps_and_covers_only_days_since_the_first(spark):
    times = ["2021-03-01 08:00:00", "2021-03-01 23:59:59", "2021-03-03T00:00:00", *["2021-03-09 12:00:00.000000000"] * 4, "not a time", None]
    found = sorted(map(tuple, trends.daily_moving_average_of(accidents(spark, *[("Ash", t) for t in times])).collect()))
    assert [day for day, _, _ in found] == [date(2021, 3, n) for n in range(1, 10)]
    assert [count for _, count, _ in found] == [2, 0, 1, 0, 0, 0, 0, 0, 4]
    assert [mean for _, _, mean in found] == pytest.approx([2, 1, 1, 3 / 4, 3 / 5, 3 / 6, 3 / 7, 1 / 7, 5 / 7])


def test_months_keep_rows_without_a_time(spark):
    times = ["2020-12-31 23:59:59", "2021-01-01 00:00:00", "2021-01-31 10:00:00", "2021-02-30 10:00:00", None]
    found = {tuple(row) for row in trends.monthly_counts_of(accidents(spark, *[("Ash", t) for t in times])).collect()}
    assert found == {("2020-12", 1), ("2021-01", 2), (None, 2)}


CITY_YEARS = [("Ash", 2019, 2), ("Ash", 2021, 1), ("Ash", 2022, 3), ("Birch", 2021, 2), ("Birch", 2022, 1), ("Cedar", 2022, 1), (None, 2022, 5)]


def test_previous_year_is_the_calendar_year_before(spark):
    rows = accidents(spark, *[(city, f"{year}-06-01 00:00:00") for city, year, n in CITY_YEARS for _ in range(n)])
    counts = {tuple(row) for row in trends.yearly_city_counts_of(rows).collect()}
    assert counts == {
        ("Ash", 2019, 2, None), ("Ash", 2021, 1, None), ("Ash", 2022, 3, 1),
        ("Birch", 2021, 2, None), ("Birch", 2022, 1, 2), ("Cedar", 2022, 1, None),
    }
    # Ash was second in 2021, so its rank of that year is known although only one city is listed.
    leaders = {tuple(row) for row in trends.yearly_city_rank_of(rows, k=1).collect()}
    assert leaders == {(2019, "Ash", 2, 1, None), (2021, "Birch", 2, 1, None), (2022, "Ash", 3, 1, 2)}
    second = {tuple(row) for row in trends.yearly_city_rank_of(rows, k=2).where("year = 2022").collect()}
    assert second == {(2022, "Ash", 3, 1, 2), (2022, "Birch", 1, 2, 1)}
