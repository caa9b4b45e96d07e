"""The dashboard reports agree with their expected-result SQL on clean and dirty tables."""

from __future__ import annotations

import pytest

from crashlens.plans import reports as r
from tests.compare import check_against_sql

CASES = [
    (r.top_cities_report, r.TOP_CITIES_SQL),
    (r.top_streets_report, r.TOP_STREETS_SQL),
    (r.top_weather_report, r.TOP_WEATHER_SQL),
    (r.top_weather_known, r.TOP_WEATHER_KNOWN_SQL),
    (r.hourly_report, r.HOURLY_SQL),
    (r.day_night_report, r.DAY_NIGHT_SQL),
    (r.severity_share_report, r.SEVERITY_SHARE_SQL),
    (r.city_severity_share_report, r.CITY_SEVERITY_SHARE_SQL),
    (r.city_severity_matrix, r.CITY_SEVERITY_MATRIX_SQL),
    (r.city_severity_matrix_by_row_sum, r.CITY_SEVERITY_MATRIX_BY_ROW_SUM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))


def test_hourly_is_ordered_null_first(spark, odd_dir):
    hours = [row.Hour for row in r.hourly_report(spark, odd_dir).collect()]
    assert hours[0] is None
    assert hours[1:] == sorted(hours[1:])


def test_top_k_plans_take_ordered(spark, small_dir):
    plan = r.top_cities_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_edge_rows(spark):
    # Made-up rows covering NULL keys, a duplicate, a bad time and lower-case day.
    rows = [
        ("A-1", 2, "2021-03-01 07:15:00", "Main St", "Alder", "Clear", "Day"),
        ("A-2", 2, "2021-03-01 07:45:00.000000000", "Main St", "Alder", "Clear", "Day"),
        ("A-3", 3, "2021-03-01 17:05:00", "Main St", "Alder", "Rain", "Day"),
        ("A-4", 4, "2021-03-14 02:30:00", "Ring Rd, North", "Alder", None, "Night"),
        ("A-5", 2, "2021-03-02 00:00:00", "Oak Ave", "Birch", None, "Night"),
        ("A-5", 2, "2021-03-02 00:00:00", "Oak Ave", "Birch", None, "Night"),
        ("A-6", None, "2021-03-02 23:59:59", "Main St", "Birch", "Fog", None),
        ("A-7", 3, "not a time", None, "Cedar", "Clear", "day"),
        ("A-8", 2, "2021-03-03 07:00:00", "Oak Ave", None, None, "Day"),
        ("A-9", 2, None, "Elm Rd", None, "Rain", "Night"),
    ]
    df = spark.createDataFrame(
        rows, "ID string, Severity int, Start_Time string, Street string, City string, "
        "Weather_Condition string, Civil_Twilight string"
    )
    assert [tuple(x) for x in r.top_cities(df).collect()] == [("Alder", 4), ("Birch", 3), (None, 2), ("Cedar", 1)]
    assert [tuple(x) for x in r.top_weather(df, k=2, drop_missing=True).collect()] == [("Clear", 3)]
    assert [tuple(x) for x in r.hourly_distribution(df).collect()] == [
        (None, 2), (0, 2), (2, 1), (7, 3), (17, 1), (23, 1)
    ]
    dn = {x.Day_Night: x for x in r.day_night_split(df).collect()}
    assert dn["Day"]["count"] == 4 and dn["Night"]["count"] == 6 and dn["Day"].label == "40.0%"
    shares = {(x.City, x.Severity): round(x.percentage, 2) for x in r.city_severity_share(df).collect()}
    assert shares == {
        ("Alder", 2): 50.0, ("Alder", 3): 25.0, ("Alder", 4): 25.0,
        ("Birch", 2): 66.67, ("Birch", None): 33.33, ("Cedar", 3): 100.0,
    }
    matrix = {x.City: (x.severity_1, round(x.severity_2, 2)) for x in r.city_severity_matrix_of(df).collect()}
    assert matrix == {"Alder": (0.0, 50.0), "Birch": (0.0, 66.67), "Cedar": (0.0, 0.0)}
    total = sum(x.share for x in r.severity_share(df).collect())
    assert abs(total - 1.0) < 1e-12
