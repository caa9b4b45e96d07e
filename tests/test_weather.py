"""Missing weather filled from earlier observations."""

import pytest

from crashlens.plans import weather
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    check_against_sql(spark, weather.weather_at_accident_time, weather.WEATHER_AT_ACCIDENT_TIME_SQL, request.getfixturevalue(which))


def accidents_of(spark, rows):
    accidents = spark.createDataFrame(rows, "ID string, Airport_Code string, Start_Time string, Weather_Timestamp string, Temperature_F double, Weather_Condition string")
    for name in weather.WEATHER:
        if name not in accidents.columns:
            accidents = accidents.selectExpr("*", f"CAST(NULL AS {'string' if name == 'Wind_Direction' else 'double'}) {name}")
    return accidents


def test_time_limit_ties_and_gaps(spark):
    # Made-up accidents: at 06:00 two observations differ, one of 12:00 is exactly six hours before the last.
    at = lambda hour: f"2020-01-01 {hour}:00"
    rows = [("a", "X", at("06:00"), at("06:00"), 5.0, "Rain"), ("b", "X", at("06:00"), at("06:00"), 3.0, None), ("c", "X", at("06:00"), None, None, None),
            ("d", "X", at("12:00"), at("12:00"), float("nan"), "Fog"), ("e", "X", at("12:01"), None, None, None), ("f", "X", at("18:00"), None, None, None),
            ("g", "Y", at("06:00"), None, None, None), ("h", None, at("06:00"), at("06:00"), None, "Hail"), ("i", "X", "late", None, None, None)]
    found = {r.ID: (r.Temperature_F, r.Weather_Condition) for r in weather.weather_completed(accidents_of(spark, rows)).collect()}
    assert found == {"a": (5.0, "Rain"), "b": (3.0, "Rain"), "c": (3.0, "Rain"), "d": (3.0, "Fog"), "e": (None, "Fog"), "f": (None, "Fog"),
                     "g": (None, None), "h": (None, "Hail"), "i": (None, None)}


def test_repeated_rows_and_midnight_without_a_join(spark):
    # Made-up accidents around midnight, some of them reported twice.
    rows = [("a", "X", "2020-01-01 18:30:00", "2020-01-01 18:00:00", 1.0, None), ("b", "X", "2020-01-02 00:00:00", None, None, None),
            ("c", "X", "2020-01-02 00:00:01", None, None, None), ("d", "Y", "2020-01-01 23:59:59", "2020-01-01 23:59:59", 2.0, "Fog"),
            ("e", "Y", "2020-01-02 05:59:59", None, None, "Rain"), ("f", None, None, None, None, None)]
    found = weather.weather_completed(accidents_of(spark, rows + rows[1:]))
    want = [("a", 1.0, None), *2 * [("b", 1.0, None), ("c", None, None), ("d", 2.0, "Fog"), ("e", 2.0, "Rain"), ("f", None, None)]]
    assert sorted((r.ID, r.Temperature_F, r.Weather_Condition) for r in found.collect()) == sorted(want, key=lambda row: row[0])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
