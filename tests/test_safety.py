"""Safety-policy breakdowns agree with their expected-result SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import safety as s
from tests.compare import check_against_sql

CASES = [
    (s.city_state_severity_matrix, s.CITY_STATE_SEVERITY_MATRIX_SQL),
    (s.road_layout_severity, s.ROAD_LAYOUT_SEVERITY_SQL),
    (s.weather_hour_severity, s.WEATHER_HOUR_SEVERITY_SQL),
    (s.yearly_severity_share, s.YEARLY_SEVERITY_SHARE_SQL),
    (s.city_state_street_hotspots, s.CITY_STATE_STREET_HOTSPOTS_SQL),
    (s.description_term_severity, s.DESCRIPTION_TERM_SEVERITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_safety_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))


def test_layout_names(spark):
    from crashlens.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA

    base = dict.fromkeys(ACCIDENT_COLUMNS)
    # Made-up accidents: two at a junction with a stop sign, one with no road feature.
    rows = [
        {**base, "ID": "A", "Junction": True, "Stop": True, "Severity": 3},
        {**base, "ID": "B", "Severity": 2},
        {**base, "ID": "C", "Junction": True, "Stop": True, "Severity": 2},
    ]
    df = spark.createDataFrame(rows, ACCIDENT_SCHEMA)
    got = {r.layout: (r["count"], r.severe_count) for r in s.road_layout_severity_of(df).collect()}
    assert got == {"Junction+Stop": (2, 1), "none": (1, 0)}


def test_description_terms_whole_text(spark):
    # Made-up descriptions: repeated words count once per row; the last word of a long text counts.
    long_text = "Lane blocked " + "x " * 5000 + "Overturned truck"
    df = spark.createDataFrame(
        [("Crash crash on Main St", 3), (long_text, 2), ("Überholen crash, ice, fog", None)], "Description string, Severity int"
    )
    got = {r.term: (r["count"], r.severe_count) for r in s.description_term_severity_of(df, min_rows=1).collect()}
    assert got["crash"] == (2, 1) and got["truck"] == (1, 0) and got["überholen"] == (1, 0)
    assert got["ice"] == got["fog"] == (1, 0) and got["on"] == (1, 1)
    assert "" not in got
