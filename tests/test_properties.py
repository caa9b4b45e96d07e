"""Invariants that must hold for any accident table, checked on generated tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import deduplicate, duplicate_count
from crashlens.plans import breakdowns, quality, reports

# Made-up values, including NULLs, blanks, case variants and NaN.
CITIES = st.sampled_from(["Alder", "alder", "Birch", " Birch", "Cañon", "", None])
SEVERITIES = st.sampled_from([1, 2, 2, 3, 4, 5, None])
TIMES = st.sampled_from(["2021-03-01 07:15:00", "2021-03-14 02:30:00.000000000", "2021-03-01T23:00:00",
                         "not a time", "", None])
VIS = st.sampled_from([0.5, 2.0, 10.0, float("nan"), None])
ROW = st.tuples(CITIES, SEVERITIES, TIMES, VIS, st.sampled_from(["Day", "day", "Night", None]))
SCHEMA = "City string, Severity int, Start_Time string, Visibility_mi double, Civil_Twilight string"

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_counts_and_shares_add_up(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    n = len(rows)
    assert sum(r["count"] for r in reports.hourly_distribution(df).collect()) == n
    shares = reports.severity_share(df).collect()
    assert sum(r["count"] for r in shares) == n
    assert math.isclose(sum(r.share for r in shares), 1.0, rel_tol=1e-9)
    dn = reports.day_night_split(df).collect()
    assert math.isclose(sum(r.share for r in dn), 1.0, rel_tol=1e-9)
    per_city = {}
    for r in reports.city_severity_share(df).collect():
        per_city[r.City] = per_city.get(r.City, 0.0) + r.percentage
    assert all(math.isclose(v, 100.0, rel_tol=1e-9) for v in per_city.values())
    assert sum(r["count"] for r in breakdowns.visibility_band_severity_of(df).collect()) == n
    assert sum(r["count"] for r in reports.top_cities(df, k=100).collect()) == n


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_dedup_idempotent_and_counts_surplus(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = deduplicate(df)
    assert deduplicate(once).count() == once.count()
    figures = duplicate_count(df).first()
    distinct = len({tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows})
    assert figures.rows == len(rows) and figures.distinct_rows == distinct
    assert figures.duplicates == len(rows) - distinct


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    moved = df.repartition(parts)
    for fn in (reports.top_cities, reports.hourly_distribution, quality.profile_of):
        a = sorted(map(tuple, fn(df).collect()), key=repr)
        b = sorted(map(tuple, fn(moved).collect()), key=repr)
        assert a == b
    assert sorted(map(tuple, quality.clean_of(df).collect()), key=repr) == sorted(
        map(tuple, quality.clean_of(moved).collect()), key=repr
    )
    assert df.select(F.count(F.lit(1))).first()[0] == len(rows)
