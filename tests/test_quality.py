"""Quality jobs agree with their expected-result SQL; current-state and validation behave as documented."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import quality as q
from crashlens.sources.schemas import ACCIDENT_COLUMNS
from tests.compare import check_against_sql

CASES = [
    (q.accident_profile, q.ACCIDENT_PROFILE_SQL),
    (q.missing_value_report, q.MISSING_VALUE_REPORT_SQL),
    (q.clean_accidents, q.CLEAN_ACCIDENTS_SQL),
    (q.accident_preview, q.ACCIDENT_PREVIEW_SQL),
    (q.observed_severity_levels, q.OBSERVED_SEVERITY_LEVELS_SQL),
    (q.conflicting_accident_ids, q.CONFLICTING_ACCIDENT_IDS_SQL),
    (q.top_cities_deduplicated, q.TOP_CITIES_DEDUPLICATED_SQL),
    (q.accident_validation, q.ACCIDENT_VALIDATION_SQL),
    (q.unparseable_start_times, q.UNPARSEABLE_START_TIMES_SQL),
    (q.accidents_partitioned_store, q.ACCIDENTS_PARTITIONED_STORE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quality_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))


def test_current_state_one_row_per_id(spark, odd_dir):
    current = q.accident_current_state(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/accidents.parquet")
    assert current.count() == raw.select("ID").distinct().count()
    assert current.columns[: len(ACCIDENT_COLUMNS)] == ACCIDENT_COLUMNS
    totals = current.agg(F.sum("copies")).first()[0]
    assert totals == raw.count()


def test_current_state_prefers_latest_clearance(spark):
    # Made-up revisions of one report: the later clearance time wins.
    base = dict.fromkeys(ACCIDENT_COLUMNS)
    a = {**base, "ID": "A-1", "End_Time": "2021-01-01 10:00:00", "Description": "first"}
    b = {**base, "ID": "A-1", "End_Time": "2021-01-01 12:00:00", "Description": "revised"}
    c = {**base, "ID": "A-2", "End_Time": None, "Description": "only"}
    from crashlens.sources.schemas import ACCIDENT_SCHEMA

    df = spark.createDataFrame([a, b, a, c], ACCIDENT_SCHEMA)
    got = {r.ID: (r.Description, r.versions, r.copies) for r in q.current_state_of(df).collect()}
    assert got == {"A-1": ("revised", 2, 3), "A-2": ("only", 1, 1)}


def test_clean_keeps_rows_made_equal_by_fill(spark):
    df = spark.createDataFrame([("x", None), ("x", "0"), ("x", None)], "a string, b string")
    assert sorted(tuple(r) for r in q.clean_of(df).collect()) == [("x", "0"), ("x", "0")]


def test_validation_failures_carry_rule_names(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/accidents.parquet")
    failures = q.validation_failures_of(raw)
    counts = {r.rule: r.rows for r in q.validation_counts_of(raw).collect()}
    exploded = failures.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    for row in exploded:
        assert counts[row.rule] == row["count"]


def test_row_digest_equality_rules(spark):
    from crashlens.operators import row_digest

    rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),  # equal to the row above: -0.0 groups with 0.0
        (None, "a", 0.0),  # NULL in another column: a different row
        ("a", "null", 0.0),  # the text null is not NULL
        ("a", None, float("nan")),
        ("a", None, float("nan")),  # NaN equals NaN
    ]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    digests = [r.d for r in df.select(row_digest(df).alias("d")).collect()]
    assert digests[0] == digests[1]
    assert digests[4] == digests[5]
    assert len({digests[0], digests[2], digests[3], digests[4]}) == 4
