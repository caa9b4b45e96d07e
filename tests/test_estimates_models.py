"""Sketch estimates meet their error bounds; models recover planted structure on held-out rows."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.plans import estimates as e
from crashlens.plans import models as m
from crashlens.plans.breakdowns import durations
from crashlens.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA


@pytest.fixture(scope="module")
def odd_accidents(spark, odd_dir):
    return spark.read.schema(ACCIDENT_SCHEMA).parquet(f"{odd_dir}/accidents.parquet")


def test_distinct_cities_within_five_percent(odd_accidents):
    exact = {r.State: r.n for r in odd_accidents.groupBy("State").agg(F.count_distinct("City").alias("n")).collect()}
    for r in e.distinct_cities_by_state_of(odd_accidents).collect():
        assert abs(r.distinct_cities - exact[r.State]) <= 0.05 * exact[r.State]


def test_duration_quantile_ranks(odd_accidents):
    kept = durations(odd_accidents).collect()
    groups = {}
    for r in kept:
        groups.setdefault(r.Severity, []).append(r.duration_min)
    for r in e.duration_quantiles_of(odd_accidents).collect():
        values = sorted(groups[r.Severity])
        n = len(values)
        assert r.n == n
        for q, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an observed duration"
            lo, hi = (q / 100 - 0.01) * n, (q / 100 + 0.01) * n
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_top_streets_stand_out_from_many_rare_ones(spark, scratch):
    tables = tempfile.mkdtemp(prefix="streets-", dir=scratch)
    street = F.expr("IF(id % 40 = 0, concat('Main ', id % 800), concat('Lane ', id % 60000))")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ACCIDENT_SCHEMA.fields if f.name != "Street"]
    rows = spark.range(120_000).select(street.alias("Street"), *missing).select(ACCIDENT_COLUMNS)
    rows.orderBy(F.xxhash64("Street", F.rand(1))).write.parquet(f"{tables}/accidents.parquet")
    found = {r.Street: r.est_count for r in e.approx_top_streets(spark, tables).collect()}
    assert found == {f"Main {40 * i}": 150.0 for i in range(20)}


def test_classifier_ignores_impossible_severities(spark, odd_accidents):
    level = F.expr("CASE WHEN ID LIKE '%7' THEN -1 WHEN ID LIKE '%8' THEN 200000 ELSE Severity END").cast("int")
    model, test = m.train_severity_classifier(odd_accidents.withColumn("Severity", level), max_iter=2)
    report = {r.Severity: r.support for r in m.classifier_report(model, test).collect()}
    assert set(report) <= {1, 2, 3, 4} and sum(report.values()) == test.count() > 0
    assert model.stages[-1].numClasses == 5


def test_stratified_sample_bounds(odd_accidents):
    sample = e.stratified_sample_of(odd_accidents)
    assert sample.columns == ACCIDENT_COLUMNS
    have = Counter(r.Severity for r in odd_accidents.select("Severity").collect())
    kept = Counter(r.Severity for r in sample.select("Severity").collect())
    for level, n in have.items():
        f = e.SEVERITY_FRACTIONS.get(level, 1.0) if level is not None else 1.0
        bound = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(kept.get(level, 0) - n * f) <= bound
    assert sample.exceptAll(odd_accidents).count() == 0


def _made_up_rows(spark, n=3000, seed=3):
    # Made-up accidents with a planted rule: low visibility at a junction is usually severe.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vis = rng.choice([0.5, 2.0, 10.0])
        junction = rng.random() < 0.5
        risky = vis < 1 and junction
        severe = rng.random() < (0.9 if risky else 0.1)
        row = dict.fromkeys(ACCIDENT_COLUMNS)
        row.update(
            ID=f"T-{i}", Severity=3 if severe else 2, Start_Time="2021-03-01 07:15:00",
            Visibility_mi=vis, Junction=junction, Temperature_F=50.0 + rng.random(),
            Weather_Condition=rng.choice(["Fog", "Clear"]), Civil_Twilight="Day",
            Start_Lat=rng.choice([30.0, 40.0, 45.0]) + rng.random() * 0.01,
            Start_Lng=rng.choice([-100.0, -80.0]) + rng.random() * 0.01,
            City=rng.choice(["Alder", "Birch"]), State="CA",
        )
        rows.append(row)
    return spark.createDataFrame(rows, ACCIDENT_SCHEMA)


def test_severe_risk_learns_planted_rule(spark):
    df = _made_up_rows(spark)
    model = m.train_severe_risk(df)
    scored = m.score_severe_risk(model, df).where("held_out")
    assert scored.count() > 300
    rows = scored.select("Severity", "severe_probability").collect()
    pos = [r.severe_probability for r in rows if r.Severity == 3]
    neg = [r.severe_probability for r in rows if r.Severity == 2]
    # Probability that a random severe row outranks a random non-severe row (AUC).
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.75


def test_classifier_report_consistent(spark):
    df = _made_up_rows(spark)
    model, test = m.train_severity_classifier(df)
    report = m.classifier_report(model, test).collect()
    assert sum(r.support for r in report) == test.count()
    assert sum(r.predicted_rows for r in report) == test.count()
    correct = sum(r.correct for r in report)
    assert correct / test.count() > 0.7


def test_hotspot_clusters_recover_blobs(spark):
    df = _made_up_rows(spark)
    clusters = m.hotspot_clusters_of(df, k=6).collect()
    assert sum(r.accidents for r in clusters) == df.count()
    centers = sorted((round(r.center_lat), round(r.center_lng)) for r in clusters)
    assert centers == sorted((lat, lng) for lat in (30, 40, 45) for lng in (-100, -80))
