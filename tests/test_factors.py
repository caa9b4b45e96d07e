"""Factor effects against a plain minimisation of the same loss."""

import os
from math import exp

import numpy as np
import pytest

from crashlens.plans import factors

INVESTIGATIONS = "ID string, Road_Class string, Speed_Limit_mph int, Surface string, Driver_Factors array<string>"


def exact_odds(cases, names, penalty=1e-4):
    """Odds ratios by Newton's method in double precision."""
    x = np.array([[1.0, *[name in case.factors for name in names]] for case in cases])
    y = np.array([case.severe for case in cases])
    ridge = np.diag([0.0, *[2 * penalty] * len(names)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return {name: exp(v) for name, v in zip(names, w[1:], strict=True)}


def test_effects_are_those_of_the_exact_minimum(spark, small_dir):
    accidents = spark.read.parquet(os.path.join(small_dir, "accidents.parquet"))
    cases = factors.cases_of(accidents, spark.read.parquet(os.path.join(small_dir, "accident_investigations.parquet")))
    rows = cases.collect()
    names = sorted({name for row in rows for name in row.factors})
    exact = exact_odds(rows, names)
    found = {f"{r.kind}:{r.factor}": r for r in factors.severity_factor_effects(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    for name, row in found.items():
        assert row.odds_ratio == pytest.approx(exact[name], rel=0.01)
        assert row.accidents == sum(name in r.factors for r in rows)
        assert row.severe_accidents == sum(r.severe for r in rows if name in r.factors)


def test_factors_are_tidied_and_counted_once(spark):
    # Made-up reports: A has two rows, B is never severe, C was not investigated.
    accidents = spark.createDataFrame([("A", 2, " Light  Rain"), ("A", 3, "light rain"), ("B", None, None), ("C", 4, "Fog")], "ID string, Severity int, Weather_Condition string")
    found = [("A", "Ramp", 30, "Wet ", ["Speeding", None, "speeding"]), ("A", "Ramp", None, "", None), ("B", None, 30, None, []), ("D", "Local", 20, "Dry", None)]
    cases = factors.cases_of(accidents, spark.createDataFrame(found, INVESTIGATIONS))
    assert {r.ID: (r.severe, sorted(r.factors)) for r in cases.collect()} == {
        "A": (1.0, ["driver:speeding", "road:ramp", "speed:30", "surface:wet", "weather:light rain"]), "B": (0.0, ["speed:30"])}
    for one_sided in ("severe = 1", "severe = 0"):
        assert {r.odds_ratio for r in factors.factor_effects_of(cases.where(one_sided)).collect()} == {1.0}
    assert factors.factor_effects_of(cases.limit(0)).collect() == []
