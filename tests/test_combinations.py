"""Factor combinations against SQL and against intersections of whole accidents."""

import random

import pytest

from crashlens.plans import combinations
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    check_against_sql(spark, combinations.severe_factor_combinations, combinations.SEVERE_FACTOR_COMBINATIONS_SQL, request.getfixturevalue(which))


def closed_sets(cases, per_mille):
    """Every intersection of some cases' factors that enough cases hold, with its counts."""
    met = set()
    for _, factors in cases:
        met |= {frozenset(factors)} | {frozenset(factors) & other for other in met}
    found = {}
    for one in met - {frozenset()}:
        severe = [s for s, factors in cases if one <= set(factors)]
        if len(severe) * 1000 >= len(cases) * per_mille:
            found[tuple(sorted(one))] = (len(severe), sum(severe))
    return found


@pytest.mark.parametrize("shared", [[], ["x1", "x2"]])
def test_more_factors_than_bits_in_a_number(spark, shared):
    # Made-up cases over 130 factors, some of them always found together.
    rng = random.Random(5)
    cases = [(float(rng.random() < 0.3), [f"f{i}" for i in rng.sample(range(128), 12)] + shared) for _ in range(60)]
    cases += [(1.0, ["f1", "f2", "f3", *shared])] * 3 + ([] if shared else [(0.0, [])])
    found = combinations.factor_combinations_of(spark.createDataFrame(cases, "severe double, factors array<string>"), per_mille=30).collect()
    assert {tuple(r.factors): (r.accidents, r.severe_accidents) for r in found} == closed_sets(cases, 30)
    assert len(found) == len({tuple(r.factors) for r in found})
    mean = sum(severe for severe, _ in cases) / len(cases)
    assert all(r.lift == pytest.approx(r.severe_accidents / r.accidents / mean) for r in found)


def test_none_severe_and_nothing_found(spark):
    cases = spark.createDataFrame([(0.0, ["a", "b"]), (0.0, ["a"])], "severe double, factors array<string>")
    assert {(*r.factors, r.accidents, r.lift) for r in combinations.factor_combinations_of(cases).collect()} == {("a", 2, None), ("a", "b", 1, None)}
    assert combinations.factor_combinations_of(cases.limit(0)).collect() == []
