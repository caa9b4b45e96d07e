"""Misspelled street names merged into the right ones."""

import pytest

from crashlens.plans import streets
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    check_against_sql(spark, streets.streets_misspellings_merged, streets.STREETS_MISSPELLINGS_MERGED_SQL, request.getfixturevalue(which))


def test_typing_errors_and_chains(spark):
    # Made-up streets: rows per name, in one city unless named.
    counts = {"Maple Street": 200, "Mapel street": 20, "mapeel street": 2, "Maplestreet": 1, "Maple  Streets": 3, "Mable Streat": 1, "Main Street": 200,
              "Main Stret": 20, "Mein Street": 5, "Route 12345": 100, "Route 12346": 1, "Maple Strete": 21, " ": 4, None: 4}
    rows = [("X", None, name) for name, n in counts.items() for _ in range(n)] + [("X", "Elsewhere", "Mapel street")]
    found = {(r.City, r.street_key): (r["count"], r.spellings) for r in streets.streets_merged(spark.createDataFrame(rows, "State string, City string, Street string")).collect()}
    assert found == {
        (None, "maple street"): (225, 4), (None, "maple strete"): (21, 1), (None, "maplestreet"): (1, 1), (None, "mable streat"): (1, 1),
        (None, "main street"): (220, 2), (None, "mein street"): (5, 1), (None, "route 12345"): (100, 1), (None, "route 12346"): (1, 1),
        ("Elsewhere", "mapel street"): (1, 1)}
