"""Hot spots against SQL over all cells, and against planted ones."""

import pytest

from crashlens.plans import hotspots
from tests.compare import check_against_sql

COLUMNS = "ID string, Start_Lat double, Start_Lng double"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    check_against_sql(spark, hotspots.significant_hotspots, hotspots.SIGNIFICANT_HOTSPOTS_SQL, request.getfixturevalue(which))


def test_planted_hotspots_and_none_by_chance(spark):
    # Made-up accidents, three in each of 40 x 40 cells, then 30 more in each of two cells.
    even = [(f"E{i}", 40.005 + i % 40 / 100, -74.995 + i // 40 % 40 / 100) for i in range(4800)]
    assert hotspots.significant_hotspots_of(spark.createDataFrame(even, COLUMNS)).collect() == []
    planted = [(f"P{i}", 40.205 if i % 2 else 40.305, -74.805) for i in range(60)]
    odd = [("X", None, 1.0), ("Y", float("nan"), 1.0), ("Z", 91.0, 1.0)]
    found = hotspots.significant_hotspots_of(spark.createDataFrame(even + planted * 3 + odd, COLUMNS)).collect()
    assert {(r.cell_lat, r.cell_lng) for r in found} == {(40.2, -74.81), (40.3, -74.81)}
    assert hotspots.significant_hotspots_of(spark.createDataFrame([], COLUMNS)).collect() == []
