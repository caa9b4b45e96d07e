"""Area, time and condition breakdowns agree with their expected-result SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import breakdowns as b
from crashlens.plans import trends as t
from tests.compare import check_against_sql

CASES = [
    (b.state_counts, b.STATE_COUNTS_SQL),
    (b.top_counties, b.TOP_COUNTIES_SQL),
    (b.top_city_state, b.TOP_CITY_STATE_SQL),
    (b.top_streets_by_city, b.TOP_STREETS_BY_CITY_SQL),
    (b.top_streets_normalized, b.TOP_STREETS_NORMALIZED_SQL),
    (b.top_zipcodes, b.TOP_ZIPCODES_SQL),
    (b.state_city_rollup, b.STATE_CITY_ROLLUP_SQL),
    (b.hotspot_grid_cells, b.HOTSPOT_GRID_CELLS_SQL),
    (b.state_severity_share, b.STATE_SEVERITY_SHARE_SQL),
    (b.weather_severity_share, b.WEATHER_SEVERITY_SHARE_SQL),
    (b.day_night_severity_share, b.DAY_NIGHT_SEVERITY_SHARE_SQL),
    (b.severity_share_labels, b.SEVERITY_SHARE_LABELS_SQL),
    (b.weather_severity_lift, b.WEATHER_SEVERITY_LIFT_SQL),
    (b.road_feature_severity, b.ROAD_FEATURE_SEVERITY_SQL),
    (b.visibility_band_severity, b.VISIBILITY_BAND_SEVERITY_SQL),
    (b.duration_by_severity, b.DURATION_BY_SEVERITY_SQL),
    (b.hourly_severity_counts, b.HOURLY_SEVERITY_COUNTS_SQL),
    (b.weekday_hour_counts, b.WEEKDAY_HOUR_COUNTS_SQL),
    (t.daily_counts_moving_average, t.DAILY_COUNTS_MOVING_AVERAGE_SQL),
    (t.monthly_counts, t.MONTHLY_COUNTS_SQL),
    (t.yearly_city_counts, t.YEARLY_CITY_COUNTS_SQL),
    (t.yearly_city_rank, t.YEARLY_CITY_RANK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_breakdown_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))
