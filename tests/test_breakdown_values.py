"""Area and duration breakdowns on a few rows, with results worked out by hand."""

from crashlens.plans import breakdowns


def test_rollup_tells_missing_names_from_totals(spark):
    rows = spark.createDataFrame([("NY", "Ash"), ("NY", "Ash"), ("NY", None), ("CA", "Ash"), (None, "Elm")], "State string, City string")
    assert {tuple(row) for row in breakdowns.state_city_rollup_of(rows).collect()} == {
        ("city", "NY", "Ash", 2), ("city", "NY", None, 1), ("city", "CA", "Ash", 1), ("city", None, "Elm", 1),
        ("state", "NY", None, 3), ("state", "CA", None, 1), ("state", None, None, 1), ("all", None, None, 5),
    }


def test_map_cells_round_down_and_name_the_busiest_city(spark):
    places = [(40.255, -74.005, "Birch"), (40.259, -74.001, "Ash"), (40.251, -74.009, None), (40.25125, -74.0025, None), (40.265, -74.005, "Elm")]
    rows = spark.createDataFrame(places, "Start_Lat double, Start_Lng double, City string")
    cells = [tuple(row) for row in breakdowns.hotspot_cells_of(rows, k=2).collect()]
    assert cells == [(40.25, -74.01, 4, "Ash"), (40.26, -74.01, 1, "Elm")]
    assert [row["count"] for row in breakdowns.hotspot_cells_of(rows, k=1).collect()] == [4]


def test_durations_leave_out_times_that_run_backwards(spark):
    times = [
        (2, "2021-03-14 01:30:00", "2021-03-14 03:30:00"),  # across the hour that clocks skip
        (2, "2021-03-14 01:30:00", "2021-03-14 01:30:00"),
        (2, "2021-03-14 01:30:00", "2021-03-14 01:29:00"),
        (3, "2021-03-14T10:00:00", "2021-03-14 10:45:00.000000000"),
        (3, "N/A", "2021-03-14 10:45:00"),
        (None, "2021-12-31 23:50:00", "2022-01-01 00:20:00"),
    ]
    rows = spark.createDataFrame(times, "Severity int, Start_Time string, End_Time string")
    found = {tuple(row) for row in breakdowns.duration_by_severity_of(rows).collect()}
    assert found == {(2, 2, 60.0, 0.0, 120.0), (3, 1, 45.0, 45.0, 45.0), (None, 1, 30.0, 30.0, 30.0)}


def test_busiest_streets_of_each_city(spark):
    streets = [("Ash", "Main St", 3), ("Ash", "Oak Rd", 2), ("Ash", "Elm Rd", 2), ("Ash", None, 2), ("Birch", "Main St", 1), (None, "Main St", 9)]
    rows = spark.createDataFrame([(c, s) for c, s, n in streets for _ in range(n)], "City string, Street string")
    found = {tuple(row) for row in breakdowns.top_streets_by_city_of(rows, k=3).collect()}
    assert found == {("Ash", "Main St", 3, 1), ("Ash", "Elm Rd", 2, 2), ("Ash", "Oak Rd", 2, 3), ("Birch", "Main St", 1, 1)}
