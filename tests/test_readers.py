"""CSV, line and event readers feed the reports the same values as the table readers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from crashlens.plans import exports, quality, reports
from crashlens.sources.readers import read_csv_typed, read_lines

# Made-up accidents covering a nine-digit fraction, a quoted comma, a daylight-saving gap,
# a duplicate, missing severity and twilight, a bad time, lower-case day and missing cities.
EDGE_CSV = """ID,Source,Severity,Start_Time,Street,City,Weather_Condition,Civil_Twilight
A-1,S1,2,2021-03-01 07:15:00,Main St,Alder,Clear,Day
A-2,S1,2,2021-03-01 07:45:00.000000000,Main St,Alder,Clear,Day
A-3,S1,3,2021-03-01 17:05:00,Main St,Alder,Rain,Day
A-4,S2,4,2021-03-14 02:30:00,"Ring Rd, North",Alder,,Night
A-5,S2,2,2021-03-02 00:00:00,Oak Ave,Birch,,Night
A-5,S2,2,2021-03-02 00:00:00,Oak Ave,Birch,,Night
A-6,S1,,2021-03-02 23:59:59,Main St,Birch,Fog,
A-7,S1,3,not a time,,Cedar,Clear,day
A-8,S2,2,2021-03-03 07:00:00,Oak Ave,,,Day
A-9,S2,2.0,,Elm Rd,NA,Rain,Night
"""

EDGE_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "Severity" else T.StringType())
     for n in ["ID", "Source", "Severity", "Start_Time", "Street", "City", "Weather_Condition", "Civil_Twilight"]]
)


def _edge(spark, scratch):
    folder = tempfile.mkdtemp(prefix="edge-", dir=scratch)
    with open(os.path.join(folder, "edge.csv"), "w") as fh:
        fh.write(EDGE_CSV)
    return read_csv_typed(spark, folder, EDGE_SCHEMA), folder


def test_reports_on_edge_csv(spark, scratch):
    df, _ = _edge(spark, scratch)
    assert [tuple(r) for r in reports.top_cities(df).collect()] == [("Alder", 4), ("Birch", 3), (None, 2), ("Cedar", 1)]
    assert [tuple(r) for r in reports.top_streets(df).collect()] == [
        ("Main St", 4), ("Oak Ave", 3), ("Elm Rd", 1), ("Ring Rd, North", 1), (None, 1)
    ]
    assert [tuple(r) for r in reports.hourly_distribution(df).collect()] == [
        (None, 2), (0, 2), (2, 1), (7, 3), (17, 1), (23, 1)
    ]
    shares = {r.Severity: r.share for r in reports.severity_share(df).collect()}
    assert shares == {2: 0.6, 3: 0.2, 4: 0.1, None: 0.1}


def test_profile_and_clean_on_edge_csv(spark, scratch):
    df, _ = _edge(spark, scratch)
    prof = {(r.metric, r.column_name): r.value for r in quality.profile_of(df).collect()}
    assert prof[("rows", None)] == 10 and prof[("duplicates", None)] == 1
    assert [prof[("missing", c)] for c in EDGE_SCHEMA.fieldNames()] == [0, 0, 1, 1, 1, 2, 3, 1]
    cleaned = {r.ID: r for r in quality.clean_of(df).collect()}
    assert len(quality.clean_of(df).collect()) == 9
    assert cleaned["A-6"].Severity == 0 and cleaned["A-8"].City == "0"


def test_lines_reader_feeds_position_share(spark, scratch):
    _, folder = _edge(spark, scratch)
    lines = read_lines(spark, folder).withColumnRenamed("value", "line")
    shares = {r.Severity: r["count"] for r in exports.severity_share_by_position(lines).collect()}
    # This file's header is not the export header, so it counts as a line with key "Severity".
    assert shares == {"2": 5, "3": 2, "4": 1, "": 1, "2.0": 1, "Severity": 1}
