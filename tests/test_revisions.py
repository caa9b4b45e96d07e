"""Versions of accidents from a log of changes."""

from datetime import datetime

import pytest

from crashlens.plans import revisions
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_versions_match_sql(spark, request, which):
    check_against_sql(spark, revisions.accident_versions, revisions.ACCIDENT_VERSIONS_SQL, request.getfixturevalue(which))


def test_versions_of_a_late_and_repeated_log(spark):
    # A made-up log: the second change arrives last, and one is sent twice.
    day = lambda n: datetime(2023, 1, n)
    log = [(1, "A", day(1), "put", 2, 1, "reported"), (2, "A", day(3), "withdraw", None, None, None), (3, "A", day(3), "withdraw", None, None, None),
           (4, "A", day(5), "put", 3, None, "cleared"), (5, "A", day(6), "put", 3, None, "cleared"), (6, "A", day(7), "note", 4, 4, "x"),
           (7, "A", day(2), "put", 2, 1, "reported")]
    changes = spark.createDataFrame(log, "change_id long, ID string, revised_at timestamp_ntz, action string, Severity int, Lanes_Blocked int, Status string")
    found = sorted(map(tuple, revisions.versions_of(changes).collect()))
    assert found == [("A", day(1), day(3), 2, 1, "reported"), ("A", day(5), None, 3, None, "cleared")]
