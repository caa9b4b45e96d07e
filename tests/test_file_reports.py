"""Reports on whole CSV files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import file_reports
from crashlens.sources.schemas import EXPORT_COLUMNS, EXPORT_HEADER
from tests.compare import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    check_against_sql(spark, file_reports.reports_from_csv_files, file_reports.REPORTS_FROM_CSV_FILES_SQL, os.path.join(data_root, folder))


def test_records_end_outside_quotes(spark):
    records = ["a,b", '"x\ny",2', '"say ""hi""\n\n,""",3\r', "", "control \x1e \x1e0 \x1e1", '"never closed\nto the end\n']
    row = spark.createDataFrame([("\n".join(records),)], "content string").select(file_reports.split_records(F.col("content")).alias("r")).first()
    assert row.r == records


def record(**values) -> str:
    return ",".join(values.get(name, name.lower()) for name in EXPORT_COLUMNS)


def test_outputs_are_replaced_and_repeats_counted_once(spark, tmp_path):
    # Records made up for the test: one repeated in another file with other line ends, one cut short.
    broken = record(ID="1", City='"Two\nLines"', Severity="2.0", Start_Time="2020-01-01 05:00:00")
    tables, output = str(tmp_path / "tables"), str(tmp_path / "out")
    files = [("a.csv", f"﻿{EXPORT_HEADER}\n{broken}\nshort,record\n"), ("b.csv", f"{EXPORT_HEADER}\r\n{broken}\r\n{record(ID='2', City='NA', Severity='')}")]
    spark.createDataFrame(files, "file_name string, content string").write.parquet(f"{tables}/accident_export_files.parquet")
    for _ in range(2):
        found = {(r.report, r.key, r.Severity): r["count"] for r in file_reports.reports_from_csv_files(spark, tables, output).collect()}
    assert found["city", "Two\nLines", None] == found["city", "0", None] == found["severity", None, 2] == found["severity", None, 0] == 1
    assert found["hour", "5", None] == found["hour", None, None] == found["city_severity", "0", 0] == 1
    assert [tuple(r) for r in spark.read.parquet(f"{output}/malformed").collect()] == [("a.csv", 3, "short,record", 2)]
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{output}/clean.csv").count() == 2
