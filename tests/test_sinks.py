"""Writers round-trip their rows; the command-line runner stores results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import quality as q
from crashlens.sources.schemas import ACCIDENT_SCHEMA
from crashlens.sources.sinks import read_csv, write_csv, write_partitioned
from crashlens.sources.tables import read_accidents


def test_clean_csv_round_trip_keeps_text(spark, odd_dir, scratch):
    cleaned = q.clean_accidents(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="clean-", dir=scratch)
    write_csv(cleaned, out)
    write_csv(cleaned, out)  # a second run replaces the first
    back = read_csv(spark, out, ACCIDENT_SCHEMA)
    assert back.count() == cleaned.count()
    assert cleaned.exceptAll(back).count() == 0


def test_csv_keeps_blanks_and_line_breaks(spark, scratch):
    rows = [("", None, "a\nb"), (None, " x ", 'say "hi",\r\nbye'), ("N", "\\", "é")]
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    out = tempfile.mkdtemp(prefix="text-", dir=scratch)
    write_csv(frame, out)
    assert sorted(map(repr, map(tuple, read_csv(spark, out, frame.schema).collect()))) == sorted(map(repr, rows))


def test_partitioned_store_round_trip(spark, odd_dir, scratch):
    rows = q.accidents_partitioned_store(spark, odd_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="store-", dir=scratch), "store")
    write_partitioned(rows, out, ["State", "start_year"])
    back = spark.read.parquet(out).select(*rows.columns)
    assert back.count() == rows.count()
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0
    states = [f for f in os.listdir(out) if f.startswith("State=")]
    years = {y for s in states for y in os.listdir(os.path.join(out, s)) if y.startswith("start_year=")}
    assert states and years
    if rows.where(F.col("start_year").isNull()).count():
        assert "start_year=__HIVE_DEFAULT_PARTITION__" in years


def test_cli_writes_report_and_quarantine(spark, odd_dir, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "validation")
    bad = out + "-quarantine"
    jobs.main(["accident_validation", "--tables", odd_dir, "--output", out, "--quarantine", bad])
    counts = {r.rule: r.rows for r in spark.read.parquet(out).collect()}
    assert set(counts) == set(q.RULE_NAMES)
    failing = spark.read.parquet(bad)
    assert failing.count() > 0 and "failed_rules" in failing.columns
    raw = read_accidents(spark, odd_dir)
    assert failing.where(F.array_contains("failed_rules", "city_missing")).count() == counts["city_missing"]
    assert raw.where(F.col("City").isNull()).count() == counts["city_missing"]


def test_cli_lists_every_job():
    assert len(jobs.JOBS) >= 70
    assert jobs.REPORT_TABLES["top_cities_report"] == "city_distribution_table"


def test_cli_refuses_what_would_be_lost(odd_dir, capsys):
    for argv, told in [
        (["publish_accident_events"], "--sink-format"),
        (["top_cities_report", "--quarantine", "x"], "sets nothing aside"),
        (["feed_archive"], "--output"),
        (["top_cities_report", "--follow"], "not a live job"),
    ]:
        with pytest.raises(SystemExit):
            jobs.main([*argv, "--tables", odd_dir])
        assert told in capsys.readouterr().err


def test_cli_cleans_to_csv_and_reports_read_it(spark, odd_dir, scratch):
    tables = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    jobs.main(["clean_accidents", "--tables", odd_dir, "--output", f"{tables}/accidents.csv"])
    cleaned = q.clean_accidents(spark, odd_dir)
    assert read_accidents(spark, tables).count() == cleaned.count()
    cleaned.write.parquet(f"{tables}/same/accidents.parquet")
    for job in ("top_cities_report", "hourly_report", "city_severity_share_report"):
        from_csv, from_parquet = (sorted(map(repr, jobs.JOBS[job](spark, d).collect())) for d in (tables, f"{tables}/same"))
        assert from_csv == from_parquet


def test_line_jobs_read_text_files(spark, scratch):
    # A made-up export.
    tables = tempfile.mkdtemp(prefix="lines-", dir=scratch)
    header = "ID,Source,Severity,Start_Time,End_Time,Street,City,State,Zipcode,Weather_Condition,Civil_Twilight,Description"
    with open(f"{tables}/accident_csv_lines.txt", "w") as file:
        file.write("\n".join([header, "A-1,S1,2,x", "A-2,S1,3,x", "A-3,S1,2,x", ""]))
    shares = {r.Severity: r[1] for r in jobs.JOBS["severity_share_from_lines"](spark, tables).collect()}
    assert shares == {"2": 2, "3": 1}


def test_missing_cities_survive_a_csv_table(spark, tmp_path):
    accidents = spark.createDataFrame([("1", None), ("2", "A")], "ID string, City string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ACCIDENT_SCHEMA.fields if f.name not in accidents.columns]
    write_csv(accidents.select("*", *missing).select(*ACCIDENT_SCHEMA.names), f"{tmp_path}/accidents.csv")
    assert {r.ID: r.City for r in read_accidents(spark, str(tmp_path)).select("ID", "City").collect()} == {"1": None, "2": "A"}
