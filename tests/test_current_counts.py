"""Counts corrected by a stream of changes equal a full count."""

from __future__ import annotations

from crashlens.plans import current_counts
from crashlens.sources.schemas import CHANGE_SCHEMA
from crashlens.sources.tables import stream_table
from crashlens.streaming.live import run_to_end
from tests.compare import check_against_sql, duck, rows_equal


def test_matches_sql(spark, odd_dir):
    check_against_sql(spark, current_counts.city_severity_kept_current, current_counts.CITY_SEVERITY_KEPT_CURRENT_SQL, odd_dir)


def test_changes_in_parts_across_restarts(spark, small_dir, tmp_path):
    tables, kept = str(tmp_path), str(tmp_path / "kept")
    spark.read.parquet(f"{small_dir}/accidents.parquet").write.parquet(f"{tables}/accidents.parquet")
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{small_dir}/accident_changes.parquet")
    # The newest changes arrive first.
    for remainder in (2, 1, 0):
        part = changes.orderBy("revised_at").selectExpr("*", "ntile(3) OVER (ORDER BY revised_at) - 1 AS part").where(f"part = {remainder}").drop("part")
        part.coalesce(1).write.mode("append").parquet(f"{tables}/accident_changes.parquet")
        report = current_counts.city_severity_kept_current(spark, tables, kept)
    want = duck(small_dir).execute(current_counts.CITY_SEVERITY_KEPT_CURRENT_SQL).fetchall()
    equal, difference = rows_equal([tuple(r) for r in report.collect()], want)
    assert equal, difference
    leading = spark.read.parquet(f"{kept}-leading").collect()
    assert {(r.City, r["count"]) for r in leading} <= {(row[0], row[3]) for row in want} and len(leading) == min(20, len({row[0] for row in want}))


def test_changes_taken_up_by_a_stopped_run_count_in_the_next(spark, small_dir, tmp_path, capsys):
    kept = str(tmp_path / "kept")
    latest = current_counts.latest_changes(stream_table(spark, small_dir, "accident_changes", CHANGE_SCHEMA))
    latest.explain()
    assert "Pandas" not in capsys.readouterr().out
    run_to_end(latest, f"{kept}-latest", "update")
    want = duck(small_dir).execute(current_counts.CITY_SEVERITY_KEPT_CURRENT_SQL).fetchall()
    for _ in range(2):
        found = current_counts.city_severity_kept_current(spark, small_dir, kept).collect()
        equal, difference = rows_equal([tuple(r) for r in found], want)
        assert equal, difference
