"""The city and severity report, kept right while accidents are revised and withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import ratio
from crashlens.functions.time import wall_micros
from crashlens.session import new_checkpoint
from crashlens.sources.schemas import CHANGE_SCHEMA
from crashlens.sources.tables import exists, read_accidents, stream_table
from crashlens.streaming.live import read_state, run_to_end, state_batches

COUNTS = "City string, Severity int, n long"
NO_CHANGES = "ID string, action string, severity int"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each changed accident's latest change, by the time of the revision and then by its number, whatever the order of arrival."""
    known = changes.where(F.col("action").isin("put", "withdraw"))
    change = F.struct(wall_micros("revised_at").alias("revised"), "change_id", "action", F.col("Severity").alias("severity"))
    return known.groupBy("ID").agg(F.max(change).alias("latest"))


def _changes_after(spark: SparkSession, checkpoint: str, batches: int) -> DataFrame:
    """``(ID, action, severity)``: the latest change of each accident after so many batches."""
    if not batches:
        return spark.createDataFrame([], NO_CHANGES)
    return read_state(spark, checkpoint, batch=batches - 1).select("ID", "max.action", "max.severity")


def corrections(old: DataFrame, new: DataFrame, accidents: DataFrame) -> DataFrame:
    """What counts per City and Severity gain and lose where accidents' latest changes are ``new`` instead of ``old``."""
    old = old.select("ID", F.col("action").alias("old_action"), F.col("severity").alias("old_severity"))
    same = F.col("action").eqNullSafe(F.col("old_action")) & F.col("severity").eqNullSafe(F.col("old_severity"))
    revised = new.join(old, "ID", "left").where(~same)
    own = accidents.where("City IS NOT NULL").select("ID", "City", F.col("Severity").alias("own"))
    before = F.when(F.col("old_action").isNull(), F.col("own")).otherwise(F.col("old_severity"))
    moves = F.array(
        F.when(~F.col("old_action").eqNullSafe("withdraw"), F.struct(before.alias("Severity"), F.lit(-1).alias("n"))),
        F.when(F.col("action") == "put", F.struct(F.col("severity").alias("Severity"), F.lit(1).alias("n"))))
    moved = revised.join(own, "ID").select("City", F.explode(moves).alias("move")).where("move IS NOT NULL").select("City", "move.*")
    return moved.groupBy("City", "Severity").agg(F.sum("n").alias("n"))


def report_of(counts: DataFrame) -> DataFrame:
    """The report on counts ``n`` per City and Severity, without groups that no row is left in."""
    left = counts.groupBy("City", "Severity").agg(F.sum("n").alias("severity_count")).where("severity_count > 0")
    total = F.sum("severity_count").over(Window.partitionBy("City"))
    return left.withColumn("total_count", total).withColumn("percentage", ratio("severity_count", "total_count", 100.0))


def leading_cities(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with most accidents in a report kept current."""
    return report.select("City", F.col("total_count").alias("count")).distinct().orderBy(F.desc("count"), "City").limit(k)


def city_severity_kept_current(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Counts and percentages per City and Severity after all changes in ``accident_changes``.

    The first run stores the counts of the accident table. Every run takes up
    the changes that are new to ``checkpoint`` and corrects the stored counts by
    them, without counting all accidents again. A revised accident's rows all
    have its latest severity, a withdrawn one has no rows. The leading cities
    are stored beside the checkpoint each time.

    The state of the stream holds each accident's latest change. Counts are
    stored with the number of batches that they include. A run that was stopped
    before it stored them leaves its changes to the next one.
    """
    checkpoint = checkpoint or new_checkpoint(spark, "city_severity_kept_current")
    stored, latest = f"{checkpoint}-counts", f"{checkpoint}-latest"
    accidents = read_accidents(spark, tables_dir)
    if not exists(spark, f"{stored}/0/_SUCCESS"):
        counts = accidents.where("City IS NOT NULL").groupBy("City", "Severity").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{stored}/0")
    run_to_end(latest_changes(stream_table(spark, tables_dir, "accident_changes", CHANGE_SCHEMA)), latest, "update")
    oldest, newest = state_batches(spark, latest)
    included = next((n for n in range(newest + 1, oldest, -1) if exists(spark, f"{stored}/{n}/_SUCCESS")), 0)
    counts = spark.read.schema(COUNTS).parquet(f"{stored}/{included}")
    if included <= newest:
        changed = corrections(_changes_after(spark, latest, included), _changes_after(spark, latest, newest + 1), accidents)
        counts = counts.unionByName(changed).groupBy("City", "Severity").agg(F.sum("n").alias("n")).where("n > 0")
        counts.write.mode("overwrite").parquet(f"{stored}/{newest + 1}")
    report = report_of(spark.read.schema(COUNTS).parquet(f"{stored}/{newest + 1}"))
    leading_cities(report).write.mode("overwrite").parquet(f"{checkpoint}-leading")
    return report


# -- SQL stating the result -------------------------------------------------------

CITY_SEVERITY_KEPT_CURRENT_SQL = """
WITH latest AS (
  SELECT ID, arg_max(action, (revised_at, change_id)) AS action, arg_max((Severity,), (revised_at, change_id))[1] AS Severity
  FROM accident_changes WHERE action IN ('put', 'withdraw') GROUP BY ID
), r AS (
  SELECT City, CASE WHEN l.ID IS NULL THEN a.Severity ELSE l.Severity END AS Severity
  FROM accidents a LEFT JOIN latest l USING (ID) WHERE City IS NOT NULL AND l.action IS DISTINCT FROM 'withdraw'
), counts AS (SELECT City, Severity, count(*) AS severity_count FROM r GROUP BY ALL)
SELECT City, Severity, severity_count, CAST(sum(severity_count) OVER (PARTITION BY City) AS BIGINT) AS total_count,
       severity_count / sum(severity_count) OVER (PARTITION BY City) * 100 AS percentage
FROM counts
"""
