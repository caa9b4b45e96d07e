"""Dated versions of accidents from the log of their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import table_path

STATE = ("Severity", "Lanes_Blocked", "Status")


def versions_of(changes: DataFrame) -> DataFrame:
    """One row per version of an accident: ``ID, valid_from, valid_to`` and its state.

    A ``put`` sets the whole state, a ``withdraw`` removes the accident until
    its next put; other actions are ignored. Changes apply in order of
    ``revised_at``; of several at one moment the last to arrive counts. Equal
    puts in a row are one version. ``valid_to`` is NULL for the current one.
    """
    known = changes.where(F.col("action").isin("put", "withdraw"))
    state = F.struct("action", *[F.when(F.col("action") == "put", F.col(c)).alias(c) for c in STATE])
    moments = known.groupBy("ID", "revised_at").agg(F.max_by(state, "change_id").alias("state"))
    in_order = Window.partitionBy("ID").orderBy("revised_at")
    moments = moments.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    dated = moments.withColumn("valid_to", F.lead("revised_at").over(in_order)).where("state.action = 'put'")
    return dated.select("ID", F.col("revised_at").alias("valid_from"), "valid_to", *[f"state.{c}" for c in STATE])


def accident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every revised accident, to run reports as of any moment."""
    return versions_of(spark.read.parquet(table_path(tables_dir, "accident_changes")))


# -- SQL stating each result ------------------------------------------------------

ACCIDENT_VERSIONS_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY ID, revised_at ORDER BY change_id DESC) AS n
  FROM accident_changes WHERE action IN ('put', 'withdraw')
), ordered AS (
  SELECT *, lag(action) OVER w AS old_action, lag(Severity) OVER w AS old_severity,
         lag(Lanes_Blocked) OVER w AS old_lanes, lag(Status) OVER w AS old_status
  FROM last WHERE n = 1 WINDOW w AS (PARTITION BY ID ORDER BY revised_at)
), new AS (
  SELECT *, lead(revised_at) OVER (PARTITION BY ID ORDER BY revised_at) AS valid_to FROM ordered
  WHERE old_action IS DISTINCT FROM action OR (action = 'put' AND (old_severity IS DISTINCT FROM Severity
        OR old_lanes IS DISTINCT FROM Lanes_Blocked OR old_status IS DISTINCT FROM Status))
)
SELECT ID, revised_at AS valid_from, valid_to, Severity, Lanes_Blocked, Status FROM new WHERE action = 'put'
"""
