"""Approximate answers and samples for very large accident tables.

Sketch aggregates keep a fixed-size summary per task and merge the summaries,
so their memory and shuffle volume do not grow with the data: HyperLogLog for
distinct counts and a quantile sketch for percentiles. The most frequent
streets are counted exactly, since a sketch of bounded size can lose them among
many rare ones. Samples are drawn row by row with a seeded
generator, so a recomputed task draws the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import top_k_counts
from crashlens.plans.breakdowns import durations
from crashlens.sources.tables import read_accidents

# -- distinct counts and quantiles ------------------------------------------


def distinct_cities_by_state_of(accidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL cities per state (HyperLogLog++, ``rsd`` relative error)."""
    return accidents.groupBy("State").agg(
        F.approx_count_distinct("City", rsd=rsd).cast("double").alias("distinct_cities")
    )


def duration_quantiles_of(accidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile duration per severity.

    Each percentile is an observed duration whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    return (
        durations(accidents)
        .groupBy("Severity")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "Severity",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# -- stratified sampling ------------------------------------------------------

# Default sampling fraction per severity level: rare levels are kept whole.
SEVERITY_FRACTIONS = {1: 1.0, 2: 0.02, 3: 0.1, 4: 0.5}


def stratified_sample_of(
    df: DataFrame,
    key: str = "Severity",
    fractions: Mapping = SEVERITY_FRACTIONS,
    default: float = 1.0,
    null_fraction: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Keep each row independently with its stratum's fraction; columns unchanged.

    Levels not listed use ``default`` and NULL uses ``null_fraction``. The
    draw is a seeded per-row uniform number, so the sample is repeatable and
    a task recomputed after an executor loss keeps the same rows.
    """
    c = F.col(key)
    fraction = F.when(c.isNull(), F.lit(float(null_fraction)))
    for level, f in fractions.items():
        fraction = fraction.when(c == F.lit(level), F.lit(float(f)))
    fraction = fraction.otherwise(F.lit(float(default)))
    return df.where(F.rand(seed) < fraction)


def approx_distinct_cities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cities per state."""
    return distinct_cities_by_state_of(read_accidents(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per severity."""
    return duration_quantiles_of(read_accidents(spark, tables_dir))


def approx_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent streets (NULL a value); their counts are exact."""
    top = top_k_counts(read_accidents(spark, tables_dir), "Street", 20)
    return top.select("Street", F.col("count").cast("double").alias("est_count"))


def stratified_sample_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A severity-stratified sample of accidents that keeps rare levels whole."""
    return stratified_sample_of(read_accidents(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

# The returned streets carry exact counts, so the exact ranking states the result.
APPROX_TOP_STREETS_SQL = """
SELECT Street, CAST(count(*) AS DOUBLE) AS est_count FROM accidents GROUP BY Street
ORDER BY count(*) DESC, Street ASC NULLS LAST LIMIT 20
"""
