"""The hot-spot and breakdown reports behind the accident dashboard.

Seven report tables (top cities, streets and weather; hourly, day/night and
severity breakdowns; severity shares per city) plus the per-city severity
matrix. Each report is a ``DataFrame -> DataFrame`` function over the raw
accident table and a ``(spark, tables_dir)`` job that reads the table first.
Every input row counts: repeats and revisions of an ID are not merged here
(see ``crashlens.plans.quality`` for de-duplicated variants).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import day_night, hour_of_day, percent_label, ratio, row_sum, wall_clock
from crashlens.operators import drop_missing as without_missing
from crashlens.operators import share_of_total, share_within, top_k_counts
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.tables import read_accidents

SEVERITY_LEVELS = (1, 2, 3, 4)


# -- rankings ---------------------------------------------------------------


def top_cities(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with most accident rows; NULL city competes, ties by name."""
    return top_k_counts(accidents.select("City"), "City", k)


def top_streets(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` streets with most accident rows, by exact name across cities."""
    return top_k_counts(accidents.select("Street"), "Street", k)


def top_weather(accidents: DataFrame, k: int = 30, drop_missing: bool = False) -> DataFrame:
    """The ``k`` weather conditions with most rows, NULL competing.

    With ``drop_missing`` the NULL group is removed after the ranking, as the
    chart shows it, so ``k - 1`` rows remain when NULL was among the top.
    """
    top = top_k_counts(accidents.select("Weather_Condition"), "Weather_Condition", k)
    return without_missing(top) if drop_missing else top


def top_cities_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of the 20 cities with the most accidents."""
    return top_cities(read_accidents(spark, tables_dir))


def top_streets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of the 20 streets with the most accidents."""
    return top_streets(read_accidents(spark, tables_dir))


def top_weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of the 30 weather conditions with the most accidents, NULL kept."""
    return top_weather(read_accidents(spark, tables_dir))


def top_weather_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charted weather ranking: top 30 with NULL competing, then NULL removed."""
    return top_weather(read_accidents(spark, tables_dir), drop_missing=True)


# -- breakdowns -------------------------------------------------------------


def hourly_distribution(accidents: DataFrame) -> DataFrame:
    """Rows per hour of the start time, ascending, NULL hour (bad time) first."""
    hours = accidents.select(hour_of_day(wall_clock("Start_Time")).alias("Hour"))
    return hours.groupBy("Hour").count().orderBy(F.asc_nulls_first("Hour"))


def day_night_split(accidents: DataFrame) -> DataFrame:
    """Day and night rows with their share and the percentage label of the chart."""
    counts = accidents.select(day_night("Civil_Twilight").alias("Day_Night")).groupBy("Day_Night").count()
    return share_of_total(counts).withColumn("label", percent_label(F.col("share") * F.lit(100.0)))


def severity_share(accidents: DataFrame) -> DataFrame:
    """Rows per severity level (NULL a level) and their fraction of all rows."""
    counts = accidents.select("Severity").groupBy("Severity").count()
    return share_of_total(counts)


def city_severity_share(accidents: DataFrame) -> DataFrame:
    """Per city, each severity level's count and percentage of the city's rows.

    NULL cities are left out; NULL severities are a level and count in the
    city total.
    """
    known = accidents.select("City", "Severity").where(F.col("City").isNotNull())
    return share_within(known, "City", "Severity").select(
        "City", "Severity", "severity_count", "total_count", "percentage"
    )


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of accident counts per hour of day."""
    return hourly_distribution(read_accidents(spark, tables_dir))


def day_night_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of day and night accident shares."""
    return day_night_split(read_accidents(spark, tables_dir))


def severity_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of severity counts and fractions."""
    return severity_share(read_accidents(spark, tables_dir))


def city_severity_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report table of severity percentages within every city."""
    return city_severity_share(read_accidents(spark, tables_dir))


# -- city x severity matrix -------------------------------------------------


def severity_matrix(accidents: DataFrame, levels: Sequence[int] = SEVERITY_LEVELS) -> DataFrame:
    """One row per non-NULL city: total_count and severity_<L> percentages (0 when absent).

    A pivot with a fixed level list: one aggregate per city counts all rows
    and the rows of each listed level, so the table is scanned and shuffled
    once. Unlisted levels (and NULL) count only in the total.
    """
    known = accidents.select("City", "Severity").where(F.col("City").isNotNull())
    counts = known.groupBy("City").agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.col("Severity") == F.lit(lv)).alias(f"n_{lv}") for lv in levels],
    )
    return counts.select(
        "City",
        "total_count",
        *[ratio(F.col(f"n_{lv}"), F.col("total_count"), 100.0).alias(f"severity_{lv}") for lv in levels],
    )


def city_severity_matrix_of(
    accidents: DataFrame,
    k: int = 10,
    levels: Sequence[int] = SEVERITY_LEVELS,
    rank_by: str = "count",
) -> DataFrame:
    """The severity matrix for the top ``k`` cities.

    ``rank_by="count"`` keeps the cities with most rows. ``"row_sum"`` keeps
    those with the largest sum of their percentages (rounded to 6 places),
    which is about 100 for nearly every city; it is offered because charts
    were historically ranked that way.
    """
    matrix = severity_matrix(accidents, levels)
    cols = [f"severity_{lv}" for lv in levels]
    if rank_by == "count":
        return matrix.orderBy(F.desc("total_count"), F.asc("City")).limit(k)
    if rank_by == "row_sum":
        ranked = matrix.withColumn("row_sum", F.round(row_sum(cols), 6))
        return ranked.orderBy(F.desc("row_sum"), F.asc("City")).limit(k)
    raise ValueError(f"rank_by must be 'count' or 'row_sum', not {rank_by!r}")


def city_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity percentage matrix for the 10 cities with the most accidents."""
    return city_severity_matrix_of(read_accidents(spark, tables_dir))


def city_severity_matrix_by_row_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity matrix for the 10 cities with the largest percentage row sum."""
    return city_severity_matrix_of(read_accidents(spark, tables_dir), rank_by="row_sum")


# -- SQL stating each result ------------------------------------------------------


def _top_k_sql(key: str, k: int) -> str:
    return (
        f"SELECT {key}, count(*) AS count FROM accidents GROUP BY {key} "
        f"ORDER BY count DESC, {key} ASC NULLS LAST LIMIT {k}"
    )


TOP_CITIES_SQL = _top_k_sql("City", 20)
TOP_STREETS_SQL = _top_k_sql("Street", 20)
TOP_WEATHER_SQL = _top_k_sql("Weather_Condition", 30)
TOP_WEATHER_KNOWN_SQL = (
    f"SELECT * FROM ({TOP_WEATHER_SQL}) AS top WHERE Weather_Condition IS NOT NULL"
)

HOURLY_SQL = f"""
SELECT CAST(hour({wall_clock_sql('Start_Time')}) AS INTEGER) AS Hour, count(*) AS count
FROM accidents GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

DAY_NIGHT_SQL = """
WITH c AS (
  SELECT CASE WHEN Civil_Twilight = 'Day' THEN 'Day' ELSE 'Night' END AS Day_Night, count(*) AS count
  FROM accidents GROUP BY 1
)
SELECT Day_Night, count, count / (SELECT sum(count) FROM c) AS share,
       printf('%.1f%%', round_even(count / (SELECT sum(count) FROM c) * 100, 1)) AS label
FROM c
"""

SEVERITY_SHARE_SQL = """
SELECT Severity, count(*) AS count, count(*) / (SELECT count(*) FROM accidents) AS share
FROM accidents GROUP BY Severity
"""

CITY_SEVERITY_SHARE_SQL = """
WITH pairs AS (
  SELECT City, Severity, count(*) AS severity_count FROM accidents
  WHERE City IS NOT NULL GROUP BY City, Severity
), totals AS (
  SELECT City, count(*) AS total_count FROM accidents WHERE City IS NOT NULL GROUP BY City
)
SELECT p.City, p.Severity, p.severity_count, t.total_count,
       p.severity_count / t.total_count * 100 AS percentage
FROM pairs p JOIN totals t ON p.City = t.City
"""

_MATRIX_SQL = f"""
WITH share AS ({CITY_SEVERITY_SHARE_SQL}),
matrix AS (
  SELECT City, max(total_count) AS total_count,
         coalesce(sum(CASE WHEN Severity = 1 THEN percentage END), 0) AS severity_1,
         coalesce(sum(CASE WHEN Severity = 2 THEN percentage END), 0) AS severity_2,
         coalesce(sum(CASE WHEN Severity = 3 THEN percentage END), 0) AS severity_3,
         coalesce(sum(CASE WHEN Severity = 4 THEN percentage END), 0) AS severity_4
  FROM share GROUP BY City
)
"""

CITY_SEVERITY_MATRIX_SQL = _MATRIX_SQL + """
SELECT * FROM matrix ORDER BY total_count DESC, City ASC LIMIT 10
"""

CITY_SEVERITY_MATRIX_BY_ROW_SUM_SQL = _MATRIX_SQL + """
SELECT *, round(severity_1 + severity_2 + severity_3 + severity_4, 6) AS row_sum
FROM matrix ORDER BY row_sum DESC, City ASC LIMIT 10
"""
