"""Breakdowns aimed at road-safety policy: where severe accidents concentrate and when.

These complement the dashboard reports with views that keep namesake cities
apart, combine road features, cross weather with time of day and follow
severity shares across years. All are single grouped aggregates over the raw
accident table (partial aggregate before the shuffle), with a window only
over the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import hour_of_day, ratio, street_key, wall_clock
from crashlens.operators import count_by, severe_flag, share_within, top_k_per_group
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.schemas import ROAD_FEATURES
from crashlens.sources.tables import read_accidents

SEVERITY_LEVELS = (1, 2, 3, 4)


def city_state_matrix_of(accidents: DataFrame, k: int = 10, levels: Sequence[int] = SEVERITY_LEVELS) -> DataFrame:
    """Severity percentage matrix for the ``k`` (City, State) pairs with most accidents.

    Like the city matrix, but namesake cities of different states stay
    apart. NULL cities are left out; NULL severities count in the total only.
    """
    known = accidents.select("City", "State", "Severity").where(F.col("City").isNotNull())
    counts = known.groupBy("City", "State").agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.col("Severity") == F.lit(lv)).alias(f"n_{lv}") for lv in levels],
    )
    matrix = counts.select(
        "City",
        "State",
        "total_count",
        *[ratio(F.col(f"n_{lv}"), F.col("total_count"), 100.0).alias(f"severity_{lv}") for lv in levels],
    )
    return matrix.orderBy(F.desc("total_count"), F.asc("City"), F.asc_nulls_last("State")).limit(k)


def road_layout_severity_of(accidents: DataFrame, min_rows: int = 1) -> DataFrame:
    """Rows and severe share per combination of the six road features.

    ``layout`` names the features present, joined by ``+`` in column order,
    or ``none``. Layouts with fewer than ``min_rows`` rows are left out.
    """
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(c)) for c in ROAD_FEATURES])
    )
    layout = F.when(F.size(names) == 0, F.lit("none")).otherwise(F.array_join(names, "+"))
    grouped = accidents.select(layout.alias("layout"), severe_flag("Severity").alias("_severe")).groupBy(
        "layout"
    ).agg(F.count(F.lit(1)).alias("count"), F.sum("_severe").cast("bigint").alias("severe_count"))
    return grouped.where(F.col("count") >= min_rows).withColumn(
        "severe_share", ratio("severe_count", "count")
    )


def weather_hour_severity_of(accidents: DataFrame, min_rows: int = 1) -> DataFrame:
    """Severe share per (weather condition, hour of start time), for groups of at least ``min_rows``."""
    keyed = accidents.select(
        "Weather_Condition",
        hour_of_day(wall_clock("Start_Time")).alias("Hour"),
        severe_flag("Severity").alias("_severe"),
    )
    grouped = keyed.groupBy("Weather_Condition", "Hour").agg(
        F.count(F.lit(1)).alias("count"), F.sum("_severe").cast("bigint").alias("severe_count")
    )
    return grouped.where(F.col("count") >= min_rows).withColumn(
        "severe_share", ratio("severe_count", "count")
    )


def yearly_severity_share_of(accidents: DataFrame) -> DataFrame:
    """Each year's severity levels with their count and percentage of the year's accidents.

    Rows whose start time does not parse are left out.
    """
    years = accidents.select(F.year(wall_clock("Start_Time")).alias("year"), "Severity").where(
        F.col("year").isNotNull()
    )
    return share_within(years, "year", "Severity").select(
        "year", "Severity", "severity_count", "total_count", "percentage"
    )


def city_state_street_hotspots_of(accidents: DataFrame, k: int = 5) -> DataFrame:
    """Each (City, State)'s ``k`` tidied street names with most accidents, ranked 1..k.

    Street names are trimmed, single-spaced and lower-cased so spelling
    variants of one street count together; NULL or blank streets are left
    out, as are NULL cities.
    """
    keyed = accidents.select("City", "State", street_key("Street").alias("street_key")).where(
        F.col("City").isNotNull() & F.col("street_key").isNotNull()
    )
    counts = count_by(keyed, ["City", "State", "street_key"])
    ranked = top_k_per_group(counts, ["City", "State"], [F.desc("count"), F.asc("street_key")], k)
    return ranked.select("City", "State", "street_key", "count", F.col("rank").cast("int"))


def description_terms(description="Description", min_length: int = 1):
    """Distinct lower-cased words (runs of letters) of a description, ``min_length`` letters or more."""
    words = F.split(F.lower(F.col(description)), r"[^\p{L}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= F.lit(min_length)))


def description_term_severity_of(accidents: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per description word: rows mentioning it, severe rows, severe share and lift.

    Every word of every whole description counts once per row. Words are
    counted with a partial aggregate inside each task, so the shuffle
    carries one row per distinct word per task, however long the texts are.
    Lift is the word's severe share over the severe share of all rows
    (NULL when no row is severe); words in fewer than ``min_rows`` rows are
    left out.
    """
    rows = accidents.select(description_terms().alias("_terms"), severe_flag("Severity").alias("_severe"))
    overall = rows.agg(ratio(F.sum("_severe"), F.count(F.lit(1)))).scalar()
    per_term = (
        rows.select(F.explode("_terms").alias("term"), "_severe")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("_severe").cast("bigint").alias("severe_count"))
        .where(F.col("count") >= F.lit(min_rows))
    )
    share = ratio("severe_count", "count")
    return per_term.select(
        "term",
        "count",
        "severe_count",
        share.alias("severe_share"),
        F.when(overall != F.lit(0.0), share / overall).alias("lift"),
    )


def description_term_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of accident descriptions with the severe share and lift of the rows mentioning them."""
    return description_term_severity_of(read_accidents(spark, tables_dir))


def city_state_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity matrix for the 10 (city, state) pairs with the most accidents."""
    return city_state_matrix_of(read_accidents(spark, tables_dir))


def road_layout_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per combination of road features."""
    return road_layout_severity_of(read_accidents(spark, tables_dir))


def weather_hour_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share per weather condition and hour of day."""
    return weather_hour_severity_of(read_accidents(spark, tables_dir))


def yearly_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity percentages within each year."""
    return yearly_severity_share_of(read_accidents(spark, tables_dir))


def city_state_street_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's five busiest streets, namesake cities apart and street spellings merged."""
    return city_state_street_hotspots_of(read_accidents(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

_START = wall_clock_sql("Start_Time")
_SEVERE = "CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END"

CITY_STATE_SEVERITY_MATRIX_SQL = """
WITH c AS (
  SELECT City, State, count(*) AS total_count,
         count(*) FILTER (WHERE Severity = 1) AS n1, count(*) FILTER (WHERE Severity = 2) AS n2,
         count(*) FILTER (WHERE Severity = 3) AS n3, count(*) FILTER (WHERE Severity = 4) AS n4
  FROM accidents WHERE City IS NOT NULL GROUP BY City, State
)
SELECT City, State, total_count, n1 / total_count * 100 AS severity_1, n2 / total_count * 100 AS severity_2,
       n3 / total_count * 100 AS severity_3, n4 / total_count * 100 AS severity_4
FROM c ORDER BY total_count DESC, City ASC, State ASC NULLS LAST LIMIT 10
"""

ROAD_LAYOUT_SEVERITY_SQL = (
    "WITH l AS (SELECT coalesce(nullif(concat_ws('+', "
    + ", ".join(f"CASE WHEN coalesce({c}, false) THEN '{c}' END" for c in ROAD_FEATURES)
    + f"), ''), 'none') AS layout, {_SEVERE} AS severe FROM accidents)\n"
    "SELECT layout, count(*) AS count, CAST(sum(severe) AS BIGINT) AS severe_count, "
    "sum(severe) / count(*) AS severe_share FROM l GROUP BY layout"
)

WEATHER_HOUR_SEVERITY_SQL = f"""
WITH w AS (
  SELECT Weather_Condition, CAST(hour({_START}) AS INTEGER) AS Hour, {_SEVERE} AS severe FROM accidents
)
SELECT Weather_Condition, Hour, count(*) AS count, CAST(sum(severe) AS BIGINT) AS severe_count,
       sum(severe) / count(*) AS severe_share
FROM w GROUP BY Weather_Condition, Hour
"""

YEARLY_SEVERITY_SHARE_SQL = f"""
WITH y AS (SELECT CAST(year({_START}) AS INTEGER) AS year, Severity FROM accidents WHERE {_START} IS NOT NULL),
p AS (SELECT year, Severity, count(*) AS severity_count FROM y GROUP BY year, Severity)
SELECT year, Severity, severity_count, CAST(sum(severity_count) OVER (PARTITION BY year) AS BIGINT) AS total_count,
       severity_count / sum(severity_count) OVER (PARTITION BY year) * 100 AS percentage
FROM p
"""

CITY_STATE_STREET_HOTSPOTS_SQL = """
WITH k AS (
  SELECT City, State,
         lower(regexp_replace(regexp_replace(Street, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS street_key
  FROM accidents
), c AS (
  SELECT City, State, street_key, count(*) AS count FROM k
  WHERE City IS NOT NULL AND street_key IS NOT NULL AND street_key <> '' GROUP BY 1, 2, 3
)
SELECT City, State, street_key, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY City, State ORDER BY count DESC, street_key ASC) AS rank FROM c
) WHERE rank <= 5
"""

DESCRIPTION_TERM_SEVERITY_SQL = f"""
WITH r AS (
  SELECT list_distinct(list_filter(regexp_split_to_array(lower(Description), '[^\\p{{L}}]+'),
                                   lambda w: length(w) >= 1)) AS terms,
         {_SEVERE} AS severe
  FROM accidents
), base AS (SELECT sum(severe) / count(*) AS rate FROM r),
t AS (SELECT unnest(terms) AS term, severe FROM r)
SELECT term, count(*) AS count, CAST(sum(severe) AS BIGINT) AS severe_count,
       sum(severe) / count(*) AS severe_share,
       CASE WHEN (SELECT rate FROM base) <> 0 THEN sum(severe) / count(*) / (SELECT rate FROM base) END AS lift
FROM t GROUP BY term
"""
