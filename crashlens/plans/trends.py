"""Accident trends over calendar time: daily, monthly and yearly counts.

Start times are parsed as zone-free wall-clock times; rows whose start time
does not parse are left out of the day and year series (and form the NULL
month of the monthly series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import wall_clock, year_month
from crashlens.operators import count_by
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.tables import read_accidents


def daily_moving_average_of(accidents: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily counts from the first to the last day present, gaps as 0, with a trailing mean.

    ``avg_7d`` is the mean over the day and the ``window_days - 1`` days
    before it that lie in the range. Instead of a window over all days
    (which Spark would run in one task), each day's count is spread to
    itself and the following days and summed per target day: a grouped
    aggregate that stays distributed. The calendar comes from the first and
    last day, so missing days appear with count 0.
    """
    days = accidents.select(F.to_date(wall_clock("Start_Time")).alias("day")).where(F.col("day").isNotNull())
    daily = days.groupBy("day").agg(F.count(F.lit(1)).alias("count"))
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"), "first")
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("day"),
        F.col("count").alias("contrib"),
    )
    trailing = spread.groupBy("day").agg(F.sum("contrib").alias("window_sum"))
    span = F.least(F.lit(window_days), F.datediff("day", "first") + F.lit(1))
    return (
        calendar.join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            (F.coalesce("window_sum", F.lit(0)) / span).cast("double").alias("avg_7d"),
        )
    )


def monthly_counts_of(accidents: DataFrame) -> DataFrame:
    """Rows per ``yyyy-MM`` month of the start time; unparsed times form the NULL month."""
    return count_by(accidents.select(year_month(wall_clock("Start_Time")).alias("month")), "month")


def _city_years(accidents: DataFrame) -> DataFrame:
    start = wall_clock("Start_Time")
    known = accidents.select("City", F.year(start).alias("year")).where(
        F.col("City").isNotNull() & F.col("year").isNotNull()
    )
    return count_by(known, ["City", "year"])


def _previous_year(col: str, year_col: str = "year"):
    """``col`` of the same city's row for ``year - 1``, NULL when that year has no row.

    Each city has one row per year, so the previous row in year order is the
    year before exactly when the years are consecutive.
    """
    w = Window.partitionBy("City").orderBy(year_col)
    return F.when(F.lag(year_col).over(w) == F.col(year_col) - 1, F.lag(col).over(w))


def yearly_city_counts_of(accidents: DataFrame) -> DataFrame:
    """Rows per (City, year) with the same city's count in the previous year."""
    counts = _city_years(accidents)
    return counts.select("City", "year", "count", _previous_year("count").alias("prev_count"))


def yearly_city_rank_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """Each year's top ``k`` cities with their rank and previous year's rank.

    Ranks are taken over every city of a year (count descending, ties by
    name), so a city's previous rank is known even when it was outside the
    top ``k`` that year.
    """
    counts = _city_years(accidents)
    by_year = Window.partitionBy("year").orderBy(F.desc("count"), F.asc("City"))
    ranked = counts.withColumn("rank", F.row_number().over(by_year).cast("int"))
    with_prev = ranked.withColumn("prev_rank", _previous_year("rank").cast("int"))
    return with_prev.where(F.col("rank") <= k).select("year", "City", "count", "rank", "prev_rank")


def daily_counts_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accident counts with a trailing seven-day mean."""
    return daily_moving_average_of(read_accidents(spark, tables_dir))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts per calendar month."""
    return monthly_counts_of(read_accidents(spark, tables_dir))


def yearly_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts per city and year with the previous year's count."""
    return yearly_city_counts_of(read_accidents(spark, tables_dir))


def yearly_city_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top 20 cities with their previous year's rank."""
    return yearly_city_rank_of(read_accidents(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

_START = wall_clock_sql("Start_Time")

DAILY_COUNTS_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT CAST({_START} AS DATE) AS day FROM accidents),
daily AS (SELECT day, count(*) AS count FROM d WHERE day IS NOT NULL GROUP BY day),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily
),
filled AS (SELECT cal.day, coalesce(daily.count, 0) AS count FROM cal LEFT JOIN daily USING (day))
SELECT day, CAST(count AS BIGINT) AS count,
       avg(count) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

MONTHLY_COUNTS_SQL = f"""
SELECT strftime({_START}, '%Y-%m') AS month, count(*) AS count FROM accidents GROUP BY 1
"""

_CITY_YEARS_SQL = f"""
WITH cy AS (
  SELECT City, CAST(year({_START}) AS INTEGER) AS year, count(*) AS count FROM accidents
  WHERE City IS NOT NULL AND {_START} IS NOT NULL GROUP BY 1, 2
)
"""

YEARLY_CITY_COUNTS_SQL = _CITY_YEARS_SQL + """
SELECT c.City, c.year, c.count, p.count AS prev_count
FROM cy c LEFT JOIN cy p ON p.City = c.City AND p.year = c.year - 1
"""

YEARLY_CITY_RANK_SQL = _CITY_YEARS_SQL + """
, r AS (
  SELECT City, year, count,
         CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, City ASC) AS INTEGER) AS rank
  FROM cy
)
SELECT c.year, c.City, c.count, c.rank, p.rank AS prev_rank
FROM r c LEFT JOIN r p ON p.City = c.City AND p.year = c.year - 1
WHERE c.rank <= 20
"""
