"""Where, when and under which conditions accidents happen.

Breakdowns by area (state, county, city, postal area, map cell), by time
(hour, weekday), by conditions (weather, daylight, visibility, road
features) and by severity. Every one is a grouped count over the raw table,
planned as a partial aggregate before the shuffle; rankings keep sort and
limit adjacent so each task forwards only its own top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import (
    day_night,
    hour_of_day,
    iso_weekday,
    level_label,
    minutes_between,
    percent_label,
    ratio,
    street_key,
    wall_clock,
    zip5,
)
from crashlens.operators import (
    count_by,
    severe_share,
    share_of_total,
    share_within,
    top_k_counts,
    top_k_per_group,
)
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.schemas import ROAD_FEATURES
from crashlens.sources.tables import read_accidents

# -- areas ------------------------------------------------------------------


def state_counts_of(accidents: DataFrame) -> DataFrame:
    """Rows per state."""
    return count_by(accidents.select("State"), "State")


def top_counties_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (State, County) pairs with most rows, ties by State then County."""
    return top_k_counts(accidents.select("State", "County"), ["State", "County"], k).select(
        "State", "County", "count"
    )


def top_city_state_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (City, State) pairs with most rows: namesake cities stay apart."""
    return top_k_counts(accidents.select("City", "State"), ["City", "State"], k)


def top_streets_by_city_of(accidents: DataFrame, k: int = 5) -> DataFrame:
    """Each non-NULL city's ``k`` streets with most rows, ranked 1..k, ties by street."""
    counts = count_by(accidents.select("City", "Street").where(F.col("City").isNotNull()), ["City", "Street"])
    ranked = top_k_per_group(counts, "City", [F.desc("count"), F.asc_nulls_last("Street")], k)
    return ranked.select("City", "Street", "count", F.col("rank").cast("int"))


def top_streets_normalized_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tidied street names (trimmed, single-spaced, lower case) with most rows."""
    keys = accidents.select(street_key("Street").alias("street_key"))
    return top_k_counts(keys, "street_key", k)


def top_zipcodes_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` five-digit postal areas with most rows; malformed codes form the NULL group."""
    return top_k_counts(accidents.select(zip5("Zipcode").alias("zip5")), "zip5", k)


def state_city_rollup_of(accidents: DataFrame) -> DataFrame:
    """Counts per (State, City), per State and overall, labelled by level."""
    rolled = accidents.select("State", "City").rollup("State", "City").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "State", "City", "count")


def hotspot_cells_of(accidents: DataFrame, k: int = 50, cell: float = 0.01) -> DataFrame:
    """The ``k`` map cells with most rows and each cell's most frequent city.

    Rows are first counted per (cell, city); the cell total and its top city
    (largest count, ties by name) then come from one more aggregate over
    those counts, so a city holding a third of all rows adds one row per
    cell, not one per accident.
    """
    scale = 1.0 / cell
    cells = accidents.select(
        (F.floor(F.col("Start_Lat") * F.lit(scale)) / F.lit(scale)).alias("cell_lat"),
        (F.floor(F.col("Start_Lng") * F.lit(scale)) / F.lit(scale)).alias("cell_lng"),
        "City",
    )
    per_city = cells.groupBy("cell_lat", "cell_lng", "City").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.when(F.col("City").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("City")))
    per_cell = per_city.groupBy("cell_lat", "cell_lng").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.min_by("City", rank_key).alias("top_city"),
    )
    return per_cell.orderBy(F.desc("count"), F.asc("cell_lat"), F.asc("cell_lng")).limit(k)


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts per state."""
    return state_counts_of(read_accidents(spark, tables_dir))


def top_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 counties (with their state) with the most accidents."""
    return top_counties_of(read_accidents(spark, tables_dir))


def top_city_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 (city, state) pairs with the most accidents."""
    return top_city_state_of(read_accidents(spark, tables_dir))


def top_streets_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's five streets with the most accidents."""
    return top_streets_by_city_of(read_accidents(spark, tables_dir))


def top_streets_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 tidied street names with the most accidents."""
    return top_streets_normalized_of(read_accidents(spark, tables_dir))


def top_zipcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 five-digit postal areas with the most accidents."""
    return top_zipcodes_of(read_accidents(spark, tables_dir))


def state_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, state and grand-total accident counts in one table."""
    return state_city_rollup_of(read_accidents(spark, tables_dir))


def hotspot_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 busiest 0.01-degree map cells with their most frequent city."""
    return hotspot_cells_of(read_accidents(spark, tables_dir))


# -- severity within groups -------------------------------------------------


def _share_within(df: DataFrame, group: str) -> DataFrame:
    return share_within(df, group, "Severity").select(
        group, "Severity", "severity_count", "total_count", "percentage"
    )


def state_severity_share_of(accidents: DataFrame) -> DataFrame:
    """Per state, each severity level's count and percentage of the state's rows."""
    return _share_within(accidents.select("State", "Severity"), "State")


def weather_severity_share_of(accidents: DataFrame) -> DataFrame:
    """Per weather condition (NULL a condition), each severity level's count and percentage."""
    return _share_within(accidents.select("Weather_Condition", "Severity"), "Weather_Condition")


def day_night_severity_share_of(accidents: DataFrame) -> DataFrame:
    """Severity percentages within day and within night accidents."""
    return _share_within(
        accidents.select(day_night("Civil_Twilight").alias("Day_Night"), "Severity"), "Day_Night"
    )


def severity_labels_of(accidents: DataFrame) -> DataFrame:
    """Severity counts and shares with the percentage and level labels of the charts."""
    shares = share_of_total(count_by(accidents.select("Severity"), "Severity"))
    percent = F.col("share") * F.lit(100.0)
    return shares.select(
        "Severity",
        "count",
        "share",
        percent.alias("percent"),
        percent_label(percent).alias("percent_label"),
        level_label("Severity").alias("level_label"),
    )


def weather_lift_of(accidents: DataFrame, min_rows: int = 100) -> DataFrame:
    """Severe share per weather condition and its lift over the overall severe rate."""
    per_weather = severe_share(accidents.select("Weather_Condition", "Severity"), "Weather_Condition")
    overall = per_weather.agg(ratio(F.sum("severe_count"), F.sum("count"))).scalar()
    return per_weather.where(
        F.col("Weather_Condition").isNotNull() & (F.col("count") >= F.lit(min_rows))
    ).select(
        "Weather_Condition",
        "count",
        "severe_count",
        "severe_share",
        F.when(overall != F.lit(0.0), F.col("severe_share") / overall).alias("lift"),
    )


def road_feature_severity_of(accidents: DataFrame) -> DataFrame:
    """Per road feature and its presence, the rows and share of severe accidents.

    The six boolean columns are unpivoted to (feature, present) rows inside
    each task and aggregated there before one shuffle of at most twelve
    groups per task.
    """
    long = accidents.select("Severity", *ROAD_FEATURES).unpivot(
        ["Severity"], ROAD_FEATURES, "feature", "present"
    )
    return severe_share(long.where(F.col("present").isNotNull()), ["feature", "present"])


# Visibility bands in miles: name and exclusive upper bound, in order.
VISIBILITY_BANDS = [("under_1", 1.0), ("1_3", 3.0), ("3_5", 5.0), ("5_10", 10.0)]


def visibility_band(col: str = "Visibility_mi"):
    """Band name of a visibility in miles; ``unknown`` for NULL or NaN."""
    c = F.col(col)
    expr = F.when(c.isNull() | F.isnan(c), F.lit("unknown"))
    for name, upper in VISIBILITY_BANDS:
        expr = expr.when(c < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit("10_plus"))


def visibility_band_severity_of(accidents: DataFrame) -> DataFrame:
    """Rows and severe share per visibility band."""
    banded = accidents.select(visibility_band().alias("band"), "Severity")
    return severe_share(banded, "band")


def durations(accidents: DataFrame) -> DataFrame:
    """Severity and wall-clock duration in minutes of rows whose times parse and do not go backwards."""
    start, end = wall_clock("Start_Time"), wall_clock("End_Time")
    timed = accidents.select("Severity", start.alias("start"), end.alias("end"))
    return timed.where(F.col("end") >= F.col("start")).select(
        "Severity", minutes_between("start", "end").alias("duration_min")
    )


def duration_by_severity_of(accidents: DataFrame) -> DataFrame:
    """Count, mean, min and max blocking duration per severity level."""
    return durations(accidents).groupBy("Severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration_min").alias("mean_min"),
        F.min("duration_min").alias("min_min"),
        F.max("duration_min").alias("max_min"),
    )


def hourly_severity_of(accidents: DataFrame) -> DataFrame:
    """Rows per (hour of start time, severity), NULLs being values."""
    hours = accidents.select(hour_of_day(wall_clock("Start_Time")).alias("Hour"), "Severity")
    return count_by(hours, ["Hour", "Severity"])


def weekday_hour_of(accidents: DataFrame) -> DataFrame:
    """Rows per (ISO weekday, hour) of the start time."""
    start = wall_clock("Start_Time")
    return count_by(
        accidents.select(iso_weekday(start).alias("weekday"), hour_of_day(start).alias("Hour")),
        ["weekday", "Hour"],
    )


def state_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity percentages within each state."""
    return state_severity_share_of(read_accidents(spark, tables_dir))


def weather_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity percentages within each weather condition."""
    return weather_severity_share_of(read_accidents(spark, tables_dir))


def day_night_severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity percentages within day and night accidents."""
    return day_night_severity_share_of(read_accidents(spark, tables_dir))


def severity_share_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity shares with chart labels."""
    return severity_labels_of(read_accidents(spark, tables_dir))


def weather_severity_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift of the severe-accident rate per weather condition."""
    return weather_lift_of(read_accidents(spark, tables_dir))


def road_feature_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share with and without each road feature."""
    return road_feature_severity_of(read_accidents(spark, tables_dir))


def visibility_band_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and severe share per visibility band."""
    return visibility_band_severity_of(read_accidents(spark, tables_dir))


def duration_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocking-duration statistics per severity level."""
    return duration_by_severity_of(read_accidents(spark, tables_dir))


def hourly_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts by hour of day and severity."""
    return hourly_severity_of(read_accidents(spark, tables_dir))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident counts by weekday and hour."""
    return weekday_hour_of(read_accidents(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

_START = wall_clock_sql("Start_Time")
_END = wall_clock_sql("End_Time")

STATE_COUNTS_SQL = "SELECT State, count(*) AS count FROM accidents GROUP BY State"

TOP_COUNTIES_SQL = """
SELECT State, County, count(*) AS count FROM accidents GROUP BY State, County
ORDER BY count DESC, State ASC NULLS LAST, County ASC NULLS LAST LIMIT 20
"""

TOP_CITY_STATE_SQL = """
SELECT City, State, count(*) AS count FROM accidents GROUP BY City, State
ORDER BY count DESC, City ASC NULLS LAST, State ASC NULLS LAST LIMIT 20
"""

TOP_STREETS_BY_CITY_SQL = """
SELECT City, Street, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT City, Street, count,
         row_number() OVER (PARTITION BY City ORDER BY count DESC, Street ASC NULLS LAST) AS rank
  FROM (SELECT City, Street, count(*) AS count FROM accidents WHERE City IS NOT NULL GROUP BY City, Street)
) WHERE rank <= 5
"""

TOP_STREETS_NORMALIZED_SQL = """
WITH k AS (
  SELECT lower(regexp_replace(regexp_replace(Street, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS t
  FROM accidents
)
SELECT CASE WHEN t <> '' THEN t END AS street_key, count(*) AS count FROM k GROUP BY 1
ORDER BY count DESC, street_key ASC NULLS LAST LIMIT 20
"""

TOP_ZIPCODES_SQL = """
SELECT CASE WHEN regexp_full_match(substr(Zipcode, 1, 5), '[0-9]{5}') THEN substr(Zipcode, 1, 5) END AS zip5,
       count(*) AS count
FROM accidents GROUP BY 1 ORDER BY count DESC, zip5 ASC NULLS LAST LIMIT 20
"""

STATE_CITY_ROLLUP_SQL = """
SELECT 'city' AS level, State, City, count(*) AS count FROM accidents GROUP BY State, City
UNION ALL SELECT 'state', State, NULL, count(*) FROM accidents GROUP BY State
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM accidents
"""

HOTSPOT_GRID_CELLS_SQL = """
WITH per_city AS (
  SELECT floor(Start_Lat * 100.0) / 100.0 AS cell_lat, floor(Start_Lng * 100.0) / 100.0 AS cell_lng,
         City, count(*) AS n
  FROM accidents GROUP BY 1, 2, 3
), cells AS (
  SELECT cell_lat, cell_lng, sum(n) AS count FROM per_city GROUP BY 1, 2
), tops AS (
  SELECT cell_lat, cell_lng, City AS top_city,
         row_number() OVER (PARTITION BY cell_lat, cell_lng ORDER BY n DESC, City ASC) AS rn
  FROM per_city WHERE City IS NOT NULL
)
SELECT c.cell_lat, c.cell_lng, CAST(c.count AS BIGINT) AS count, t.top_city
FROM cells c LEFT JOIN tops t ON c.cell_lat = t.cell_lat AND c.cell_lng = t.cell_lng AND t.rn = 1
ORDER BY count DESC, cell_lat ASC, cell_lng ASC LIMIT 50
"""


def _share_within_sql(group_expr: str, group: str) -> str:
    return f"""
WITH g AS (SELECT {group_expr} AS {group}, Severity FROM accidents),
pairs AS (SELECT {group}, Severity, count(*) AS severity_count FROM g GROUP BY {group}, Severity)
SELECT {group}, Severity, severity_count,
       CAST(sum(severity_count) OVER (PARTITION BY {group}) AS BIGINT) AS total_count,
       severity_count / sum(severity_count) OVER (PARTITION BY {group}) * 100 AS percentage
FROM pairs
"""


STATE_SEVERITY_SHARE_SQL = _share_within_sql("State", "State")
WEATHER_SEVERITY_SHARE_SQL = _share_within_sql("Weather_Condition", "Weather_Condition")
DAY_NIGHT_SEVERITY_SHARE_SQL = _share_within_sql(
    "CASE WHEN Civil_Twilight = 'Day' THEN 'Day' ELSE 'Night' END", "Day_Night"
)

SEVERITY_SHARE_LABELS_SQL = """
WITH c AS (SELECT Severity, count(*) AS count FROM accidents GROUP BY Severity),
s AS (SELECT Severity, count, count / (SELECT sum(count) FROM c) AS share FROM c)
SELECT Severity, count, share, share * 100 AS percent,
       printf('%.1f%%', round_even(share * 100, 1)) AS percent_label,
       CASE WHEN Severity IS NOT NULL THEN 'Severity ' || Severity END AS level_label
FROM s
"""

WEATHER_SEVERITY_LIFT_SQL = """
WITH w AS (
  SELECT Weather_Condition, count(*) AS count,
         CAST(sum(CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END) AS BIGINT) AS severe_count
  FROM accidents GROUP BY Weather_Condition
), base AS (SELECT sum(severe_count) / sum(count) AS rate FROM w)
SELECT Weather_Condition, count, severe_count, severe_count / count AS severe_share,
       CASE WHEN (SELECT rate FROM base) <> 0 THEN severe_count / count / (SELECT rate FROM base) END AS lift
FROM w WHERE Weather_Condition IS NOT NULL AND count >= 100
"""

ROAD_FEATURE_SEVERITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, {f} AS present, count(*) AS count,
       CAST(sum(CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END) AS BIGINT) AS severe_count,
       sum(CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END) / count(*) AS severe_share
FROM accidents WHERE {f} IS NOT NULL GROUP BY {f}"""
    for f in ROAD_FEATURES
)

VISIBILITY_BAND_SEVERITY_SQL = """
WITH b AS (
  SELECT CASE WHEN Visibility_mi IS NULL OR isnan(Visibility_mi) THEN 'unknown'
              WHEN Visibility_mi < 1 THEN 'under_1' WHEN Visibility_mi < 3 THEN '1_3'
              WHEN Visibility_mi < 5 THEN '3_5' WHEN Visibility_mi < 10 THEN '5_10'
              ELSE '10_plus' END AS band, Severity
  FROM accidents
)
SELECT band, count(*) AS count,
       CAST(sum(CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END) AS BIGINT) AS severe_count,
       sum(CASE WHEN Severity IN (3, 4) THEN 1 ELSE 0 END) / count(*) AS severe_share
FROM b GROUP BY band
"""

DURATION_BY_SEVERITY_SQL = f"""
WITH t AS (SELECT Severity, {_START} AS s, {_END} AS e FROM accidents),
d AS (SELECT Severity, epoch_us(e - s) / 60000000.0 AS duration_min FROM t WHERE e >= s)
SELECT Severity, count(*) AS n, avg(duration_min) AS mean_min, min(duration_min) AS min_min,
       max(duration_min) AS max_min
FROM d GROUP BY Severity
"""

HOURLY_SEVERITY_COUNTS_SQL = f"""
SELECT CAST(hour({_START}) AS INTEGER) AS Hour, Severity, count(*) AS count
FROM accidents GROUP BY 1, 2
"""

WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT CAST(isodow({_START}) AS INTEGER) AS weekday, CAST(hour({_START}) AS INTEGER) AS Hour,
       count(*) AS count
FROM accidents GROUP BY 1, 2
"""
