"""Weather at the moment of each accident, missing values taken from the station's latest observation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.numbers import is_missing
from crashlens.functions.time import wall_clock, wall_micros
from crashlens.plans.sql import wall_clock_sql
from crashlens.session import stored
from crashlens.sources.tables import read_accidents

WEATHER = ("Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Direction", "Wind_Speed_mph", "Precipitation_in", "Weather_Condition")
HOUR_MICROS = 3_600_000_000


def weather_completed(accidents: DataFrame, hours: int = 6) -> DataFrame:
    """``ID`` and the weather columns of every row, each missing value filled by itself.

    A value comes from the latest observation that holds one at the row's
    ``Airport_Code``, no later than its start and at most ``hours`` before it.
    Of several at that time the smallest counts. Filled values are no
    observations. A row without station or start time keeps its gaps.

    Accidents with gaps and observations of a station are put in order of time
    together, and each accident takes the last values before it. They meet in
    slices of four times ``hours``, so a station is spread over as many tasks
    as it has slices. An observation is also in the next slice if it can still
    complete accidents there. Other accidents stay where they are.
    """
    span = hours * HOUR_MICROS
    known = [F.when(~is_missing(name, accidents.schema[name].dataType), F.col(name)).alias(name) for name in WEATHER]
    rows = stored(accidents.select(
        "ID", "Airport_Code", *known,
        wall_micros(wall_clock("Start_Time")).alias("start"), wall_micros(wall_clock("Weather_Timestamp")).alias("seen")), "weather_rows")

    def slice_of(moment: Column) -> Column:
        return F.floor(moment / (4 * span)).cast("long")

    at, values = F.col("at"), [F.min(name).alias(name) for name in WEATHER]
    observed = rows.where("Airport_Code IS NOT NULL AND seen IS NOT NULL").groupBy("Airport_Code", F.col("seen").alias("at")).agg(*values)
    observed = observed.withColumn("slice", F.explode(F.sequence(slice_of(at), slice_of(at + span))))
    gaps = " OR ".join(f"{name} IS NULL" for name in WEATHER)
    needy = F.expr(f"Airport_Code IS NOT NULL AND start IS NOT NULL AND ({gaps})")
    waiting = rows.where(needy).select("Airport_Code", F.col("start").alias("at"), F.struct("ID", *WEATHER).alias("accident"))

    both = observed.unionByName(waiting.withColumn("slice", slice_of(at)), allowMissingColumns=True)
    # Rows take far more room sorted than sent. With a number given, Spark does not merge partitions by the size sent.
    both = both.repartition(int(accidents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "Airport_Code", "slice")
    # Ordered by time alone, the window holds the observations of the same moment too.
    earlier = Window.partitionBy("Airport_Code", "slice").orderBy("at")
    latest = [F.last(name, ignorenulls=True).over(earlier).alias(name) for name in WEATHER]
    times = [F.last(F.when(F.col(name).isNotNull(), at), ignorenulls=True).over(earlier).alias(f"{name}_at") for name in WEATHER]
    found = both.select("accident", "at", *latest, *times).where("accident IS NOT NULL")
    filled = [F.coalesce(f"accident.{name}", F.when(at - F.col(f"{name}_at") <= span, F.col(name))).alias(name) for name in WEATHER]
    return rows.where(~needy).select("ID", *WEATHER).unionByName(found.select("accident.ID", *filled))


def weather_at_accident_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accident's weather with gaps filled from its weather station, to study causes on real values."""
    return weather_completed(read_accidents(spark, tables_dir))


# -- SQL stating the result -------------------------------------------------------

_TEXTS = ("Wind_Direction", "Weather_Condition")


def _value_sql(name: str) -> str:
    return name if name in _TEXTS else f"CASE WHEN NOT isnan({name}) THEN {name} END"


WEATHER_AT_ACCIDENT_TIME_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS n, ID, Airport_Code, {wall_clock_sql("Start_Time")} AS s, {wall_clock_sql("Weather_Timestamp")} AS w,
         {", ".join(f"{_value_sql(name)} AS {name}" for name in WEATHER)}
  FROM accidents
), near AS (
  SELECT a.n, {", ".join(f"arg_min(o.{name}, (epoch_us(a.s - o.w), o.{name})) FILTER (o.{name} IS NOT NULL) AS {name}" for name in WEATHER)}
  FROM r a JOIN r o ON a.Airport_Code = o.Airport_Code AND o.w BETWEEN a.s - INTERVAL 6 HOUR AND a.s GROUP BY a.n
)
SELECT r.ID, {", ".join(f"coalesce(r.{name}, near.{name}) AS {name}" for name in WEATHER)} FROM r LEFT JOIN near USING (n)
"""
