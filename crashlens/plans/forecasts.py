"""How many accidents to expect in each city in the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.trend_changes import city_days
from crashlens.session import stored
from crashlens.sources.tables import read_accidents

# Days after which an accident counts half for a city's present rate. The past decides which of them forecasts best.
HALF_LIVES = (14, 56, 182, 728)

# A city's weekdays lean on those of all cities as if that were so many further accidents.
SHARED_WEEK = 200

# Nine in ten values of a normal distribution lie below its mean plus so many deviations.
NINE_IN_TEN = 1.2816


def _rates(daily: DataFrame, first: int, end: int) -> tuple[DataFrame, list[Column], list[float]]:
    """Weighted sums per city before day ``end``; the daily rates they give, and that of the average city, per half-life."""
    past = daily.where(F.col("day") < end)
    sums = past.groupBy("City").agg(*[F.sum(F.col("n") * F.pow(F.lit(0.5), (end - F.col("day")) / half)).alias(f"half{half}") for half in HALF_LIVES])
    means = sums.agg(*[F.coalesce(F.avg(f"half{half}"), F.lit(0.0)) for half in HALF_LIVES]).first()
    rates, average = [], []
    for half, mean in zip(HALF_LIVES, means, strict=True):
        step = 0.5 ** (1 / half)
        weight = max(step * (1 - step ** (end - first)) / (1 - step), step)
        average.append(mean / weight)
        rates.append((F.coalesce(f"half{half}", F.lit(0.0)) + mean / weight) / (weight + 1))
    return sums, rates, average


def _best_half_life(daily: DataFrame, first: int, end: int, days: int) -> int:
    """Which half-life would have forecast the last ``days`` days best, by Poisson likelihood; the longest without a past."""
    sums, rates, average = _rates(daily, first, end - days)
    if not all(average):
        return len(HALF_LIVES) - 1
    seen = daily.where(F.col("day") >= end - days).groupBy("City").agg(F.sum("n").alias("seen"))
    both = sums.join(seen, "City", "full").withColumn("seen", F.coalesce("seen", F.lit(0)))
    losses = both.agg(*[F.sum(rate * days - F.col("seen") * F.log(rate * days)) for rate in rates]).first()
    return min(range(len(losses)), key=lambda i: losses[i])


def city_accident_forecast_of(accidents: DataFrame, days: int = 28) -> DataFrame:
    """``(City, day, expected, likely_most)`` for each of the ``days`` days after the last accident.

    ``expected`` is the city's present daily rate times the weight of that
    weekday; about nine days in ten have no more than ``likely_most``
    accidents. Recent accidents count more for the rate, by the half-life that
    forecasts the last ``days`` days of all cities best. A city's rate leans on
    the average city's by one day, so that new cities have one as well.
    Accidents are different IDs of a day; rows without a city or a valid start
    time are left out, and so repeated rows change nothing.
    """
    daily = stored(city_days(accidents), "city_days")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return daily.selectExpr("City", "date_from_unix_date(day) day", "double(n) expected", "n likely_most")
    end = last + 1
    best = _best_half_life(daily, first, end, days)
    sums, rates, _ = _rates(daily, first, end)

    weeks = daily.where(F.col("day") >= end - 7 * min(52, (end - first) // 7))
    on_day = [F.coalesce(F.sum(F.when(F.pmod("day", F.lit(7)) == i, F.col("n"))), F.lit(0)).alias(f"day{i}") for i in range(7)]
    weekdays = weeks.groupBy("City").agg(*on_day)
    everywhere = weeks.agg(*on_day).first()
    usual = [(n + 1) / (sum(everywhere) + 7) for n in everywhere]
    own = [F.coalesce(f"day{i}", F.lit(0)) for i in range(7)]
    weight = F.array(*[7 * (n + SHARED_WEEK * share) / (sum(own) + SHARED_WEEK) for n, share in zip(own, usual, strict=True)])

    cities = sums.join(weekdays, "City", "left").select("City", rates[best].alias("rate"), weight.alias("weight"))
    ahead = cities.select("*", F.explode(F.sequence(F.lit(end), F.lit(end + days - 1))).alias("day"))
    ahead = ahead.withColumn("expected", F.col("rate") * F.get("weight", F.pmod("day", F.lit(7))))
    most = F.round(F.col("expected") + NINE_IN_TEN * F.sqrt("expected") + (NINE_IN_TEN**2 - 1) / 6)
    return ahead.select("City", F.date_from_unix_date("day").alias("day"), "expected", most.cast("bigint").alias("likely_most"))


def city_accident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents to expect in each city on each day of the coming four weeks, to plan patrols and road works."""
    return city_accident_forecast_of(read_accidents(spark, tables_dir))
