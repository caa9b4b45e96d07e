"""When each city's accident rate changed, and by how much."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import wall_clock
from crashlens.session import stored
from crashlens.sources.tables import read_accidents


def city_days(accidents: DataFrame) -> DataFrame:
    """``(City, day, n)``: a city's different IDs by start day, days counted from 1970-01-01; days without accidents have no row.

    Rows without a city or a valid start time are left out.
    """
    days = accidents.select("City", F.unix_date(F.to_date(wall_clock("Start_Time"))).alias("day"), "ID")
    return days.where("City IS NOT NULL AND day IS NOT NULL").groupBy("City", "day").agg(F.count_distinct("ID").alias("n"))


def best_periods(days: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """``(start, end, accidents)`` of the periods that explain daily counts best, ``end`` excluded.

    ``days`` are the days with accidents, ascending, out of ``length`` days from 0.
    Each period costs ``2 ln length`` and the negative log-likelihood of a
    steady Poisson rate. Between two days with accidents that cost is concave
    in where a period ends, so the best end lies next to one of them. A start
    is given up once a split at the present day does no worse.
    """
    edges = np.unique(np.concatenate([[0, length], days, days + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, edges)]
    best, start = np.zeros(len(edges)), np.zeros(len(edges), dtype=int)
    starts = np.array([0])
    for end in range(1, len(edges)):
        total, span = before[end] - before[starts], edges[end] - edges[starts]
        cost = best[starts] - total * np.log(np.maximum(total, 1) / span)
        best[end], start[end] = cost.min() + 2 * log(length), starts[cost.argmin()]
        starts = np.append(starts[cost <= best[end]], end)
    periods, end = [], len(edges) - 1
    while end:
        periods.append((int(edges[start[end]]), int(edges[end]), int(before[end] - before[start[end]])))
        end = start[end]
    return periods[::-1]


def city_trend_changes_of(accidents: DataFrame) -> DataFrame:
    """``(City, first_day, last_day, accidents, per_day, change)``: periods of a steady accident rate.

    All cities are followed from the first to the last day of any of them.
    ``change`` is the rate over that of the period before, null without one or
    after a period without accidents. Repeated rows change nothing.

    Accidents are counted per city and day before any city comes together in a
    task, so the busiest city brings one row a day like every other.
    """
    daily = stored(city_days(accidents), "city_days")
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def split(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("day")
        periods = best_periods(city["day"].to_numpy() - first, city["n"].to_numpy(), last - first + 1)
        found = pd.DataFrame(periods, columns=["start", "end", "accidents"])
        return found.assign(City=city["City"].iloc[0])

    periods = daily.groupBy("City").applyInPandas(split, "City string, start int, end int, accidents bigint")
    periods = periods.withColumn("per_day", F.col("accidents") / (F.col("end") - F.col("start")))
    earlier = F.lag("per_day").over(Window.partitionBy("City").orderBy("start"))
    day = [F.date_from_unix_date((F.col(edge) + shift).cast("int")).alias(name)
           for edge, shift, name in (("start", first or 0, "first_day"), ("end", (first or 0) - 1, "last_day"))]
    return periods.select("City", *day, "accidents", "per_day", F.try_divide("per_day", earlier).alias("change"))


def city_trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's periods of a steady accident rate, to see whether safety measures worked."""
    return city_trend_changes_of(read_accidents(spark, tables_dir))
