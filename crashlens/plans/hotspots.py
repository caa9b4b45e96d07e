"""Map cells with more accidents than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import stored
from crashlens.sources.tables import read_accidents

# Cells of 0.01 degree are compared with the square of cells up to so many steps away.
REACH = 10
SQUARE = (2 * REACH + 1) ** 2


def chance_of_as_many(cell: Column, around: Column) -> Column:
    """The chance that at least ``cell`` of ``around`` accidents fall in one of the square's cells.

    The first term of the binomial tail is built from logarithms, each further
    one from the term before. Terms are added until they no longer matter.
    """
    cell, around = cell.cast("double"), around.cast("double")
    mean, odds = around / SQUARE, F.lit(1.0 / (SQUARE - 1))
    ways = F.aggregate(F.sequence(F.lit(1), cell.cast("int")), F.lit(0.0), lambda total, i: total + F.log((around - cell + i) / i))
    first = F.exp(ways - cell * F.log(F.lit(float(SQUARE))) + (around - cell) * F.log1p(F.lit(-1.0 / SQUARE)))
    last = F.least(around, F.greatest(cell, mean) + 12 * F.sqrt(mean + 1) + 40)

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * (around - k) / (k + 1) * odds
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    return first * F.aggregate(F.sequence(cell.cast("int"), last.cast("int")), start, add)["total"]


def significant_hotspots_of(accidents: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``(cell_lat, cell_lng, accidents, expected)`` for cells that stand out from the 21 x 21 cells around them.

    A cell's accidents are its different IDs, and ``expected`` is the mean over
    the square. About ``false_share`` of the cells found may be chance
    (Benjamini and Hochberg), all cells with accidents around them being
    tested. Rows without a valid position are left out; repeats change nothing.

    Sums over squares take two steps: each cell is copied along its column
    only, then a window slides along each row of cells.
    """
    placed = accidents.where("Start_Lat BETWEEN -90 AND 90 AND Start_Lng BETWEEN -180 AND 180").select(
        "ID", F.floor(F.col("Start_Lat") * 100).cast("long").alias("lat"), F.floor(F.col("Start_Lng") * 100).cast("long").alias("lng"))
    cells = placed.distinct().groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n"))
    column = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("step")
    columns = cells.select("lat", "lng", "n", column).groupBy((F.col("lat") + F.col("step")).alias("lat"), "lng").agg(
        F.sum("n").alias("near"), F.sum(F.when(F.col("step") == 0, F.col("n"))).alias("accidents"))
    row = Window.partitionBy("lat").orderBy("lng")
    # Between one column and the next lie as many tested cells as both together reach.
    tested = F.least(F.coalesce(F.lead("lng").over(row) - F.col("lng"), F.lit(2 * REACH + 1)), F.lit(2 * REACH + 1))
    sums = stored(columns.select("lat", "lng", "accidents", F.sum("near").over(row.rangeBetween(-REACH, REACH)).alias("around"), tested.alias("tested")), "hotspot_cells")

    # Chances depend on two counts only, so each pair of counts is worked out once.
    found = sums.where("accidents > 0").groupBy("accidents", "around").agg(F.count(F.lit(1)).alias("cells"))
    found = stored(found.withColumn("p", chance_of_as_many(F.col("accidents"), F.col("around"))), "hotspot_chances")
    likely = found.where(F.col("p") <= false_share).groupBy("p").agg(F.sum("cells").alias("cells"))
    rank = F.sum("cells").over(Window.partitionBy(F.lit(0)).orderBy("p"))
    limit = likely.withColumn("rank", rank).where(F.col("p") <= false_share * F.col("rank") / sums.agg(F.sum("tested")).scalar())
    kept = found.where(F.col("p") <= limit.agg(F.max("p")).scalar()).select("accidents", "around")
    return sums.join(kept, ["accidents", "around"]).select(
        (F.col("lat") / 100).alias("cell_lat"), (F.col("lng") / 100).alias("cell_lng"), "accidents", (F.col("around") / SQUARE).alias("expected"))


def significant_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells where accidents crowd beyond what chance and their surroundings explain."""
    return significant_hotspots_of(read_accidents(spark, tables_dir))


# -- SQL stating the result -------------------------------------------------------

SIGNIFICANT_HOTSPOTS_SQL = """
WITH cells AS (
  SELECT CAST(floor(Start_Lat * 100) AS BIGINT) AS lat, CAST(floor(Start_Lng * 100) AS BIGINT) AS lng, count(DISTINCT ID) AS n
  FROM accidents WHERE Start_Lat BETWEEN -90 AND 90 AND Start_Lng BETWEEN -180 AND 180 GROUP BY 1, 2
), steps AS (SELECT unnest(range(-10, 11)) AS d), tested AS (
  SELECT lat + a.d AS lat, lng + b.d AS lng, CAST(sum(n) AS BIGINT) AS around,
         CAST(coalesce(sum(n) FILTER (a.d = 0 AND b.d = 0), 0) AS BIGINT) AS accidents
  FROM cells, steps a, steps b GROUP BY 1, 2
), chances AS (
  SELECT accidents, around, CASE WHEN accidents = 0 THEN 1.0 ELSE list_sum(list_transform(range(accidents, around + 1),
           lambda k: exp(lgamma(around + 1) - lgamma(k + 1) - lgamma(around - k + 1) - k * ln(441.0) + (around - k) * ln(440.0 / 441.0)))) END AS p
  FROM (SELECT DISTINCT accidents, around FROM tested)
), ranked AS (SELECT *, count(*) OVER (ORDER BY p) AS i, count(*) OVER () AS m FROM tested JOIN chances USING (accidents, around))
SELECT lat / 100 AS cell_lat, lng / 100 AS cell_lng, accidents, around / 441 AS expected
FROM ranked WHERE p <= (SELECT max(p) FROM ranked WHERE p <= 0.05 * i / m)
"""
