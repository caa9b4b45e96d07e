"""Which combinations of weather, road, speed and driver factors make accidents severe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.factors import cases_of
from crashlens.session import stored
from crashlens.sources.tables import read_accidents, table_path

# Factors held by one number, a bit each.
BITS = 62


def _bits(held: Column, names: list[str]) -> Column:
    """The factors in ``held`` that are among ``names``, as the bits of one number."""
    ones = F.transform(F.lit(names), lambda name, i: F.when(F.array_contains(held, name), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0)))
    return F.aggregate(ones, F.lit(0).cast("long"), lambda total, one: total + one)


def _numbers(words: list[str], count: int) -> Column:
    """The numbers below ``count`` whose bits are set in the columns ``words``, ascending."""
    def set_in(word: str, at: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(min(BITS, count - at) - 1))
        return F.transform(F.filter(places, lambda i: F.call_function("getbit", F.col(word), i) == 1), lambda i: i + at)

    return F.concat(*[set_in(word, i * BITS) for i, word in enumerate(words)])


def factor_combinations_of(cases: DataFrame, per_mille: int = 1) -> DataFrame:
    """``(factors, accidents, severe_accidents, lift)`` of every combination that at least ``per_mille`` of 1,000 accidents have.

    ``cases`` has an accident a row: ``severe`` (1 or 0) and its ``factors``.
    Of combinations that the very same accidents have, only the largest is
    given. ``lift`` compares the severe share of a combination with that of all
    accidents; it is null if none is severe.

    Accidents with the same factors are counted together first. Combinations
    then grow by one factor a step: the factors common to all accidents that
    have it complete a combination, and it is kept only if it gained none that
    comes before the added one. So each is reached once, from one smaller
    combination, and no combination is compared with another. Frequent
    factors are labels, at most some thousands, and are numbered from the
    rarest, which leaves the most accidents with the fewest ways to grow.
    """
    cases = stored(cases.select("severe", "factors"), "factor_cases")
    spark = cases.sparkSession
    total, severe = cases.agg(F.count(F.lit(1)), F.sum("severe")).first()
    enough = F.col("accidents") * 1000 >= total * per_mille
    common = cases.select(F.explode("factors").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("accidents")).where(enough)
    names = [row.name for row in common.orderBy("accidents", "name").collect()]
    result = "factors array<string>, accidents bigint, severe_accidents bigint, lift double"
    if not names:
        return spark.createDataFrame([], result)

    words = [f"word{i}" for i in range(-(-len(names) // BITS))]
    counts = [F.sum("accidents").alias("accidents"), F.sum("severe_accidents").alias("severe_accidents")]
    alike = cases.select(*[_bits(F.col("factors"), names[i * BITS:(i + 1) * BITS]).alias(word) for i, word in enumerate(words)],
                         F.lit(1).cast("long").alias("accidents"), F.col("severe").cast("long").alias("severe_accidents"))
    alike = stored(alike.groupBy(*words).agg(*counts), "factor_sets")

    # What all accidents share is the first combination, often an empty one.
    shared = [F.bit_and(word).alias(word) for word in words]
    whole = stored(alike.agg(*counts, *shared).withColumn("closed", _numbers(words, len(names))), "factor_combinations")
    found = [whole]
    base = whole.first().closed
    held = alike.withColumn("base", F.lit(base).cast("array<int>")).withColumn("more", F.array_except(_numbers(words, len(names)), "base"))
    while True:
        grown = held.select("base", *words, "accidents", "severe_accidents", "more", F.explode("more").alias("added"))
        larger = grown.groupBy("base", "added").agg(*counts, *shared).where(enough).withColumn("closed", _numbers(words, len(names)))
        larger = larger.where(F.array_min(F.array_except("closed", "base")) == F.col("added"))
        larger = stored(larger, "factor_combinations")
        if larger.isEmpty():
            break
        found.append(larger)
        later = F.filter(F.array_except("more", "closed"), lambda i: i > F.col("added"))
        held = grown.join(larger.select("base", "added", "closed"), ["base", "added"]).select(
            F.col("closed").alias("base"), *words, "accidents", "severe_accidents", later.alias("more")).where(F.size("more") > 0)
        held = stored(held, "factor_sets")

    every = reduce(DataFrame.unionByName, [one.select("closed", "accidents", "severe_accidents") for one in found]).where(F.size("closed") > 0)
    lift = F.try_divide(F.col("severe_accidents") / F.col("accidents"), F.lit(severe / total))
    labels = F.array_sort(F.transform("closed", lambda i: F.get(F.lit(names), i)))
    return every.select(labels.alias("factors"), "accidents", "severe_accidents", lift.alias("lift"))


def severe_factor_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of factors found together in accidents, written ``kind=value``, and how much oftener these are severe."""
    cases = cases_of(read_accidents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "accident_investigations")))
    labels = F.transform("factors", lambda name: F.regexp_replace(name, "^([a-z]+):", "$1="))
    return factor_combinations_of(cases.withColumn("factors", labels))


# -- SQL stating the result -------------------------------------------------------

SEVERE_FACTOR_COMBINATIONS_SQL = r"""
WITH parts AS (
  SELECT ID, 'weather' AS kind, Weather_Condition AS v FROM accidents
  UNION ALL SELECT ID, 'road', Road_Class FROM accident_investigations
  UNION ALL SELECT ID, 'surface', Surface FROM accident_investigations
  UNION ALL SELECT ID, 'speed', CAST(Speed_Limit_mph AS VARCHAR) FROM accident_investigations
  UNION ALL SELECT ID, 'driver', unnest(Driver_Factors) FROM accident_investigations
), tidy AS (
  SELECT ID, kind, lower(regexp_replace(regexp_replace(v, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS v FROM parts
), cases AS (
  SELECT ID, max(coalesce(CAST(Severity IN (3, 4) AS INT), 0)) AS severe,
         coalesce(any_value(f), []) AS f
  FROM accidents LEFT JOIN (SELECT ID, list_sort(list(DISTINCT kind || '=' || v)) AS f FROM tidy WHERE v <> '' GROUP BY ID) USING (ID)
  WHERE ID IN (SELECT ID FROM accident_investigations) GROUP BY ID
), alike AS (SELECT f, count(*) AS n, sum(severe) AS s FROM cases GROUP BY f), picks AS (
  SELECT f, n, s, unnest(range(1, CAST(2 ** len(f) AS BIGINT))) AS pick FROM alike
), sets AS (
  SELECT list_filter(f, lambda x, i: (pick >> CAST(i - 1 AS INT)) & 1 = 1) AS factors, sum(n) AS n, sum(s) AS s
  FROM picks GROUP BY 1 HAVING sum(n) * 1000 >= (SELECT count(*) FROM cases)
), smaller AS (
  SELECT list_filter(factors, lambda x: x <> dropped) AS factors, n FROM (SELECT factors, n, unnest(factors) AS dropped FROM sets)
)
SELECT factors, CAST(n AS BIGINT) AS accidents, CAST(s AS BIGINT) AS severe_accidents,
       CASE WHEN (SELECT sum(severe) FROM cases) > 0 THEN (s / n) / (SELECT avg(severe) FROM cases) END AS lift
FROM sets ANTI JOIN smaller USING (factors, n)
"""
