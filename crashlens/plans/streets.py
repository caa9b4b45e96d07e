"""Accidents per street, misspelled names counted under the right one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import street_key
from crashlens.session import stored
from crashlens.sources.tables import read_accidents

# A right name has at least so many times the rows of a misspelled one.
RATIO = 10


def _one_typing_error(a: Column, b: Column) -> Column:
    """Whether two words differ by one character changed, missing or added, or by two neighbours swapped."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b

    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped))


def _traces(names: DataFrame) -> DataFrame:
    """Each name once per long word and per way to leave out one of its characters, or none.

    Names that differ by one typing error in one word share a trace, so
    they meet in a plain equality join and names are never compared in pairs.
    """
    words = names.withColumn("words", F.split("name", " "))
    words = words.select("*", F.posexplode("words").alias("at", "word")).where(r"length(word) >= 5 AND NOT word RLIKE '\\d'")
    rest = F.concat_ws(" ", F.slice("words", F.lit(1), F.col("at")), F.lit("\n"), F.slice("words", F.col("at") + 2, F.size("words")))
    left_out = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.when(i == 0, F.col("word")).otherwise(
        F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))))
    return words.select("place", "name", "n", "word", rest.alias("rest"), F.explode(F.array_distinct(left_out)).alias("trace"))


def streets_merged(accidents: DataFrame) -> DataFrame:
    """``(State, City, street_key, count, spellings)`` with misspelled street names of a city merged into the right one.

    A name misspells another of at least ten times its rows if one word of five
    or more characters without digits has one typing error. Of several right
    names the most frequent counts, then the first. A right name that itself
    misspells another one hands on all it got. Null states and cities are
    places of their own; rows without a street are left out.
    """
    rows = accidents.select("State", "City", street_key("Street").alias("name")).where("name IS NOT NULL")
    names = rows.groupBy("State", "City", "name").agg(F.count(F.lit(1)).alias("n"))
    names = stored(names.withColumn("place", F.to_json(F.array("State", "City"))), "street_names")

    traces = _traces(names)
    # A name with fewer rows than the ratio can't be the right one.
    right = traces.where(F.col("n") >= RATIO).select("place", "rest", "trace", *[F.col(c).alias(f"right_{c}") for c in ("name", "n", "word")])
    met = traces.join(right, ["place", "rest", "trace"]).where(F.col("right_n") >= RATIO * F.col("n"))
    met = met.where(_one_typing_error(F.col("word"), F.col("right_word")))
    best = F.min_by("right_name", F.struct(-F.col("right_n"), "right_name"))
    leads = stored(met.groupBy("place", "name").agg(best.alias("right")), "street_misspellings")
    # Rows grow tenfold with each step, so after four doublings no chain is left, however many accidents there are.
    for _ in range(4):
        onward = leads.select("place", F.col("name").alias("right"), F.col("right").alias("next"))
        leads = stored(leads.join(onward, ["place", "right"], "left").select("place", "name", F.coalesce("next", "right").alias("right")), "street_misspellings")
    merged = names.join(leads, ["place", "name"], "left").withColumn("street_key", F.coalesce("right", "name"))
    return merged.groupBy("State", "City", "street_key").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("spellings"))


def streets_misspellings_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per street of each city, so that no dangerous road is split by its spellings."""
    return streets_merged(read_accidents(spark, tables_dir))


# -- SQL stating the result -------------------------------------------------------

STREETS_MISSPELLINGS_MERGED_SQL = r"""
WITH RECURSIVE named AS (
  SELECT State, City, lower(regexp_replace(regexp_replace(Street, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name FROM accidents
), names AS (SELECT State, City, name, count(*) AS n FROM named WHERE name <> '' GROUP BY ALL), pairs AS (
  SELECT a.State, a.City, a.name, b.name AS "right", b.n, list_filter(list_zip(string_split(a.name, ' '), string_split(b.name, ' ')), lambda w: w[1] <> w[2]) AS d
  FROM names a JOIN names b ON a.State IS NOT DISTINCT FROM b.State AND a.City IS NOT DISTINCT FROM b.City AND b.n >= 10 * a.n
   AND len(string_split(a.name, ' ')) = len(string_split(b.name, ' '))
), leads AS (
  SELECT State, City, name, arg_min("right", (-n, "right")) AS "right" FROM pairs
  WHERE len(d) = 1 AND length(d[1][1]) >= 5 AND length(d[1][2]) >= 5 AND NOT regexp_matches(d[1][1] || d[1][2], '\d')
    AND damerau_levenshtein(d[1][1], d[1][2]) = 1 GROUP BY ALL
), chains AS (
  SELECT State, City, name, n, name AS at FROM names
  UNION ALL
  SELECT c.State, c.City, c.name, c.n, l."right" FROM chains c JOIN leads l
    ON c.State IS NOT DISTINCT FROM l.State AND c.City IS NOT DISTINCT FROM l.City AND c.at = l.name
)
SELECT c.State, c.City, c.at AS street_key, CAST(sum(c.n) AS BIGINT) AS count, count(*) AS spellings FROM chains c
WHERE NOT EXISTS (SELECT 1 FROM leads l WHERE c.State IS NOT DISTINCT FROM l.State AND c.City IS NOT DISTINCT FROM l.City AND c.at = l.name)
GROUP BY ALL
"""
