"""What makes accidents severe, each factor judged with all others held equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import street_key as tidy
from crashlens.operators.counting import severe_flag
from crashlens.session import stored
from crashlens.sources.tables import read_accidents, table_path

RESULT = "kind string, factor string, accidents bigint, severe_accidents bigint, odds_ratio double"


def _named(kind: str, values: Column) -> Column:
    """Tidied texts as ``kind:text``, without missing ones."""
    return F.transform(F.filter(F.transform(values, tidy), lambda v: v.isNotNull()), lambda v: F.concat(F.lit(f"{kind}:"), v))


def cases_of(accidents: DataFrame, investigations: DataFrame) -> DataFrame:
    """``(ID, severe, factors)`` for every accident that was investigated, over all its rows in both tables."""
    reported = accidents.groupBy("ID").agg(
        F.max(severe_flag()).cast("double").alias("severe"), F.collect_set("Weather_Condition").alias("weather"))
    found = investigations.groupBy("ID").agg(
        F.collect_set("Road_Class").alias("road"),
        F.collect_set("Surface").alias("surface"),
        F.collect_set(F.col("Speed_Limit_mph").cast("string")).alias("speed"),
        F.flatten(F.collect_set("Driver_Factors")).alias("driver"),
    )
    kinds = ("weather", "road", "surface", "speed", "driver")
    factors = F.array_distinct(F.concat(*[_named(kind, F.col(kind)) for kind in kinds]))
    return reported.join(found, "ID").select("ID", "severe", factors.alias("factors"))


def factor_effects_of(cases: DataFrame, penalty: float = 1e-4) -> DataFrame:
    """Accidents, severe accidents and odds ratio of every factor in ``cases``.

    A logistic regression over all factors at once gives the odds ratios, so a
    factor is not blamed for what usually comes with it. ``penalty`` times the
    sum of squared weights is added to the mean loss. If all accidents are
    severe, or none, no factor has an effect. Every factor that occurs is in
    the model; they are labels, so their number does not grow with the accidents.
    """
    spark, cases = cases.sparkSession, stored(cases, "severity_cases")
    counts = cases.select("severe", F.explode("factors").alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("severe").cast("bigint").alias("severe_accidents"))
    occurring = counts.count()
    if not occurring:
        return spark.createDataFrame([], RESULT)
    words = CountVectorizer(inputCol="factors", outputCol="features", binary=True, vocabSize=occurring).fit(cases)
    learner = LogisticRegression(labelCol="severe", regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=1000, family="binomial")
    model = learner.fit(words.transform(cases))
    weights = spark.createDataFrame([*zip(words.vocabulary, model.coefficients.toArray().tolist(), strict=True)], "name string, weight double")
    return counts.join(weights, "name").select(
        F.substring_index("name", ":", 1).alias("kind"),
        F.expr("substring(name, instr(name, ':') + 1)").alias("factor"),
        "accidents", "severe_accidents", F.exp("weight").alias("odds_ratio"))


def severity_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of each weather, road, surface, speed and driver factor on an accident's severity."""
    investigations = spark.read.parquet(table_path(tables_dir, "accident_investigations"))
    return factor_effects_of(cases_of(read_accidents(spark, tables_dir), investigations))
