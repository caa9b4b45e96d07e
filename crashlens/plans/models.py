"""Models over the accident table: hot-spot clusters and severity prediction.

All three use Spark MLlib estimators, which train with distributed passes
over the data (no row is collected to the driver) and score with a plain
projection, so scoring runs inside the scan's tasks.

Features come from weather measurements, road features and the time of day.
Rows are split into training and held-out sets by a hash of their ID, so the
split is repeatable and every revision of an ID lands on the same side.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import day_night, hour_of_day, iso_weekday, wall_clock
from crashlens.sources.schemas import ROAD_FEATURES
from crashlens.sources.tables import read_accidents

WEATHER_MEASURES = [
    "Temperature_F",
    "Humidity_pct",
    "Pressure_in",
    "Visibility_mi",
    "Wind_Speed_mph",
    "Precipitation_in",
]


# Weather labels are hashed to this many features, however many labels there are.
WEATHER_FEATURES = 256
LEVELS = (1, 2, 3, 4)
CLUSTER_PARTITIONS = 64


def held_out(id_col: str = "ID", percent: int = 20) -> Column:
    """True for the ``percent`` share of rows held out for evaluation, by a hash of the ID."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < F.lit(percent)


# -- hot-spot clusters --------------------------------------------------------


def hotspot_clusters_of(accidents: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster accident start locations into ``k`` groups and describe each.

    One row per cluster: cluster id, centre (mean latitude and longitude of
    its accidents), accidents, severe share and its most frequent city.
    Rows without a finite location form the cluster NULL.
    """
    located = accidents.select("City", "Severity", "Start_Lat", "Start_Lng").withColumn(
        "_ok",
        F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull()
        & ~F.isnan("Start_Lat") & ~F.isnan("Start_Lng"),
    )
    unlocated = located.where(~F.col("_ok")).withColumn("cluster", F.lit(None).cast("int"))
    if located.where("_ok").isEmpty():
        assigned = unlocated
    else:
        assembler = VectorAssembler(inputCols=["Start_Lat", "Start_Lng"], outputCol="_loc")
        # Starting centres are drawn per partition, so the rows are dealt out by their values.
        dealt = located.where("_ok").repartition(CLUSTER_PARTITIONS, "Start_Lat", "Start_Lng")
        points = assembler.transform(dealt.sortWithinPartitions("Start_Lat", "Start_Lng"))
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_loc", predictionCol="cluster").fit(points)
        assigned = model.transform(assembler.transform(located.where("_ok"))).drop("_loc").unionByName(unlocated)
    per_city = assigned.groupBy("cluster", "City").agg(F.count(F.lit(1)).alias("_n"))
    top_city = per_city.groupBy("cluster").agg(
        F.min_by("City", F.when(F.col("City").isNotNull(), F.struct((-F.col("_n")).alias("n"), "City"))).alias(
            "top_city"
        )
    )
    stats = assigned.groupBy("cluster").agg(
        F.avg(F.when(F.col("_ok"), F.col("Start_Lat"))).alias("center_lat"),
        F.avg(F.when(F.col("_ok"), F.col("Start_Lng"))).alias("center_lng"),
        F.count(F.lit(1)).alias("accidents"),
        F.avg(F.when(F.col("Severity").isin(3, 4), 1.0).otherwise(0.0)).alias("severe_share"),
    )
    return stats.join(top_city, "cluster", "left").select(
        F.col("cluster").cast("int"), "center_lat", "center_lng", "accidents", "severe_share", "top_city"
    )


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident hot-spot clusters with their centres and sizes."""
    return hotspot_clusters_of(read_accidents(spark, tables_dir))


# -- severity features ----------------------------------------------------------


def severity_features(accidents: DataFrame, keep=("ID", "Severity")) -> DataFrame:
    """Model inputs per row (weather measures, road features, time of day, weather label) plus ``keep``."""
    start = wall_clock("Start_Time")
    hour = hour_of_day(start).cast("double")
    angle = hour * F.lit(2 * math.pi / 24)
    cols = [
        *[F.col(c) for c in keep],
        *[F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(0.0)).alias(f"{c}_f") for c in WEATHER_MEASURES],
        *[F.when(F.col(c).isNull() | F.isnan(c), 1.0).otherwise(0.0).alias(f"{c}_missing") for c in WEATHER_MEASURES],
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c) for c in ROAD_FEATURES],
        F.coalesce(F.sin(angle), F.lit(0.0)).alias("hour_sin"),
        F.coalesce(F.cos(angle), F.lit(0.0)).alias("hour_cos"),
        F.when(hour.isNull(), 1.0).otherwise(0.0).alias("hour_unknown"),
        F.coalesce(iso_weekday(start).cast("double"), F.lit(0.0)).alias("weekday"),
        F.when(day_night("Civil_Twilight") == "Day", 1.0).otherwise(0.0).alias("is_day"),
        F.coalesce(F.col("Weather_Condition"), F.lit("unknown")).alias("weather"),
    ]
    return accidents.select(*cols)


def _feature_stages():
    """Hash the weather label, then assemble one feature vector.

    Missing weather measures are 0 with a 1 in their ``_missing`` indicator,
    so a column that is missing everywhere never stops training.
    """
    measures = [f"{c}_f" for c in WEATHER_MEASURES] + [f"{c}_missing" for c in WEATHER_MEASURES]
    return [
        FeatureHasher(inputCols=["weather"], outputCol="weather_vec", numFeatures=WEATHER_FEATURES),
        VectorAssembler(
            inputCols=measures + ROAD_FEATURES + ["hour_sin", "hour_cos", "hour_unknown", "weekday", "is_day", "weather_vec"],
            outputCol="features",
        ),
    ]


def _class_weights(train: DataFrame, label: str) -> DataFrame:
    """Weight each row by the inverse frequency of its class so rare classes count."""
    freq = train.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    total = freq.agg(F.sum("_class_n")).scalar()
    classes = freq.agg(F.count(F.lit(1))).scalar()
    weights = freq.select(label, (total / (classes * F.col("_class_n"))).alias("weight"))
    return train.join(F.broadcast(weights), label)


def train_severity_classifier(accidents: DataFrame, max_iter: int = 25):
    """Fit a multinomial logistic regression of severity level on the features.

    Only the levels 1 to 4 are learned; rows with any other severity are left out of
    training and evaluation. Returns the fitted pipeline model and the held-out feature rows.
    """
    feats = severity_features(accidents).where(F.col("Severity").isin(*LEVELS)).withColumn(
        "label", F.col("Severity").cast("double")
    )
    train = _class_weights(feats.where(~held_out()), "label")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, family="multinomial"
    )
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    return model, feats.where(held_out())


def classifier_report(model, test: DataFrame) -> DataFrame:
    """Per severity level on held-out rows: support, predicted rows, correct, precision, recall."""
    scored = model.transform(test).select(
        F.col("Severity"), F.col("prediction").cast("int").alias("predicted")
    )
    actual = scored.groupBy("Severity").agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("Severity") == F.col("predicted")).alias("correct"),
    )
    predicted = scored.groupBy(F.col("predicted").alias("Severity")).agg(F.count(F.lit(1)).alias("predicted_rows"))
    return actual.join(predicted, "Severity", "full").select(
        "Severity",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("predicted_rows", F.lit(0)).alias("predicted_rows"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("predicted_rows").cast("double")).alias("precision"),
        F.try_divide(F.col("correct").cast("double"), F.col("support").cast("double")).alias("recall"),
    )


REPORT_SCHEMA = (
    "Severity int, support bigint, predicted_rows bigint, correct bigint, precision double, recall double"
)
SCORES_SCHEMA = "ID string, City string, State string, Severity int, held_out boolean, severe_probability double"


def _labelled_training_rows(accidents: DataFrame) -> bool:
    """Whether any row outside the held-out share has a severity to learn from."""
    return not accidents.where(F.col("Severity").isin(*LEVELS) & ~held_out()).isEmpty()


def severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the severity classifier and report held-out precision and recall per level.

    With no labelled training row there is nothing to learn: the report is empty.
    """
    accidents = read_accidents(spark, tables_dir)
    if not _labelled_training_rows(accidents):
        return spark.createDataFrame([], REPORT_SCHEMA)
    model, test = train_severity_classifier(accidents)
    return classifier_report(model, test)


# -- severe-risk scores -------------------------------------------------------------


def train_severe_risk(accidents: DataFrame, max_iter: int = 25):
    """Fit a logistic regression of 'severe' (level 3 or 4) on the features, class-balanced."""
    feats = severity_features(accidents).where(F.col("Severity").isNotNull()).withColumn(
        "label", F.when(F.col("Severity").isin(3, 4), 1.0).otherwise(0.0)
    )
    train = _class_weights(feats.where(~held_out()), "label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter)
    return Pipeline(stages=[*_feature_stages(), lr]).fit(train)


def score_severe_risk(model, accidents: DataFrame) -> DataFrame:
    """Every accident row with its predicted probability of being severe."""
    feats = severity_features(accidents, keep=("ID", "City", "State", "Severity"))
    return model.transform(feats).select(
        "ID",
        "City",
        "State",
        "Severity",
        held_out().alias("held_out"),
        vector_to_array("probability")[1].alias("severe_probability"),
    )


def severe_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a severe outcome for every accident row.

    With no labelled training row no model can be fitted, so no row is scored.
    """
    accidents = read_accidents(spark, tables_dir)
    if not _labelled_training_rows(accidents):
        return spark.createDataFrame([], SCORES_SCHEMA)
    model = train_severe_risk(accidents)
    return score_severe_risk(model, accidents)
