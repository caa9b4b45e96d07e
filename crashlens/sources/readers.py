"""Readers for CSV files, raw text lines and event topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.export_lines import MISSING_TOKENS
from crashlens.sources.schemas import FEED_SCHEMA

# Options that read quoted fields with doubled quotes and keep blanks.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header into ``schema``, treating ``missing_tokens`` as missing.

    Every field is read as text first, so a token such as ``NA`` or ``#N/A``
    becomes NULL in any column, and a value that does not fit its column type
    becomes NULL instead of failing the job. Whole numbers written as
    ``2.0`` fit integer columns. No inference pass is made.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .options(**{**CSV_READ_OPTIONS, **(options or {})})
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.when(~F.col(f.name).isin(*missing_tokens), F.col(f.name))
        if isinstance(f.dataType, T.IntegralType):
            d = c.try_cast("double")
            c = F.when(F.floor(d) == d, d.try_cast(f.dataType))
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of a file or folder as a single ``value`` column, with their file name."""
    return spark.read.text(path).withColumn("file_name", F.input_file_name())


def stream_topic(spark: SparkSession, options: Mapping[str, str], fmt: str = "kafka") -> DataFrame:
    """Subscribe to an event topic as a stream of ``partition, offset, broker_time, value``.

    With Kafka, ``options`` carries ``kafka.bootstrap.servers`` and
    ``subscribe``; reading starts from the earliest offset unless the
    checkpoint of the consuming query holds a position, in which case it
    resumes there. Another format reads messages from the folder ``path`` among the options.
    """
    reader = spark.readStream.format(fmt).options(**options)
    stream = reader.schema(FEED_SCHEMA).load() if fmt != "kafka" else reader.option(
        "startingOffsets", options.get("startingOffsets", "earliest")).load()
    if fmt == "kafka":
        return stream.select(
            "partition",
            "offset",
            F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
            "value",
        )
    return stream
