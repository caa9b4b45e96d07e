"""Readers for the three raw tables, each with its declared schema.

A table lives at ``<tables_dir>/<name>.parquet``: a single Parquet file or a
folder of part files, on any Hadoop-compatible file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.export_lines import MISSING_TOKENS
from crashlens.sources.readers import read_csv_typed, read_lines
from crashlens.sources.schemas import ACCIDENT_SCHEMA, CSV_LINES_SCHEMA, FEED_SCHEMA
from crashlens.sources.sinks import EXACT_CSV_OPTIONS

ACCIDENTS = "accidents"
FEED = "accident_feed"
CSV_LINES = "accident_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` on its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _other_form(spark: SparkSession, tables_dir: str, name: str, suffix: str) -> str | None:
    """The table's path with ``suffix``, if it is there and the Parquet table is not."""
    path = f"{tables_dir.rstrip('/')}/{name}.{suffix}"
    return path if not exists(spark, table_path(tables_dir, name)) and exists(spark, path) else None


def read_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw accident table with its declared 35-column schema.

    Without ``accidents.parquet``, ``accidents.csv`` is read: a CSV file with a header or a folder of such files.
    """
    exported = _other_form(spark, tables_dir, ACCIDENTS, "csv")
    if exported:
        return read_csv_typed(spark, exported, ACCIDENT_SCHEMA, [*MISSING_TOKENS, EXACT_CSV_OPTIONS["nullValue"]])
    return spark.read.schema(ACCIDENT_SCHEMA).parquet(table_path(tables_dir, ACCIDENTS))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event topic captured as a table: partition, offset, broker_time, value."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, FEED))


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the CSV export files: file_name, line_no, line.

    Without ``accident_csv_lines.parquet``, the text file or folder ``accident_csv_lines.txt`` is read; its
    ``line_no`` rises through each file but may skip numbers.
    """
    plain = _other_form(spark, tables_dir, CSV_LINES, "txt")
    if plain:
        lines = read_lines(spark, plain)
        return lines.select("file_name", (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line"))
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(tables_dir, CSV_LINES))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder is watched directly: every new part file is
    picked up by a later micro-batch. The file source cannot watch a single
    file, so a one-file table is watched through its parent folder with a
    name filter. ``max_files_per_trigger`` bounds each micro-batch, so a
    first run over a large backlog proceeds in batches of bounded size.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The captured event topic as a stream, in the topic's own columns."""
    return stream_table(spark, tables_dir, FEED, FEED_SCHEMA, max_files_per_trigger)
