"""Writers for report tables, cleaned CSV folders, columnar stores and event topics.

Every writer replaces what it writes (``overwrite``), so running a job twice
leaves one copy; write failures propagate and stop the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# CSV options that keep text exactly as stored: full microsecond time precision,
# surrounding blanks, embedded quotes (escaped by doubling) and line breaks, and
# blank text apart from NULL, which is written as \\N.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as a folder of CSV part files with a header."""
    df.write.mode("overwrite").options(**{**EXACT_CSV_OPTIONS, **(options or {})}).csv(path)


def read_csv(spark, path: str, schema, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**{**EXACT_CSV_OPTIONS, **(options or {})}).csv(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "overwrite",
) -> None:
    """Replace report table ``table`` at ``url`` with ``df``.

    Connection settings (user, password, driver) come from the caller; rows
    are written in parallel, one connection per partition.
    """
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
) -> None:
    """Overwrite a Parquet folder partitioned by ``partition_by``.

    Rows are rebalanced by the partition columns: each task writes files for
    only a few partition folders, and Spark splits a large partition value
    among as many tasks as its size needs. NULL partition
    values go to Spark's default partition folder.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def publish_events(
    messages: DataFrame,
    topic: str,
    options: Mapping[str, str],
    fmt: str = "kafka",
) -> None:
    """Write keyless messages (a ``value`` column) to an event topic.

    With the default Kafka format, ``options`` carries the connection
    settings (``kafka.bootstrap.servers`` and any security options) from the
    caller. Another format with a ``path`` option writes the messages to a
    folder instead.
    """
    writer = messages.select("value").write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save()
