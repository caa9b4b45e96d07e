"""The whole analysis of exported CSV files: clean records and all seven reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import whole_number
from crashlens.plans import reports
from crashlens.plans.exports import classified_sql, missing_or_sql, whole_sql
from crashlens.plans.sql import wall_clock_sql
from crashlens.session import new_checkpoint
from crashlens.sources.export_lines import DATA, MALFORMED, classify_lines, field_value, missing_or
from crashlens.sources.schemas import EXPORT_COLUMNS, REPORT_SCHEMA
from crashlens.sources.sinks import write_csv
from crashlens.sources.tables import table_path

# Marks the end of a record. The control character is escaped first, so a text that holds it stays whole.
_ESCAPE = "\x1e"
_KEPT, _END = _ESCAPE + "0", _ESCAPE + "1"

# Each report with its group column.
REPORTS = {
    "city": (reports.top_cities, "City"),
    "street": (reports.top_streets, "Street"),
    "weather": (reports.top_weather, "Weather_Condition"),
    "hour": (reports.hourly_distribution, "Hour"),
    "day_night": (reports.day_night_split, "Day_Night"),
    "severity": (reports.severity_share, None),
    "city_severity": (reports.city_severity_share, "City"),
}


def split_records(content: Column) -> Column:
    """The records of a CSV file: its text cut at line breaks outside double quotes.

    Every second piece between quotes lies inside them, doubled quotes
    included. A quote that is never closed reaches to the end of the file.
    """
    def mark(piece: Column, number: Column) -> Column:
        piece = F.replace(piece, F.lit(_ESCAPE), F.lit(_KEPT))
        return F.when(number % 2 == 0, F.replace(piece, F.lit("\n"), F.lit(_END))).otherwise(piece)

    marked = F.array_join(F.transform(F.split(content, '"'), mark), '"')
    return F.transform(F.split(marked, _END), lambda record: F.replace(record, F.lit(_KEPT), F.lit(_ESCAPE)))


def file_records(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` for every record of whole CSV ``files``, numbered from 1."""
    records = files.select("file_name", F.posexplode(split_records(F.col("content"))).alias("place", "line"))
    return records.select("file_name", (F.col("place") + 1).cast("bigint").alias("line_no"), "line")


def clean_records(classified: DataFrame) -> DataFrame:
    """Each distinct data record once, missing severities as 0 and missing texts as ``0``."""
    fields = {name: missing_or(field_value(i)) for i, name in enumerate(EXPORT_COLUMNS)}
    fields["Severity"] = whole_number(fields["Severity"])
    distinct = classified.where(F.col("kind") == DATA).select(*[value.alias(name) for name, value in fields.items()]).distinct()
    return distinct.na.fill(0, ["Severity"]).na.fill("0")


def report_rows(name: str, clean: DataFrame) -> DataFrame:
    """One report on clean records as ``report, key, Severity, count``."""
    report, group = REPORTS[name]
    rows = report(clean)
    level = F.col("Severity") if "Severity" in rows.columns else F.lit(None)
    count = "severity_count" if "severity_count" in rows.columns else "count"
    key = F.col(group) if group else F.lit(None)
    return rows.select(F.lit(name).alias("report"), key.cast("string").alias("key"), level.cast("int").alias("Severity"), F.col(count).alias("count"))


def reports_from_csv_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All seven reports on the exported CSV files of ``accident_export_files``.

    Under ``output`` (a new folder in the checkpoint folder unless given) it replaces ``malformed``, the
    records set aside with their file name, ``clean.csv`` and one table ``report=<name>`` per report.
    """
    output = (output or new_checkpoint(spark, "reports_from_csv_files")).rstrip("/")
    classified = classify_lines(file_records(spark.read.parquet(table_path(tables_dir, "accident_export_files"))))
    malformed = classified.where(F.col("kind") == MALFORMED).select("file_name", "line_no", "line", F.col("field_count").alias("fields"))
    malformed.write.mode("overwrite").parquet(f"{output}/malformed")
    clean_records(classified).write.mode("overwrite").parquet(f"{output}/clean")
    clean = spark.read.parquet(f"{output}/clean")
    write_csv(clean, f"{output}/clean.csv")
    for name in REPORTS:
        report_rows(name, clean).drop("report").write.mode("overwrite").parquet(f"{output}/reports/report={name}")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{output}/reports").select(*REPORT_SCHEMA.names)


# -- SQL stating the result -------------------------------------------------------

_CLEAN_SQL = ", ".join(
    f"coalesce({whole_sql(missing_or_sql('fields[3]'))}, 0) AS Severity" if name == "Severity"
    else f"coalesce({missing_or_sql(f'fields[{i}]')}, '0') AS {name}"
    for i, name in enumerate(EXPORT_COLUMNS, 1)
)


def _top_sql(report: str, column: str, k: int) -> str:
    return f"""(SELECT '{report}' AS report, {column} AS key, CAST(NULL AS INTEGER) AS Severity, count(*) AS count
  FROM clean GROUP BY {column} ORDER BY count DESC, key LIMIT {k})"""


REPORTS_FROM_CSV_FILES_SQL = f"""
WITH records AS (
  SELECT file_name, 0 AS line_no,
         unnest(regexp_extract_all(content, '((?:[^"\\n]|"[^"]*(?:"|$))*)(?:\\n|$)', 1)) AS line
  FROM accident_export_files
), {classified_sql("records")}, clean AS (SELECT DISTINCT {_CLEAN_SQL} FROM k WHERE kind = 'data')
{_top_sql("city", "City", 20)} UNION ALL {_top_sql("street", "Street", 20)} UNION ALL {_top_sql("weather", "Weather_Condition", 30)}
UNION ALL SELECT 'hour', CAST(hour({wall_clock_sql("Start_Time")}) AS VARCHAR), NULL, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'day_night', CASE WHEN Civil_Twilight = 'Day' THEN 'Day' ELSE 'Night' END, NULL, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'severity', NULL, Severity, count(*) FROM clean GROUP BY Severity
UNION ALL SELECT 'city_severity', City, Severity, count(*) FROM clean GROUP BY City, Severity
"""
