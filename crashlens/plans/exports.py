"""Jobs over the raw lines of exported accident CSV files.

Parsing exports into typed rows with a quarantine for malformed lines,
header removal, per-file line profiles, missing-token audits and the
severity share computed straight from field positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import field_at
from crashlens.operators import count_by, share_of_total
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.export_lines import (
    DATA,
    EMPTY,
    HEADER,
    MALFORMED,
    MISSING_TOKENS,
    classify_lines,
    field_value,
    stripped,
    typed_rows,
)
from crashlens.sources.schemas import EXPORT_COLUMNS, EXPORT_HEADER
from crashlens.sources.tables import read_csv_lines


def parse_export(lines: DataFrame) -> DataFrame:
    """Typed accident rows of every data line, repeated lines included."""
    return typed_rows(classify_lines(lines))


def malformed_lines_of(lines: DataFrame) -> DataFrame:
    """Lines that are neither header nor empty and do not split into twelve fields."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == F.lit(MALFORMED)).select(
        "file_name", "line_no", "line", F.col("field_count").cast("int").alias("fields")
    )


def without_headers(lines: DataFrame) -> DataFrame:
    """Every line except header lines (wherever they occur), unchanged."""
    return lines.where(stripped(F.col("line")) != F.lit(EXPORT_HEADER))


def severity_share_by_position(lines: DataFrame, index: int = 2) -> DataFrame:
    """Counts and fractions of the ``index``-th comma-separated element, quotes ignored.

    Reads the key as written (so ``2`` and ``2.0`` differ); lines with fewer
    elements form the NULL key. Empty and malformed lines count too.
    """
    keys = without_headers(lines).select(field_at(stripped(F.col("line")), index).alias("Severity"))
    return share_of_total(count_by(keys, "Severity"))


def file_profile_of(lines: DataFrame) -> DataFrame:
    """Per export file: all lines and how many are header, empty, data and malformed."""
    classified = classify_lines(lines)
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == HEADER).alias("header_lines"),
        F.count_if(kind == EMPTY).alias("empty_lines"),
        F.count_if(kind == DATA).alias("data_lines"),
        F.count_if(kind == MALFORMED).alias("malformed_lines"),
    )


def null_token_audit_of(lines: DataFrame) -> DataFrame:
    """How often each missing-value token appears in each column of the data lines."""
    data = classify_lines(lines).where(F.col("kind") == F.lit(DATA))
    values = data.select(*[field_value(i).alias(name) for i, name in enumerate(EXPORT_COLUMNS)])
    cells = values.unpivot([], EXPORT_COLUMNS, "column_name", "token")
    tokens = cells.where(F.col("token").isin(*MISSING_TOKENS))
    return count_by(tokens, ["column_name", "token"])


def load_accident_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accident rows parsed from the exported CSV lines."""
    return parse_export(read_csv_lines(spark, tables_dir))


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines without any header line."""
    return without_headers(read_csv_lines(spark, tables_dir))


def severity_share_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity counts and fractions from the third field of every non-header line."""
    return severity_share_by_position(read_csv_lines(spark, tables_dir))


def csv_null_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value tokens per column of the exported CSV."""
    return null_token_audit_of(read_csv_lines(spark, tables_dir))


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot be parsed into twelve fields."""
    return malformed_lines_of(read_csv_lines(spark, tables_dir))


def csv_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, empty, data and malformed line counts per export file."""
    return file_profile_of(read_csv_lines(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NAMES_SQL = ", ".join(f"'{c}'" for c in EXPORT_COLUMNS)


def classified_sql(source: str) -> str:
    """SQL steps from ``source (file_name, line_no, line)`` to ``k``, each line with its kind and fields."""
    return f"""s AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS text
  FROM {source}
), c AS (
  SELECT *,
         text = '{EXPORT_HEADER}' AS is_header,
         text = '' AS is_empty,
         (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS open_quote
  FROM s
), f AS (
  SELECT *,
         CASE WHEN NOT is_header AND NOT is_empty AND NOT open_quote THEN
           list_transform(
             regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*")*)', 1),
             lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
         END AS fields
  FROM c
), k AS (
  SELECT *,
         CASE WHEN is_header THEN 'header' WHEN is_empty THEN 'empty'
              WHEN fields IS NULL OR len(fields) <> 12 THEN 'malformed' ELSE 'data' END AS kind
  FROM f
)
"""


_CLASSIFIED_SQL = "WITH " + classified_sql("accident_csv_lines")


def missing_or_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_TOKENS_SQL}) THEN {expr} END"


def whole_sql(expr: str) -> str:
    d = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN isfinite({d}) AND floor({d}) = {d} THEN TRY_CAST({d} AS INTEGER) END"


def _time_sql(expr: str) -> str:
    return wall_clock_sql(expr)


LOAD_ACCIDENT_CSV_SQL = _CLASSIFIED_SQL + "SELECT file_name, line_no, " + ", ".join(
    (
        f"{whole_sql(missing_or_sql(f'fields[{i + 1}]'))} AS {c}"
        if c == "Severity"
        else f"{_time_sql(missing_or_sql(f'fields[{i + 1}]'))} AS {c}"
        if c in ("Start_Time", "End_Time")
        else f"{missing_or_sql(f'fields[{i + 1}]')} AS {c}"
    )
    for i, c in enumerate(EXPORT_COLUMNS)
) + " FROM k WHERE kind = 'data'"

CSV_MALFORMED_LINES_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, line, CAST(len(fields) AS INTEGER) AS fields FROM k WHERE kind = 'malformed'
"""

DROP_HEADER_LINES_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no, line FROM k WHERE NOT is_header
"""

CSV_FILE_PROFILE_SQL = _CLASSIFIED_SQL + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines
FROM k GROUP BY file_name
"""

CSV_NULL_TOKEN_AUDIT_SQL = _CLASSIFIED_SQL + f"""
, cells AS (
  SELECT unnest(fields) AS token, unnest(range(1, 13)) AS pos FROM k WHERE kind = 'data'
)
SELECT ([{_NAMES_SQL}])[pos] AS column_name, token, count(*) AS count
FROM cells WHERE token IN ({_TOKENS_SQL}) GROUP BY 1, 2
"""

SEVERITY_SHARE_FROM_LINES_SQL = _CLASSIFIED_SQL + """
, keys AS (
  SELECT CASE WHEN len(string_split(text, ',')) >= 3 THEN string_split(text, ',')[3] END AS Severity
  FROM k WHERE NOT is_header
)
SELECT Severity, count(*) AS count, count(*) / (SELECT count(*) FROM keys) AS share
FROM keys GROUP BY Severity
"""
