"""Classify and split the physical lines of exported accident CSV files.

A line is cleaned of one trailing carriage return and one leading byte-order
mark, then classified as a header (the twelve column names joined by commas,
wherever it occurs), empty, malformed (an unclosed quote or a field count
other than twelve) or data. Fields split on commas outside double quotes; a
quoted field loses its enclosing quotes and doubled quotes become one.

Everything is built from column expressions, so the splitting runs inside
whole-stage code generation on the executors. The field pattern uses
possessive quantifiers, so it runs in time linear in the line length even
for multi-kilobyte descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import wall_clock, whole_number
from crashlens.sources.schemas import EXPORT_COLUMNS, EXPORT_HEADER

# Texts that stand for a missing value in an exported field (the default
# missing-value markers of the pandas CSV reader), compared exactly.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# One field after a separating comma: runs of plain characters or quoted
# segments (a doubled quote inside a quoted field is two adjacent segments).
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'

HEADER, EMPTY, MALFORMED, DATA = "header", "empty", "malformed", "data"

# The byte-order mark some export files start with.
BOM = "\ufeff"


def stripped(line: Column) -> Column:
    """The line without one trailing carriage return and one leading U+FEFF.

    Uses prefix and suffix tests rather than regular expressions, so a long
    line is not scanned character by character.
    """
    no_cr = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - F.lit(1))).otherwise(line)
    return F.when(no_cr.startswith(BOM), F.substring(no_cr, F.lit(2), F.length(no_cr))).otherwise(no_cr)


def open_quote(text: Column) -> Column:
    """True when the text holds an odd number of double quotes."""
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return (quotes % 2) == 1


def raw_fields(text: Column) -> Column:
    """Fields of a line with balanced quotes, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes, doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_count(text: Column) -> Column:
    """Number of fields of a line with balanced quotes: commas outside quoted segments, plus one.

    Removing quoted segments pairwise leaves exactly the separating commas,
    so the count needs no field extraction.
    """
    unquoted = F.regexp_replace(text, r'"[^"]*+"', "")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    return commas + F.lit(1)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text`` (stripped line), ``kind``, ``field_count`` and ``raw_fields``.

    ``kind`` and ``field_count`` are cheap to compute, so filters on them
    (which Spark may push down to the scan) do not repeat the field split.
    ``field_count`` is NULL for header and empty lines and when a quote stays
    open. ``raw_fields`` holds the fields of data lines as written (quotes
    still on; see ``field_value``) and is NULL for every other kind. Fields
    are unquoted one position at a time rather than with a higher-order
    function, so the whole projection stays in generated code.
    """
    with_text = lines.withColumn("text", stripped(F.col(line_col)))
    t = F.col("text")
    is_header = t == F.lit(EXPORT_HEADER)
    is_empty = t == F.lit("")
    splittable = ~is_header & ~is_empty & ~open_quote(t)
    counted = with_text.withColumn("field_count", F.when(splittable, field_count(t)))
    n = F.col("field_count")
    kind = (
        F.when(is_header, F.lit(HEADER))
        .when(is_empty, F.lit(EMPTY))
        .when(n.isNull() | (n != F.lit(len(EXPORT_COLUMNS))), F.lit(MALFORMED))
        .otherwise(F.lit(DATA))
    )
    classified = counted.withColumn("kind", kind)
    return classified.withColumn("raw_fields", F.when(F.col("kind") == F.lit(DATA), raw_fields(t)))


def field_value(i: int, raw: str = "raw_fields") -> Column:
    """Unquoted value of field ``i`` (0-based) of a classified data line."""
    return unquote(F.col(raw)[i])


def missing_or(field: Column) -> Column:
    """The field, or NULL when it is one of ``MISSING_TOKENS``."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def typed_rows(classified: DataFrame) -> DataFrame:
    """One typed accident row per data line, keyed by file_name and line_no."""
    data = classified.where(F.col("kind") == F.lit(DATA))
    values = {name: missing_or(field_value(i)) for i, name in enumerate(EXPORT_COLUMNS)}
    typed = {
        **values,
        "Severity": whole_number(values["Severity"]),
        "Start_Time": wall_clock(values["Start_Time"]),
        "End_Time": wall_clock(values["End_Time"]),
    }
    return data.select("file_name", "line_no", *[typed[c].alias(c) for c in EXPORT_COLUMNS])
