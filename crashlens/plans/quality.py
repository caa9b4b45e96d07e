"""Data-quality jobs on the raw accident table.

Profiling, de-duplication and zero fill, missing-value reports, validation
rules with a quarantine, ID revision analysis and the partitioned columnar
store. Whole-row comparisons treat NULL as equal to NULL and NaN as equal
to NaN. Jobs that only count key each row by two 64-bit hashes of its
content, so their shuffles carry 16 bytes per distinct row; jobs that return
rows group on the columns themselves. Either way identical copies collapse
inside each task before the shuffle, so a row repeated a million times costs
one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import is_missing, ratio, wall_clock
from crashlens.operators import (
    bit_set,
    count_by,
    deduplicate,
    distinct_rows,
    fill_missing,
    flag_mask,
    missing_counts,
    row_copies,
    row_digest,
    top_k_counts,
)
from crashlens.plans.sql import wall_clock_sql
from crashlens.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA
from crashlens.sources.tables import read_accidents

# -- profile and missing values ----------------------------------------------


def profile_of(accidents: DataFrame) -> DataFrame:
    """``(metric, column_name, value)``: rows, surplus duplicates, then missing values per column.

    Missing values are counted over the distinct rows. Rows are keyed by a
    digest and carry only a bitmask of their missing columns through the
    shuffle; one aggregate over the distinct rows yields every figure.
    """
    types = {f.name: f.dataType for f in accidents.schema.fields}
    cols = list(accidents.columns)
    mask = flag_mask([is_missing(c, types[c]) for c in cols])
    distinct = distinct_rows(accidents, {"_missing": mask})
    figures = distinct.agg(
        F.sum("_copies").cast("bigint").alias("_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("_duplicates"),
        *[F.count_if(bit_set(F.col("_missing"), i)).alias(c) for i, c in enumerate(cols)],
    )
    stacked = figures.unpivot([], ["_rows", "_duplicates", *cols], "column_name", "value")
    metric = (
        F.when(F.col("column_name") == "_rows", "rows")
        .when(F.col("column_name") == "_duplicates", "duplicates")
        .otherwise("missing")
    )
    return stacked.select(
        metric.alias("metric"),
        F.when(~F.col("column_name").isin("_rows", "_duplicates"), F.col("column_name")).alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
    )


def missing_report_of(accidents: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column over all rows, with their share."""
    return missing_counts(accidents).select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        ratio(F.col("missing"), F.col("rows")).alias("share"),
    )


def clean_of(accidents: DataFrame) -> DataFrame:
    """Distinct rows with missing values replaced by zero in each column's type.

    De-duplication comes first, so rows that become equal only through the
    fill both stay.
    """
    return fill_missing(deduplicate(accidents))


def accident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, surplus duplicates and missing values per column."""
    return profile_of(read_accidents(spark, tables_dir))


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and their share per column of the raw table."""
    return missing_report_of(read_accidents(spark, tables_dir))


def clean_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated, zero-filled accident table."""
    return clean_of(read_accidents(spark, tables_dir))


# -- inspection -------------------------------------------------------------


def preview_of(accidents: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ID, then Description, End_Time and Severity (NULL first)."""
    return accidents.orderBy(
        F.asc_nulls_first("ID"),
        F.asc_nulls_first("Description"),
        F.asc_nulls_first("End_Time"),
        F.asc_nulls_first("Severity"),
    ).limit(n)


def severity_levels_of(df: DataFrame) -> DataFrame:
    """Distinct severity levels present, NULL included, ascending with NULL first."""
    return df.select("Severity").distinct().orderBy(F.asc_nulls_first("Severity"))


def accident_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five accident rows in a repeatable order."""
    return preview_of(read_accidents(spark, tables_dir))


def observed_severity_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity levels present in the accident table."""
    return severity_levels_of(read_accidents(spark, tables_dir))


# -- repeated and revised IDs -----------------------------------------------


def id_versions(accidents: DataFrame) -> DataFrame:
    """Per ID: distinct row contents (versions) and rows (copies).

    Rows are keyed by (ID, row digest), so only IDs and digests are shuffled.
    """
    keyed = accidents.select("ID", row_digest(accidents).alias("_digest"))
    per_version = keyed.groupBy("ID", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    return per_version.groupBy("ID").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast("bigint").alias("copies")
    )


def conflicting_ids_of(accidents: DataFrame) -> DataFrame:
    """IDs carried by at least two distinct row contents."""
    return id_versions(accidents).where(F.col("versions") >= 2)


def revision_order(df: DataFrame) -> Column:
    """How revisions of one ID are ordered, latest last.

    The revision with the latest parseable clearance time (End_Time) is the
    current one; then the latest weather observation and start time; a digest
    of the whole row breaks any remaining tie, so the choice never depends
    on arrival order or partitioning and no second copy of the row is shuffled.
    """
    return F.struct(
        wall_clock("End_Time").alias("end"),
        wall_clock("Weather_Timestamp").alias("weather"),
        wall_clock("Start_Time").alias("start"),
        row_digest(df).alias("row"),
    )


def current_state_of(accidents: DataFrame) -> DataFrame:
    """One current row per ID, with its number of distinct versions and copies.

    Copies collapse in the first aggregate; the latest revision per ID is
    then picked with ``max_by`` inside a second aggregate, which keeps one
    candidate per ID per task, so an ID with many rows never gathers them in
    one place.
    """
    distinct = row_copies(accidents, "_copies")
    latest = distinct.groupBy("ID").agg(
        F.max_by(F.struct(*[F.col(c) for c in accidents.columns]), revision_order(accidents)).alias("current"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").cast("bigint").alias("copies"),
    )
    return latest.select("current.*", "versions", "copies")


def conflicting_accident_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report IDs occurring with more than one row content."""
    return conflicting_ids_of(read_accidents(spark, tables_dir))


def accident_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per accident ID."""
    return current_state_of(read_accidents(spark, tables_dir))


def top_cities_deduplicated_of(accidents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with most distinct whole rows.

    Distinct rows are found by (City, row digest), so the shuffle carries a
    city and a digest per distinct row, not the row.
    """
    keyed = accidents.select("City", row_digest(accidents).alias("_digest"))
    return top_k_counts(keyed.distinct().select("City"), "City", k)


def top_cities_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 cities with most accidents after whole-row repeats are removed."""
    return top_cities_deduplicated_of(read_accidents(spark, tables_dir))


# -- validation -------------------------------------------------------------


def validation_rules(df: DataFrame) -> dict[str, Column]:
    """Row-level validation rules: name -> condition that marks a failing row."""
    start, end = wall_clock("Start_Time"), wall_clock("End_Time")
    sev = F.col("Severity")
    return {
        "severity_missing": sev.isNull(),
        "severity_out_of_range": sev.isNotNull() & ~sev.between(1, 4),
        "start_time_missing": F.col("Start_Time").isNull(),
        "start_time_unparseable": F.col("Start_Time").isNotNull() & start.isNull(),
        "end_before_start": F.coalesce(end < start, F.lit(False)),
        "city_missing": F.col("City").isNull(),
    }


RULE_NAMES = [
    "severity_missing",
    "severity_out_of_range",
    "start_time_missing",
    "start_time_unparseable",
    "end_before_start",
    "city_missing",
    "duplicate_row",
]


def validation_counts_of(accidents: DataFrame) -> DataFrame:
    """Rows failing each rule, including surplus whole-row copies; every rule listed.

    Rules depend only on row content, so each distinct row (keyed by its
    digest) carries a bitmask of the rules it fails and its copy count; the
    duplicate count falls out of the same aggregate.
    """
    rules = validation_rules(accidents)
    distinct = distinct_rows(accidents, {"_failed": flag_mask(list(rules.values()))})
    figures = distinct.agg(
        *[F.sum(F.when(bit_set(F.col("_failed"), i), F.col("_copies")).otherwise(F.lit(0))).cast("bigint").alias(name)
          for i, name in enumerate(rules)],
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_row"),
    )
    return figures.unpivot([], RULE_NAMES, "rule", "rows").select(
        "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def validation_failures_of(accidents: DataFrame) -> DataFrame:
    """Rows failing any row-level rule, with the names of the rules they fail."""
    rules = validation_rules(accidents)
    names = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull()
    )
    return accidents.withColumn("failed_rules", names).where(F.size("failed_rules") > 0)


def unparseable_start_times_of(accidents: DataFrame) -> DataFrame:
    """Start-time texts that are present but do not parse, with their row counts."""
    bad = accidents.select("Start_Time").where(
        F.col("Start_Time").isNotNull() & wall_clock("Start_Time").isNull()
    )
    return count_by(bad, "Start_Time")


def accident_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validation rule."""
    return validation_counts_of(read_accidents(spark, tables_dir))


def unparseable_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally of start-time texts that do not parse."""
    return unparseable_start_times_of(read_accidents(spark, tables_dir))


# -- partitioned store ------------------------------------------------------


def with_start_year(accidents: DataFrame) -> DataFrame:
    """Every row unchanged plus ``start_year`` of the parsed start time (NULL if it does not parse)."""
    return accidents.withColumn("start_year", F.year(wall_clock("Start_Time")).cast("int"))


def accidents_partitioned_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accident rows as stored by State and start year."""
    return with_start_year(read_accidents(spark, tables_dir))


# -- SQL stating each result ------------------------------------------------------

_FLOATING = {f.name for f in ACCIDENT_SCHEMA.fields if f.dataType.typeName() in ("double", "float")}


def _missing_sql(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if col in _FLOATING else f"({col} IS NULL)"


ACCIDENT_PROFILE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM accidents)\n"
    "SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, count(*) AS value FROM accidents\n"
    "UNION ALL SELECT 'duplicates', NULL, (SELECT count(*) FROM accidents) - (SELECT count(*) FROM d)\n"
    + "".join(
        f"UNION ALL SELECT 'missing', '{c}', CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) FROM d\n"
        for c in ACCIDENT_COLUMNS
    )
)

MISSING_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) AS share FROM accidents"
    for c in ACCIDENT_COLUMNS
)


def _fill_sql(field) -> str:
    name, t = field.name, field.dataType.typeName()
    if t in ("double", "float"):
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0 ELSE {name} END AS {name}"
    if t in ("integer", "long", "short", "byte"):
        return f"coalesce({name}, 0) AS {name}"
    if t == "string":
        return f"coalesce({name}, '0') AS {name}"
    if t == "boolean":
        return f"coalesce({name}, false) AS {name}"
    return name


CLEAN_ACCIDENTS_SQL = (
    "SELECT " + ", ".join(_fill_sql(f) for f in ACCIDENT_SCHEMA.fields)
    + " FROM (SELECT DISTINCT * FROM accidents)"
)

ACCIDENT_PREVIEW_SQL = """
SELECT * FROM accidents
ORDER BY ID ASC NULLS FIRST, Description ASC NULLS FIRST, End_Time ASC NULLS FIRST, Severity ASC NULLS FIRST
LIMIT 5
"""

OBSERVED_SEVERITY_LEVELS_SQL = "SELECT DISTINCT Severity FROM accidents ORDER BY Severity ASC NULLS FIRST"

CONFLICTING_ACCIDENT_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS _copies FROM accidents GROUP BY ALL)
SELECT ID, count(*) AS versions, CAST(sum(_copies) AS BIGINT) AS copies FROM d
GROUP BY ID HAVING count(*) >= 2
"""

TOP_CITIES_DEDUPLICATED_SQL = """
SELECT City, count(*) AS count FROM (SELECT DISTINCT * FROM accidents)
GROUP BY City ORDER BY count DESC, City ASC NULLS LAST LIMIT 20
"""

_S = wall_clock_sql("Start_Time")
_E = wall_clock_sql("End_Time")

ACCIDENT_VALIDATION_SQL = f"""
WITH t AS (SELECT *, {_S} AS s, {_E} AS e FROM accidents)
SELECT 'severity_missing' AS rule, count(*) FILTER (WHERE Severity IS NULL) AS rows FROM t
UNION ALL SELECT 'severity_out_of_range', count(*) FILTER (WHERE Severity IS NOT NULL AND Severity NOT BETWEEN 1 AND 4) FROM t
UNION ALL SELECT 'start_time_missing', count(*) FILTER (WHERE Start_Time IS NULL) FROM t
UNION ALL SELECT 'start_time_unparseable', count(*) FILTER (WHERE Start_Time IS NOT NULL AND s IS NULL) FROM t
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE e < s) FROM t
UNION ALL SELECT 'city_missing', count(*) FILTER (WHERE City IS NULL) FROM t
UNION ALL SELECT 'duplicate_row', (SELECT count(*) FROM accidents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accidents))
"""

UNPARSEABLE_START_TIMES_SQL = f"""
SELECT Start_Time, count(*) AS count FROM accidents
WHERE Start_Time IS NOT NULL AND {_S} IS NULL GROUP BY Start_Time
"""

ACCIDENTS_PARTITIONED_STORE_SQL = f"SELECT *, CAST(year({_S}) AS INTEGER) AS start_year FROM accidents"
