"""Whole-row de-duplication, missing-value counts and zero fill.

Whole-row comparisons treat NULL as equal to NULL and NaN as equal to NaN,
which is how Spark's grouping compares values. De-duplication is a
``groupBy`` over all columns (or over a row digest when only counts are
needed), so identical copies are merged by the partial aggregate inside each
task before anything is shuffled; a row repeated a million times crosses the
network once per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.numbers import is_missing


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of the whole row: two 64-bit xxHash chains over its columns.

    Each column is hashed together with a NULL flag (so NULLs in different
    columns never look alike), -0.0 is hashed as 0.0 and NaN has one bit
    pattern, so rows equal under grouping semantics get equal digests. The
    chains run over the columns in opposite orders; two distinct rows share a
    digest with probability about 2^-128. Counting jobs group on the digest
    instead of all columns, so their shuffle carries 16 bytes per distinct
    row instead of the row itself (descriptions run to kilobytes).
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == F.lit(0.0), F.lit(0.0).cast(f.dataType)).otherwise(c)
        parts.append([c, c.isNull()])
    forward = [x for pair in parts for x in pair]
    backward = [x for pair in reversed(parts) for x in pair]
    return F.struct(F.xxhash64(*forward).alias("h1"), F.xxhash64(*backward).alias("h2"))


def flag_mask(flags: Sequence[Column]) -> Column:
    """Pack up to 63 boolean flags into one bigint, flag ``i`` in bit ``i``."""
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(flags)],
    )


def bit_set(mask: Column, i: int) -> Column:
    """True when bit ``i`` of ``mask`` is set."""
    return F.shiftright(mask, i).bitwiseAND(F.lit(1)) == F.lit(1)


def distinct_rows(df: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct whole row: its digest, copies and any ``carry`` columns.

    ``carry`` values must depend on the row content only (so all copies agree);
    they travel through the shuffle instead of the row.
    """
    carry = carry or {}
    keyed = df.select(row_digest(df).alias("_digest"), *[c.alias(n) for n, c in carry.items()])
    return keyed.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.any_value(n).alias(n) for n in carry]
    )


def row_count(df: DataFrame) -> DataFrame:
    """A one-row table with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def row_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct whole row once, with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct whole row; row order is not kept."""
    return df.dropDuplicates()


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus copies in one pass over ``df``."""
    return distinct_rows(df).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    )


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, missing, rows)`` per column: NULL, or NaN in floating columns.

    All counts and the row count are taken by one aggregate over ``df`` and
    then unpivoted, so the table is scanned once.
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_missing(c, types[c])).alias(c) for c in cols]
    )
    return wide.unpivot(["rows"], cols, "column_name", "missing").select("column_name", "missing", "rows")


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace missing values with zero in each column's own type.

    Numbers: NULL and NaN become 0. Text: NULL becomes ``"0"``. Booleans: NULL
    becomes false. Other types (timestamps, dates, binary) are left as they
    are; blank text and unparseable values are not missing.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(0).cast(t)).otherwise(c)
        elif isinstance(t, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif isinstance(t, T.StringType):
            c = F.coalesce(c, F.lit("0"))
        elif isinstance(t, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        out.append(c.alias(f.name))
    return df.select(*out)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or NaN) in any of ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)
