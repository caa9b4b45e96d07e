"""Counting, ranking and share operators.

All counts go through ``groupBy(...).count()``, which Spark plans as a partial
aggregate before the shuffle and a final one after it; a key holding a third
of all rows therefore costs one partial row per task, not a hot reducer.
Shares of a grand total use a scalar subquery over the aggregated counts, so
no cross join and no single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.numbers import ratio


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_order(keys, nulls_last: bool = True) -> list[Column]:
    """Ascending sort columns for ``keys`` (binary string order)."""
    return [F.asc_nulls_last(k) if nulls_last else F.asc_nulls_first(k) for k in _keys(keys)]


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key; a NULL key is a group of its own."""
    out = df.groupBy(*_keys(keys)).count()
    return out if name == "count" else out.withColumnRenamed("count", name)


def top_k_counts(
    df: DataFrame,
    keys,
    k: int,
    name: str = "count",
    tie_break: Sequence[Column] | None = None,
) -> DataFrame:
    """The ``k`` most frequent keys, ties broken by key ascending with NULL last.

    Sort and limit stay adjacent so Spark plans a ``TakeOrderedAndProject``:
    each task keeps its own top ``k`` and only those rows reach the final
    merge.
    """
    counts = count_by(df, keys, name)
    order = [F.desc(name)] + list(tie_break if tie_break is not None else key_order(keys))
    return counts.orderBy(*order).limit(k)


def grand_total(counts: DataFrame, col: str = "count") -> Column:
    """The sum of ``col`` over ``counts`` as a scalar subquery column."""
    return counts.agg(F.sum(col)).scalar()


def share_of_total(
    counts: DataFrame,
    count_col: str = "count",
    name: str = "share",
    scale: float = 1.0,
) -> DataFrame:
    """Add each group's fraction (or ``scale``-d percentage) of all counted rows."""
    return counts.withColumn(name, ratio(F.col(count_col), grand_total(counts, count_col), scale))


def share_within(
    df: DataFrame,
    group,
    category,
    count_name: str = "severity_count",
    total_name: str = "total_count",
    pct_name: str = "percentage",
) -> DataFrame:
    """Each category's count and percentage of its group.

    Counts are taken per (group, category) first; the group totals are then a
    window sum over those aggregated rows, so the raw table is scanned once
    and a hot group adds only one row per category to its window partition.
    """
    g, c = _keys(group), _keys(category)
    counts = count_by(df, g + c, count_name)
    w = Window.partitionBy(*g)
    return counts.withColumn(total_name, F.sum(count_name).over(w)).withColumn(
        pct_name, ratio(F.col(count_name), F.col(total_name), 100.0)
    )


def attach_totals(counts: DataFrame, totals: DataFrame, key) -> DataFrame:
    """Inner equi-join of per-pair counts to per-group totals; a NULL key matches nothing.

    ``share_within`` computes the same totals with a window over one scan;
    this join form suits totals that come from another source.
    """
    return counts.join(totals, on=_keys(key), how="inner")


def top_k_per_group(
    df: DataFrame,
    group,
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; ``rank_name`` is 1, 2, 3..."""
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def severe_flag(severity="Severity") -> Column:
    """1 for severity 3 or 4, else 0 (NULL severity is never severe)."""
    c = F.col(severity) if isinstance(severity, str) else severity
    return F.when(c.isin(3, 4), F.lit(1)).otherwise(F.lit(0))


def severe_share(df: DataFrame, keys, severity="Severity") -> DataFrame:
    """Rows, severe rows and their share per key."""
    return (
        df.groupBy(*_keys(keys))
        .agg(F.count(F.lit(1)).alias("count"), F.sum(severe_flag(severity)).cast("bigint").alias("severe_count"))
        .withColumn("severe_share", ratio("severe_count", "count"))
    )
