"""Long-to-wide pivots, semi-joins and stacked-bar offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_levels(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    levels: Sequence,
    prefix: str,
) -> DataFrame:
    """One row per ``index`` with a column ``<prefix><level>`` per listed level.

    The level list is fixed up front, so Spark needs no extra pass to discover
    pivot values and unlisted levels are simply left out. Cells with no row
    are 0. Rows with a NULL index are dropped.
    """
    wide = (
        df.where(F.col(index).isNotNull())
        .groupBy(index)
        .pivot(column, list(levels))
        .agg(F.sum(value))
    )
    renamed = [F.col(index)] + [
        F.coalesce(F.col(str(lv)), F.lit(0)).cast("double").alias(f"{prefix}{lv}") for lv in levels
    ]
    return wide.select(*renamed)


def keep_keys(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose ``on`` key appears in ``keys`` (a left semi-join).

    ``keys`` is expected to be small and bounded (a top-k list); it is
    broadcast so ``df`` is not shuffled.
    """
    return df.join(F.broadcast(keys), on=on, how="left_semi")


def stack_offsets(
    df: DataFrame,
    group,
    order: Sequence[Column],
    value: str,
    name: str = "stack_offset",
) -> DataFrame:
    """Exclusive running sum of ``value`` within ``group``: where each segment starts."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))
