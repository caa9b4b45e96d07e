"""Numeric column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part, total, scale: float = 1.0) -> Column:
    """``part / total * scale`` as a double, NULL when ``total`` is 0.

    The division comes first so that percentages agree bit for bit with
    ``part / total * 100`` written in SQL.
    """
    q = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return q if scale == 1.0 else q * F.lit(float(scale))


def row_sum(cols) -> Column:
    """Sum of columns within a row, missing values skipped."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0.0)) for c in cols])


# A decimal number as text; Java's own type suffixes (`2d`, `2f`) are not part of one.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def whole_number(text) -> Column:
    """The integer a numeric text denotes (``'2'`` and ``'2.0'`` give 2); NULL otherwise.

    Non-numeric text, NaN, infinities, fractions and values outside the int
    range give NULL.
    """
    c = _col(text).cast("string")
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))) & (F.floor(d) == d)
    return F.when(whole, d.try_cast("int"))


def is_missing(c, data_type) -> Column:
    """NULL, or NaN for floating columns."""
    col = _col(c)
    if data_type.typeName() in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()
