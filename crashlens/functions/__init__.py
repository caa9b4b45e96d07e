"""Column expressions: times, labels, numbers and CSV fields.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none calls back into Python.
"""

from crashlens.functions.numbers import is_missing, ratio, row_sum, whole_number
from crashlens.functions.time import (
    as_instant,
    as_wall_clock,
    hour_of_day,
    iso_weekday,
    minutes_between,
    wall_clock,
    year_month,
)

__all__ = [
    "as_instant",
    "as_wall_clock",
    "hour_of_day",
    "is_missing",
    "iso_weekday",
    "minutes_between",
    "ratio",
    "row_sum",
    "wall_clock",
    "whole_number",
    "year_month",
]
