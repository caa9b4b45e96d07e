"""Reusable DataFrame operators: counts, shares, rankings, pivots, de-duplication.

Each takes and returns a ``DataFrame`` and names its columns by argument, so
the same operator serves accidents, event messages and parsed export lines.
"""

from crashlens.operators.counting import (
    attach_totals,
    count_by,
    grand_total,
    key_order,
    severe_flag,
    severe_share,
    share_of_total,
    share_within,
    top_k_counts,
    top_k_per_group,
)
from crashlens.operators.quality import (
    bit_set,
    deduplicate,
    distinct_rows,
    drop_missing,
    duplicate_count,
    fill_missing,
    flag_mask,
    missing_counts,
    row_copies,
    row_count,
    row_digest,
)
from crashlens.operators.reshape import keep_keys, pivot_levels, stack_offsets

__all__ = [
    "attach_totals",
    "bit_set",
    "count_by",
    "deduplicate",
    "distinct_rows",
    "drop_missing",
    "duplicate_count",
    "fill_missing",
    "flag_mask",
    "grand_total",
    "keep_keys",
    "key_order",
    "missing_counts",
    "pivot_levels",
    "row_copies",
    "row_count",
    "row_digest",
    "severe_flag",
    "severe_share",
    "share_of_total",
    "share_within",
    "stack_offsets",
    "top_k_counts",
    "top_k_per_group",
]
