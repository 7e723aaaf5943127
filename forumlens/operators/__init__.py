"""Reusable DataFrame operators behind the queries."""

from forumlens.operators.compare import (
    bag_difference_counts,
    table_diff,
    table_diff_coerced,
    widen_to_common_types,
)
from forumlens.operators.relational import (
    conditional_pivot,
    full_outer_merge,
    group_aggregate,
    join_null_safe,
    join_with_suffixes,
    relocate_after,
    select_by_position,
    share_of_group,
    top_k,
    top_rows_per_group,
)

__all__ = [
    "bag_difference_counts",
    "conditional_pivot",
    "full_outer_merge",
    "group_aggregate",
    "join_null_safe",
    "join_with_suffixes",
    "relocate_after",
    "select_by_position",
    "share_of_group",
    "table_diff",
    "table_diff_coerced",
    "top_k",
    "top_rows_per_group",
    "widen_to_common_types",
]
