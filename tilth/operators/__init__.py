"""Table operators built from DataFrame calls."""

from tilth.operators.aggregate import collapse
from tilth.operators.columns import normalize_headers, rename_by_position, select_range, union_by_name
from tilth.operators.joins import null_safe_join, null_safe_semi
from tilth.operators.ordering import by_level, sort_rows
from tilth.operators.reshape import spread

__all__ = [
    "by_level",
    "collapse",
    "normalize_headers",
    "null_safe_join",
    "null_safe_semi",
    "rename_by_position",
    "select_range",
    "sort_rows",
    "spread",
    "union_by_name",
]
