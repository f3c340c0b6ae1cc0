"""Generic DataFrame operators; they take column names and know nothing of taxis."""

from farebox.operators.aggregates import (
    approx_distinct_count,
    count_rows,
    count_where,
    distinct_count,
    distinct_values,
    ranked_top_k,
)
from farebox.operators.columns import add_constants, lowercase_columns, rename_columns
from farebox.operators.dedup import keep_first_per_key
from farebox.operators.filters import on_dates_between, on_day, strictly_after
from farebox.operators.joins import bounded_broadcast, join_dimension_as

__all__ = [
    "add_constants",
    "approx_distinct_count",
    "bounded_broadcast",
    "count_rows",
    "count_where",
    "distinct_count",
    "distinct_values",
    "join_dimension_as",
    "keep_first_per_key",
    "lowercase_columns",
    "on_dates_between",
    "on_day",
    "ranked_top_k",
    "rename_columns",
    "strictly_after",
]
