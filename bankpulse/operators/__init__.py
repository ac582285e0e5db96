"""Table-agnostic relational building blocks the KPIs are composed of."""

from bankpulse.operators.aggregates import count_by, range_of, rounded_means_by, spread_ratio
from bankpulse.operators.extremes import rows_above_means, rows_at_extremes, rows_at_maxima, whole
from bankpulse.operators.ranking import top_k_with_ties

__all__ = [
    "count_by",
    "range_of",
    "rounded_means_by",
    "rows_above_means",
    "rows_at_extremes",
    "rows_at_maxima",
    "spread_ratio",
    "top_k_with_ties",
    "whole",
]
