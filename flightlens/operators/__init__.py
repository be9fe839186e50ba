"""Reusable DataFrame operators over flight records."""

from flightlens.operators.aggregate import count_by, mean_by, nest, not_null
from flightlens.operators.filters import endpoints, for_years, with_half_day
from flightlens.operators.ranking import COLLAPSE, KEEP, best_row, lowest_k, top_n

__all__ = [
    "COLLAPSE",
    "KEEP",
    "best_row",
    "count_by",
    "endpoints",
    "for_years",
    "lowest_k",
    "mean_by",
    "nest",
    "not_null",
    "top_n",
    "with_half_day",
]
