"""Table-level operators over per-movie statistics."""

from cinetally.operators.aggregates import (
    average_rating,
    count_reviews,
    merge_totals,
    one_title_per_movie,
    rating_totals,
)
from cinetally.operators.filters import AVERAGE_ABOVE, COUNT_ABOVE, filter_by_average, filter_by_count
from cinetally.operators.joins import attach_titles
from cinetally.operators.sorting import sort_by_average, sort_by_count

__all__ = [
    "AVERAGE_ABOVE",
    "COUNT_ABOVE",
    "attach_titles",
    "average_rating",
    "count_reviews",
    "filter_by_average",
    "filter_by_count",
    "merge_totals",
    "one_title_per_movie",
    "rating_totals",
    "sort_by_average",
    "sort_by_count",
]
