"""Threshold filters on per-movie statistics. Both thresholds are strict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report thresholds: more than 10 reviews and an average above 4.0 stars.
COUNT_ABOVE = 10
AVERAGE_ABOVE = 4.0


def filter_by_count(stats: DataFrame, more_than: int = COUNT_ABOVE) -> DataFrame:
    """Movies with strictly more than ``more_than`` reviews."""
    return stats.where(F.col("review_count") > F.lit(more_than))


def filter_by_average(stats: DataFrame, more_than: float = AVERAGE_ABOVE) -> DataFrame:
    """Movies whose unrounded average is strictly above ``more_than``.

    Spark orders NaN above every number, so ``NaN > 4.0`` would hold; the
    explicit ``isnan`` test keeps a NaN average out, as the threshold means.
    """
    avg = F.col("avg_rating")
    return stats.where((avg > F.lit(float(more_than))) & ~F.isnan(avg))
