"""Report orderings: ascending, numeric, every row kept.

``orderBy`` is a range-partitioned parallel sort. Ties on the main key are
broken by the remaining columns, which makes the output repeatable and,
just as important at scale, spreads rows that share one popular count over
many range partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tie_breakers(df: DataFrame, main: str) -> list:
    preferred = ["title", "avg_rating", "review_count", "movie_id"]
    return [F.col(c).asc() for c in preferred if c in df.columns and c != main]


def sort_by_count(df: DataFrame) -> DataFrame:
    """Order by ``review_count`` ascending (2 before 10)."""
    return df.orderBy(F.col("review_count").asc(), *_tie_breakers(df, "review_count"))


def sort_by_average(df: DataFrame) -> DataFrame:
    """Order by ``avg_rating`` ascending; NaN averages come after every number."""
    return df.orderBy(F.col("avg_rating").asc(), *_tie_breakers(df, "avg_rating"))
