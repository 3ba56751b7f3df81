"""When the reception of a movie changed: its history in periods of steady rating."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.dates import utc_month


def _first_months(penalty: float):
    """A function of a movie's monthly counts, sums and sums of squares: for each month, where its period begins."""

    # Defined in here, so that it travels to the executors by value.
    def divide(counts, sums, squares) -> list[int]:
        from fractions import Fraction

        import numpy as np

        months = len(counts)
        n, total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, sums, squares))
        # Rounding stays below this; what is closer together is compared exactly.
        slack = 1e-12 * (square[-1] + penalty * months)
        costs, ends = np.zeros(months + 1), [0] * months

        def exact_cost(first: int, end: int) -> Fraction:
            """The cost of a period from ``first`` up to ``end``, and of the best division of all after it."""
            cost = Fraction(0)
            while True:
                parts = (Fraction(float(x[end] - x[first])) for x in (n, total, square))
                rows, ratings, squared = parts
                cost += squared - ratings * ratings / rows + Fraction(penalty)
                if end == months:
                    return cost
                first, end = end, ends[end]

        for first in range(months - 1, -1, -1):
            rows, ratings, squared = (x[first + 1:] - x[first] for x in (n, total, square))
            found = squared - ratings * ratings / rows + penalty + costs[first + 1:]
            close = [first + 1 + int(i) for i in np.flatnonzero(found <= found.min() + slack)]
            # Among equal costs the longest first period is taken.
            ends[first] = close[0] if len(close) == 1 else min(close, key=lambda end: (exact_cost(first, end), -end))
            costs[first] = found[ends[first] - first - 1]
        starts, first = [], 0
        while first < months:
            starts += [first] * (ends[first] - first)
            first = ends[first]
        return starts

    @F.pandas_udf("array<int>")
    def first_months(counts: pd.Series, sums: pd.Series, squares: pd.Series) -> pd.Series:
        return pd.Series([divide(*movie) for movie in zip(counts, sums, squares)])

    return first_months


def rating_change_points(reviews: DataFrame, *, penalty: float = 7.0) -> DataFrame:
    """``movie_id, first_month, last_month, avg_rating, review_count`` for each period of steady rating.

    A movie's months with finite ratings, by ``loaded_at`` in UTC, are divided
    into periods of successive months. The best division has the smallest sum of
    squared differences between ratings and the average of their period, plus
    ``penalty`` for each period. Of equally good ones, that with the longer
    first differing period is taken.

    The log is reduced to three numbers per movie and month before a movie's
    months are put side by side, so a popular movie is no larger than others.
    """
    rating = F.col("rating")
    months = (
        reviews.where(F.abs(rating) < float("inf"))  # NaN is greater than infinity
        .groupBy("movie_id", utc_month("loaded_at").alias("month"))
        .agg(F.count("*").alias("reviews"), F.sum(rating).alias("ratings"), F.sum(rating * rating).alias("squares"))
    )
    movies = months.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("month", "reviews", "ratings", "squares"))).alias("months"))
    first = _first_months(penalty)("months.reviews", "months.ratings", "months.squares")
    rows = movies.withColumn("first", first).select("movie_id", F.explode(F.arrays_zip("months", "first")).alias("row"))
    return (
        rows.select("movie_id", "row.months.*", "row.first").groupBy("movie_id", "first")
        .agg(
            F.min("month").alias("first_month"), F.max("month").alias("last_month"),
            (F.sum("ratings") / F.sum("reviews")).alias("avg_rating"), F.sum("reviews").alias("review_count"),
        )
        .drop("first")
    )
