"""Per-movie aggregates.

All of them group by ``movie_id`` with algebraic aggregates (count, sum,
max), so Spark combines rows inside each map task before the shuffle: a movie
that holds a large share of the review log still sends one partial row per
task, and no single reducer receives that movie's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions import fail_unless


def _count_rows() -> Column:
    """Rows per group; the job fails if any of them has a NULL ``movie_id``.

    A NULL id would form a group of its own. The test runs inside the
    aggregate (``count(movie_id)`` equals ``count(*)`` exactly when no id is
    NULL), so it costs nothing per row and no later filter can skip it.
    """
    rows = F.count(F.lit(1))
    return fail_unless(F.count("movie_id") == rows, rows, "NULL movie_id in review rows")


def _sum_ratings() -> Column:
    """Sum of ratings per group; the job fails if any rating is NULL.

    ``count`` would count a row whose rating is NULL while ``sum`` skips it,
    silently skewing the average, so a NULL rating is treated as bad input.
    """
    return fail_unless(
        F.count("rating") == F.count(F.lit(1)), F.sum("rating").cast("double"), "NULL rating in review rows"
    )


def count_reviews(reviews: DataFrame) -> DataFrame:
    """``DataFrame[movie_id, review_count: bigint]``: review rows per movie.

    Every row counts, repeats and re-ratings included; movies without reviews
    do not appear.
    """
    return reviews.groupBy("movie_id").agg(_count_rows().alias("review_count"))


def rating_totals(reviews: DataFrame) -> DataFrame:
    """``DataFrame[movie_id, rating_sum: double, review_count: bigint]`` in one pass.

    A NaN rating makes that movie's sum NaN.
    """
    return reviews.groupBy("movie_id").agg(
        _sum_ratings().alias("rating_sum"), _count_rows().alias("review_count")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Add up partial totals per movie into one running total.

    ``totals`` holds ``movie_id`` and ``review_count`` and optionally
    ``rating_sum``, one row per partial (per batch, per task, ...); every row
    is added, repeats included. Merging any split of the rows and then
    merging the results gives the same totals.
    """
    aggregates = []
    if "rating_sum" in totals.columns:
        aggregates.append(F.sum("rating_sum").cast("double").alias("rating_sum"))
    aggregates.append(F.sum("review_count").cast("bigint").alias("review_count"))
    return totals.groupBy("movie_id").agg(*aggregates)


def average_rating(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` = total sum / total count, unrounded; drops ``rating_sum``.

    The average is always taken over the merged totals, never as an average
    of partial averages. A zero count gives NULL instead of failing.
    """
    avg = F.try_divide(F.col("rating_sum"), F.col("review_count").cast("double"))
    return totals.select("movie_id", avg.alias("avg_rating"), "review_count")


def one_title_per_movie(movies: DataFrame) -> DataFrame:
    """``DataFrame[movie_id, title]`` with one row per catalog id.

    A NULL title reads as the empty string. When an id carries several
    different titles the greatest one is kept, so the choice is repeatable;
    an id with one title, however often repeated, keeps exactly that title.
    """
    return movies.groupBy("movie_id").agg(F.max(F.coalesce(F.col("title"), F.lit(""))).alias("title"))
