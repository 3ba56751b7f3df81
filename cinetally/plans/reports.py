"""The two reports, over any catalog and review DataFrames.

Each report is one lazy plan: aggregate the review log per movie (partial
aggregation before the shuffle), filter, attach titles from the catalog
reduced to one row per id, then sort. Aggregating before the join matters:
Catalyst does not push an aggregate below a join by itself, and joining raw
review rows to titles would shuffle the whole log.

``movies`` needs ``movie_id`` and ``title``; ``reviews`` needs ``movie_id``
and, for the top-rated report, ``rating``. Saved partial totals
(``movie_id``, ``rating_sum``, ``review_count``) can stand in for the review
log in the ``*_from_totals`` variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinetally.operators import (
    AVERAGE_ABOVE,
    COUNT_ABOVE,
    attach_titles,
    average_rating,
    count_reviews,
    filter_by_average,
    filter_by_count,
    merge_totals,
    rating_totals,
    sort_by_average,
    sort_by_count,
)


def _popularity_rows(counts: DataFrame, movies: DataFrame, ordered: bool, titles_unique: bool = False) -> DataFrame:
    # A count of zero cannot come from review rows, but saved totals could hold one.
    rows = attach_titles(filter_by_count(counts, 0), movies, titles_unique=titles_unique)
    if ordered:
        rows = sort_by_count(rows)
    return rows.select("review_count", "title")


def _top_rated_rows(
    totals: DataFrame,
    movies: DataFrame,
    count_above: int,
    average_above: float,
    ordered: bool,
    titles_unique: bool = False,
) -> DataFrame:
    stats = filter_by_average(filter_by_count(average_rating(totals), count_above), average_above)
    rows = attach_titles(stats, movies, titles_unique=titles_unique)
    if ordered:
        rows = sort_by_average(rows)
    return rows.select("title", "avg_rating", "review_count")


def popularity(
    movies: DataFrame, reviews: DataFrame, *, ordered: bool = True, titles_unique: bool = False
) -> DataFrame:
    """``DataFrame[review_count, title]``: every reviewed movie, least reviewed first.

    Grouping is by id, so titles may repeat; an id missing from the catalog
    gets an empty title. ``titles_unique=True`` says ``movies`` already holds
    one title per id.
    """
    return _popularity_rows(count_reviews(reviews), movies, ordered, titles_unique)


def top_rated(
    movies: DataFrame,
    reviews: DataFrame,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
    ordered: bool = True,
    titles_unique: bool = False,
) -> DataFrame:
    """``DataFrame[title, avg_rating, review_count]``, lowest average first.

    Keeps movies with more than ``count_above`` reviews and an unrounded
    average above ``average_above``; both tests are strict and a NaN
    average fails.
    """
    return _top_rated_rows(rating_totals(reviews), movies, count_above, average_above, ordered, titles_unique)


def popularity_from_totals(movies: DataFrame, totals: DataFrame, *, ordered: bool = True) -> DataFrame:
    """The popularity report rebuilt from saved partial totals."""
    return _popularity_rows(merge_totals(totals.select("movie_id", "review_count")), movies, ordered)


def top_rated_from_totals(
    movies: DataFrame,
    totals: DataFrame,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
    ordered: bool = True,
) -> DataFrame:
    """The top-rated report rebuilt from saved partial totals (sum over count, never mean of means)."""
    return _top_rated_rows(merge_totals(totals), movies, count_above, average_above, ordered)
