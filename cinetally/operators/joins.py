"""Attaching catalog titles to per-movie statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.aggregates import one_title_per_movie


def attach_titles(stats: DataFrame, movies: DataFrame, *, titles_unique: bool = False) -> DataFrame:
    """Left-join per-movie ``stats`` to one title per id; unknown ids get ``""``.

    The catalog is first reduced to one row per id, so repeated catalog
    entries never multiply statistics rows, and catalog movies without
    statistics never appear. Both sides are per-movie aggregates, so the join
    never sees raw review rows; Spark's adaptive execution picks a broadcast
    join from the measured size of the title side when it is small, and a
    shuffle join otherwise. Pass ``titles_unique=True`` when ``movies`` is
    already the output of :func:`one_title_per_movie`.
    """
    titles = movies if titles_unique else one_title_per_movie(movies)
    joined = stats.join(titles, on="movie_id", how="left")
    return joined.select(*stats.columns, F.coalesce(F.col("title"), F.lit("")).alias("title"))
