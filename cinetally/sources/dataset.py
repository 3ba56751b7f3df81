"""Opening a text dataset: ``<base>/movies`` and ``<base>/reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.catalog import read_movies
from cinetally.sources.reviews import read_reviews


def load_text_dataset(
    spark: SparkSession, base: str, *, with_rating: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Typed ``(movies, reviews)`` from ``<base>/movies`` and ``<base>/reviews``.

    Each may be one file or a folder of files; each keeps its own layout
    (``movieId,title,genres`` and ``userId,movieId,rating,timestamp``). With
    ``with_rating=False`` the reviews carry only ``movie_id``.
    """
    base = base.rstrip("/")
    movies = read_movies(spark, f"{base}/movies")
    reviews = read_reviews(spark, f"{base}/reviews", with_rating=with_rating)
    return movies, reviews
