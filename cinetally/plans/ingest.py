"""Ingest jobs: validated text files in, typed Parquet tables out.

Reading is positional with no schema inference, the first line of every file
is dropped, and a malformed line fails the whole run. The target folder must
not exist; Spark's commit protocol publishes it only when every task has
succeeded, so a failed run leaves no partial table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.sources.catalog import read_movies
from cinetally.sources.dataset import load_text_dataset
from cinetally.sources.files import require_absent
from cinetally.sources.reviews import read_reviews


def _write_table(df: DataFrame, target: str) -> DataFrame:
    require_absent(df.sparkSession, target)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def ingest_catalog(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse catalog text at ``source`` into a ``(movie_id INT, title STRING)`` table at ``target``."""
    return _write_table(read_movies(spark, source), target)


def ingest_reviews(spark: SparkSession, source: str, target: str, *, with_rating: bool = True) -> DataFrame:
    """Parse review text at ``source`` into a ``(movie_id INT[, rating DOUBLE])`` table at ``target``."""
    return _write_table(read_reviews(spark, source, with_rating=with_rating), target)


def text_dataset_rows(spark: SparkSession, base: str) -> DataFrame:
    """Both typed tables of a text dataset in one frame, tagged by table.

    ``DataFrame[table, movie_id, title, rating]``: catalog rows carry a title
    and no rating, review rows a rating and no title.
    """
    movies, reviews = load_text_dataset(spark, base)
    return movies.select(
        F.lit("movies").alias("table"), "movie_id", "title", F.lit(None).cast("double").alias("rating")
    ).unionByName(
        reviews.select(
            F.lit("reviews").alias("table"), "movie_id", F.lit(None).cast("string").alias("title"), "rating"
        )
    )
