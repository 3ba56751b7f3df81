"""Typed tables stored as Parquet: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.files import fresh_scratch_path

# Layout of the typed tables. Reading with a declared schema skips the footer
# scan Spark otherwise runs to infer one, on every read.
TABLE_SCHEMAS = {
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "reviews": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP",
    "review_totals": "batch_id STRING, task_no INT, movie_id BIGINT, rating_sum DOUBLE, review_count BIGINT",
    "movie_lines": "file STRING, line_no BIGINT, line STRING",
    "review_lines": "file STRING, line_no BIGINT, line STRING",
}


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` under ``folder``, narrowed to ``columns`` when given.

    Tables named in :data:`TABLE_SCHEMAS` are read with that schema; others
    have theirs inferred. Selecting the columns up front keeps the Parquet
    read schema to what the job needs even before Catalyst prunes it.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def movies_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed catalog: ``movie_id BIGINT, title STRING``."""
    return read_table(spark, folder, "movies", "movie_id", "title")


def reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed review log: ``movie_id BIGINT, rating DOUBLE``."""
    return read_table(spark, folder, "reviews", "movie_id", "rating")


def review_totals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Saved partial totals: ``movie_id BIGINT, rating_sum DOUBLE, review_count BIGINT``."""
    return read_table(spark, folder, "review_totals", "movie_id", "rating_sum", "review_count")


def line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of text lines: ``file STRING, line_no BIGINT, line STRING``."""
    return read_table(spark, folder, name, "file", "line_no", "line")


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Cuts the lineage in one job (an eager ``checkpoint()`` computes its input
    twice) and gives the planner the stored size of the result.
    """
    path = fresh_scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
