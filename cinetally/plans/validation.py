"""Finding the input lines that would fail an ingest, before a long run.

The checks are the same column expressions the readers use, so a file that
passes validation also passes ingestion. They run over a table of lines
(``file``, ``line_no``, ``line``) where line 0 of each file is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions import split_fields
from cinetally.sources.catalog import catalog_line_ok
from cinetally.sources.files import require_absent
from cinetally.sources.lines import scan_lines
from cinetally.sources.reviews import review_movie_id, review_rating


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines after each file's first line (``line_no > 0``)."""
    return lines.where(F.col("line_no") > 0)


def catalog_rejects(line: Column) -> Column:
    """True for a catalog data line the ingest rejects: fewer than two fields, or a bad id."""
    return ~catalog_line_ok(split_fields(line))


def review_rejects(line: Column) -> Column:
    """True for a review data line the rating ingest rejects: no readable id or rating.

    A line with fewer than three fields has no rating field, so the two field
    tests cover it.
    """
    return ~(review_movie_id(line).isNotNull() & review_rating(line).isNotNull())


def invalid_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalog data lines the ingest rejects: fewer than two fields, or a bad id."""
    return data_lines(lines).where(catalog_rejects(F.col("line"))).select("file", "line_no", "line")


def invalid_review_lines(lines: DataFrame) -> DataFrame:
    """Review data lines the rating ingest rejects: fewer than three fields, a bad id or rating."""
    return data_lines(lines).where(review_rejects(F.col("line"))).select("file", "line_no", "line")


def invalid_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """``DataFrame[file, line]``: the data lines of catalog text files the ingest would reject."""
    return scan_lines(spark, path, with_file=True).where(catalog_rejects(F.col("line")))


def invalid_review_text(spark: SparkSession, path: str) -> DataFrame:
    """``DataFrame[file, line]``: the data lines of review text files the rating ingest would reject."""
    return scan_lines(spark, path, with_file=True).where(review_rejects(F.col("line")))


def write_rejected_lines(rejected: DataFrame, target: str) -> int:
    """Write ``file<TAB>line`` for each rejected line to a new folder; returns how many."""
    require_absent(rejected.sparkSession, target)
    rejected.select(F.concat_ws("\t", "file", "line").alias("value")).write.mode("errorifexists").text(target)
    return rejected.sparkSession.read.text(target).count()
