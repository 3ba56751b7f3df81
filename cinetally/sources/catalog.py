"""Catalog text ingest: ``movieId,title,genres`` lines to ``(movie_id, title)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions import fail_unless, field, is_int_text, rebuild_title, split_fields, strip_quotes
from cinetally.sources.lines import scan_lines


def catalog_line_ok(fields: Column) -> Column:
    """True when a split catalog line has an id and a title: two or more fields, field 0 an int."""
    return (F.size(fields) >= 2) & is_int_text(field(fields, 0))


def parse_catalog_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse catalog lines into ``DataFrame[movie_id: int, title: string]``.

    The id is field 0; the title is rebuilt from the middle fields and loses
    one wrapping quote at each end. Any line with fewer than two fields or an
    id that is not a 32-bit integer fails the job with the offending line in
    the error. Repeated lines and ids are kept; an empty title stays empty.
    """
    fields = split_fields(F.col(line))
    parsed = lines.select(F.col(line).alias("_line"), fields.alias("_fields"))
    ok = catalog_line_ok(F.col("_fields"))
    message = F.concat(F.lit("malformed catalog line: "), F.col("_line"))
    # A filter is evaluated whichever columns a job goes on to use.
    return parsed.where(fail_unless(ok, F.lit(True), message)).select(
        field(F.col("_fields"), 0).try_cast("int").alias("movie_id"),
        strip_quotes(rebuild_title(F.col("_fields"))).alias("title"),
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file or folder; the first line of each file is dropped."""
    return parse_catalog_lines(scan_lines(spark, path))
