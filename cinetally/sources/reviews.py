"""Review text ingest: ``userId,movieId,rating,timestamp`` lines.

Only field 1 (movie id) and field 2 (rating) are read; the user id, the
timestamp and any extra fields are never parsed, so they cannot fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions import double_field, fail_unless, int_field
from cinetally.sources.lines import scan_lines


def review_movie_id(line: Column) -> Column:
    """Field 1 of a review line as INT; NULL when missing or not a 32-bit integer."""
    return int_field(line, 1)


def review_rating(line: Column) -> Column:
    """Field 2 of a review line as DOUBLE; NULL when missing or unreadable."""
    return double_field(line, 2)


def parse_review_lines(
    lines: DataFrame, *, with_rating: bool = True, line: str = "line", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse review lines into ``DataFrame[movie_id: int, rating: double]``.

    With ``with_rating=False`` only ``movie_id`` is produced and the rating
    field is ignored entirely, as a count of reviews needs. A missing or bad
    id (or, when read, rating) fails the job with the offending line in the
    error. Repeated lines give repeated rows. Columns named in ``keep`` are
    carried through in front.
    """
    text = F.col(line)
    message = F.concat(F.lit("malformed review line: "), text)
    movie_id = review_movie_id(text)
    columns, ok = [*keep, movie_id.alias("movie_id")], movie_id.isNotNull()
    if with_rating:
        rating = review_rating(text)
        columns.append(rating.alias("rating"))
        ok = ok & rating.isNotNull()
    # A filter is evaluated whichever columns a job goes on to use.
    return lines.where(fail_unless(ok, F.lit(True), message)).select(*columns)


def read_reviews(spark: SparkSession, path: str, *, with_rating: bool = True) -> DataFrame:
    """Read a review file or folder; the first line of each file is dropped."""
    return parse_review_lines(scan_lines(spark, path), with_rating=with_rating)
