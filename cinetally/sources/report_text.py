"""Report text files: headerless, tab-separated, no quoting or escaping.

Popularity lines are ``count<TAB>title``; top-rated lines are
``title<TAB>average<TAB>count`` with a 16-decimal average. Files are written
with the plain text writer (the CSV writer would quote empty titles, escape
quotes and trim spaces) and never over an existing path. Written from an
ordered DataFrame, the part files read in name order give the global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions import fail_unless, format_average

_LINE_BREAK = r"[\n\r]"


def _checked_title(title: Column, forbidden: str, what: str) -> Column:
    return fail_unless(
        ~F.coalesce(title.rlike(forbidden), F.lit(False)),
        F.coalesce(title, F.lit("")),
        F.concat(F.lit(f"title holds {what} and cannot be written as one text line: "), title),
    )


def popularity_lines(report: DataFrame) -> DataFrame:
    """``count<TAB>title`` for each row of ``DataFrame[review_count, title]``, order kept.

    A title with a line break cannot be written as one line and fails the job.
    """
    title = _checked_title(F.col("title"), _LINE_BREAK, "a line break")
    return report.select(F.concat_ws("\t", F.col("review_count").cast("string"), title).alias("value"))


def top_rated_lines(report: DataFrame) -> DataFrame:
    """``title<TAB>average<TAB>count`` for each row, order kept.

    A title with a tab or line break would shift the fields when read back,
    so it fails the job.
    """
    title = _checked_title(F.col("title"), r"[\t\n\r]", "a tab or line break")
    return report.select(
        F.concat_ws(
            "\t", title, format_average(F.col("avg_rating")), F.col("review_count").cast("string")
        ).alias("value")
    )


def _write_lines(lines: DataFrame, path: str, single_file: bool) -> None:
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_popularity_text(report: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``DataFrame[review_count, title]`` as popularity lines to a new folder."""
    _write_lines(popularity_lines(report), path, single_file)


def write_top_rated_text(report: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``DataFrame[title, avg_rating, review_count]`` as top-rated lines to a new folder."""
    _write_lines(top_rated_lines(report), path, single_file)


def read_popularity_text(spark: SparkSession, path: str) -> DataFrame:
    """Load popularity lines into ``DataFrame[review_count: bigint, title: string]``.

    No line is skipped as a header. The count is the integer before the first
    tab and the title all text after it (empty, never NULL, when nothing
    follows). A line without a tab or with a bad count fails the job.
    """
    line = F.col("value")
    tab = F.instr(line, "\t")
    count_text = F.substring_index(line, "\t", 1)
    count = count_text.try_cast("bigint")
    ok = (tab > 0) & count_text.rlike(r"^[+-]?[0-9]+\z") & count.isNotNull()
    message = F.concat(F.lit("malformed popularity line: "), line)
    # A filter is evaluated whichever columns a job goes on to use.
    return spark.read.text(path).where(fail_unless(ok, F.lit(True), message)).select(
        count.alias("review_count"), F.expr("substring(value, instr(value, '\t') + 1)").alias("title")
    )


def read_top_rated_text(spark: SparkSession, path: str) -> DataFrame:
    """Load top-rated lines into ``DataFrame[title, avg_rating: double, review_count: bigint]``.

    No line is skipped as a header. The last two tab-separated fields are the
    average and the count; the title is the text before them, possibly
    empty. A line with fewer than two tabs or bad numbers fails the job.
    """
    line = F.col("value")
    ok_shape = line.rlike(r"(?s)^.*\t[^\t]*\t[^\t]*\z")
    title = F.regexp_extract(line, r"(?s)^(.*)\t[^\t]*\t[^\t]*\z", 1)
    avg_text = F.regexp_extract(line, r"(?s)\t([^\t]*)\t[^\t]*\z", 1)
    count_text = F.regexp_extract(line, r"\t([^\t]*)\z", 1)
    avg = avg_text.try_cast("double")
    count = count_text.try_cast("bigint")
    ok = ok_shape & avg.isNotNull() & count_text.rlike(r"^[+-]?[0-9]+\z") & count.isNotNull()
    message = F.concat(F.lit("malformed top-rated line: "), line)
    return spark.read.text(path).where(fail_unless(ok, F.lit(True), message)).select(
        title.alias("title"), avg.alias("avg_rating"), count.alias("review_count")
    )
