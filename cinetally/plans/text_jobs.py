"""The reports as two-stage batch jobs over text files.

``run_popularity_job(spark, in_base, out)`` and ``run_top_rated_job`` read
``<in>/movies`` and ``<in>/reviews`` (each one file or a folder of files; the
first line of every file is dropped), write the unsorted report lines to
``<out>/stage1`` and then the sorted lines to ``<out>/stage2``. The sort stage
reads only ``stage1``, so a run that stopped after the first stage can be
finished with ``resume_*_sort`` without touching the raw input again. An
existing output path is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import AVERAGE_ABOVE, COUNT_ABOVE, one_title_per_movie, sort_by_average, sort_by_count
from cinetally.plans.reports import popularity, top_rated
from cinetally.sources.dataset import load_text_dataset
from cinetally.sources.files import require_absent
from cinetally.sources.tables import stored_copy
from cinetally.sources.report_text import (
    read_popularity_text,
    read_top_rated_text,
    write_popularity_text,
    write_top_rated_text,
)


def resume_popularity_sort(spark: SparkSession, stage1: str, stage2: str) -> DataFrame:
    """Sort saved ``count<TAB>title`` lines by count into ``stage2``; return the sorted rows.

    ``stage1`` is only read. The returned DataFrame is the ordered report.
    """
    require_absent(spark, stage2)
    ordered = sort_by_count(read_popularity_text(spark, stage1))
    write_popularity_text(ordered, stage2)
    return ordered


def resume_top_rated_sort(spark: SparkSession, stage1: str, stage2: str) -> DataFrame:
    """Sort saved ``title<TAB>average<TAB>count`` lines by average into ``stage2``."""
    require_absent(spark, stage2)
    ordered = sort_by_average(read_top_rated_text(spark, stage1))
    write_top_rated_text(ordered, stage2)
    return ordered


def checked_titles(movies: DataFrame) -> DataFrame:
    """One title per catalog id, computed now and stored under the checkpoint folder.

    The whole catalog is parsed at this point, so a malformed line fails the
    run even when the review input turns out to be empty (adaptive execution
    would otherwise drop the catalog side of a join with an empty input).
    Storing the titles also cuts the lineage: the report joins them without
    parsing the catalog again.
    """
    return stored_copy(one_title_per_movie(movies), "catalog-titles")


def run_popularity_job(spark: SparkSession, in_base: str, out: str) -> DataFrame:
    """Popularity report from text files; returns the sorted report rows.

    Only the movie id of each review line is parsed, so an unreadable rating
    does not fail this report; a malformed catalog line or review id does.
    """
    out = out.rstrip("/")
    require_absent(spark, out)
    movies, reviews = load_text_dataset(spark, in_base, with_rating=False)
    titles = checked_titles(movies)
    write_popularity_text(popularity(titles, reviews, ordered=False, titles_unique=True), f"{out}/stage1")
    return resume_popularity_sort(spark, f"{out}/stage1", f"{out}/stage2")


def run_top_rated_job(
    spark: SparkSession,
    in_base: str,
    out: str,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
) -> DataFrame:
    """Top-rated report from text files; returns the sorted report rows.

    Keeps movies with more than ``count_above`` reviews and an average above
    ``average_above``. A malformed catalog line, review id or rating fails
    the job.
    """
    out = out.rstrip("/")
    require_absent(spark, out)
    movies, reviews = load_text_dataset(spark, in_base, with_rating=True)
    titles = checked_titles(movies)
    rows = top_rated(
        titles, reviews, count_above=count_above, average_above=average_above, ordered=False, titles_unique=True
    )
    write_top_rated_text(rows, f"{out}/stage1")
    return resume_top_rated_sort(spark, f"{out}/stage1", f"{out}/stage2")
