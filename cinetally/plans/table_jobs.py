"""Jobs over a folder of typed tables, one function per job.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs
from ``folder`` (``movies``, ``reviews``, ``review_totals``, ``movie_lines``,
``review_lines``) and returns a lazy DataFrame. They are thin: the work is in
:mod:`cinetally.operators`, :mod:`cinetally.plans.reports` and
:mod:`cinetally.functions`, which is also what a caller with its own
DataFrames would use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally import operators as ops
from cinetally.functions import (
    format_average,
    rebuild_title,
    split_fields,
    strip_quotes,
)
from cinetally.plans import audiences, history, insights, reports, tastes, title_matches
from cinetally.plans.publishing import publish_reviews as published_reviews
from cinetally.plans.rating_periods import rating_change_points as periods_of_steady_rating
from cinetally.plans.validation import data_lines, invalid_catalog_lines, invalid_review_lines
from cinetally.sources.files import fresh_scratch_path
from cinetally.sources.report_text import write_popularity_text as write_popularity_lines
from cinetally.sources.report_text import write_top_rated_text as write_top_rated_lines
from cinetally.sources.reviews import parse_review_lines
from cinetally.sources.tables import (
    line_table,
    movies_table,
    read_table,
    review_totals_table,
    reviews_table,
    stored_copy,
)

logger = logging.getLogger(__name__)


# --- aggregates over the review log and saved totals -------------------------


def count_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows per movie over the whole review log."""
    return ops.count_reviews(reviews_table(spark, folder))


def rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sum and review count per movie, in one pass."""
    return ops.rating_totals(reviews_table(spark, folder))


def merge_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Saved partial totals merged into one running total per movie."""
    return ops.merge_totals(review_totals_table(spark, folder))


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating and review count per movie over the review log."""
    return ops.average_rating(ops.rating_totals(reviews_table(spark, folder)))


def average_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating per movie from saved partial totals (total sum / total count)."""
    return ops.average_rating(ops.merge_totals(review_totals_table(spark, folder)))


def one_title_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog reduced to one title per movie id."""
    return ops.one_title_per_movie(movies_table(spark, folder))


def attach_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie review counts with their catalog titles (empty when unknown)."""
    counts = ops.count_reviews(reviews_table(spark, folder))
    return ops.attach_titles(counts, movies_table(spark, folder))


def filter_by_count(spark: SparkSession, folder: str, more_than: int = ops.COUNT_ABOVE) -> DataFrame:
    """Movies with strictly more than ``more_than`` reviews."""
    return ops.filter_by_count(ops.count_reviews(reviews_table(spark, folder)), more_than)


def filter_by_average(spark: SparkSession, folder: str, more_than: float = ops.AVERAGE_ABOVE) -> DataFrame:
    """Movies whose unrounded average is strictly above ``more_than`` (no count threshold)."""
    stats = ops.average_rating(ops.rating_totals(reviews_table(spark, folder)))
    return ops.filter_by_average(stats, more_than)


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie review counts, least reviewed first."""
    return ops.sort_by_count(ops.count_reviews(reviews_table(spark, folder)))


def sort_by_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie averages, lowest first, NaN last."""
    return ops.sort_by_average(ops.average_rating(ops.rating_totals(reviews_table(spark, folder))))


# --- reports over the typed tables --------------------------------------------


def popularity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity report over the typed catalog and review tables."""
    return reports.popularity(movies_table(spark, folder), reviews_table(spark, folder))


def top_rated_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Top-rated report over the typed catalog and review tables."""
    return reports.top_rated(movies_table(spark, folder), reviews_table(spark, folder))


def popularity_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity report rebuilt from saved partial totals."""
    return reports.popularity_from_totals(movies_table(spark, folder), review_totals_table(spark, folder))


def top_rated_from_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Top-rated report rebuilt from saved partial totals."""
    return reports.top_rated_from_totals(movies_table(spark, folder), review_totals_table(spark, folder))


def format_average_text(spark: SparkSession, folder: str) -> DataFrame:
    """Top-rated rows with the average rendered as the report files show it."""
    rows = top_rated_from_tables(spark, folder)
    return rows.select("title", format_average(F.col("avg_rating")).alias("avg_text"), "review_count")


def write_popularity_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the popularity report as text under the checkpoint folder; return the lines written, in report order."""
    path = fresh_scratch_path(spark, "popularity-lines")
    write_popularity_lines(popularity_from_tables(spark, folder), path)
    # The text reader does not keep the order of the part files.
    count, title = F.substring_index("line", "\t", 1).cast("bigint"), F.expr("substring(line, instr(line, '\t') + 1)")
    return spark.read.text(path).withColumnRenamed("value", "line").orderBy(count, title)


def write_top_rated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top-rated report as text under the checkpoint folder; return the lines written, in report order."""
    path = fresh_scratch_path(spark, "top-rated-lines")
    write_top_rated_lines(top_rated_from_tables(spark, folder), path)
    fields = F.split("line", "\t")  # a title never holds a tab
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.orderBy(fields[1].cast("double"), fields[0], fields[2].cast("bigint"))


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating and number of reviews per movie and load year."""
    return insights.rating_drift(read_table(spark, folder, "reviews", "movie_id", "rating", "loaded_at"))


def monthly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most reviewed movies of every month, with their places in the month before."""
    return insights.monthly_chart(read_table(spark, folder, "reviews", "movie_id", "loaded_at"), movies_table(spark, folder))


# --- line-level parsing steps over the line tables ------------------------------


def split_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog and review line, header lines included, cut into fields."""
    lines = line_table(spark, folder, "movie_lines").unionByName(line_table(spark, folder, "review_lines"))
    return lines.select("file", "line_no", split_fields(F.col("line")).alias("fields"))


def rebuild_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles rebuilt from split fields, quotes still in place."""
    lines = data_lines(line_table(spark, folder, "movie_lines"))
    return lines.select("file", "line_no", rebuild_title(split_fields(F.col("line"))).alias("title"))


def strip_title_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles with one wrapping double quote removed at each end."""
    movies = read_table(spark, folder, "movies", "movie_id", "title")
    return movies.select("movie_id", strip_quotes(F.col("title")).alias("title"))


def cast_review_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Movie id and rating of every review data line as numbers; any bad value fails the job."""
    lines = data_lines(line_table(spark, folder, "review_lines"))
    return parse_review_lines(lines, keep=("file", "line_no"))


def validate_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog data lines that would make catalog ingestion fail."""
    return invalid_catalog_lines(line_table(spark, folder, "movie_lines"))


def validate_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Review data lines that would make the rating ingestion fail."""
    return invalid_review_lines(line_table(spark, folder, "review_lines"))


# --- further views of the review log ---------------------------------------------


def _review_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews", "user_id", "movie_id", "rating", "rated_at", "loaded_at")


def latest_rating_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average of each user's latest rating per movie, with the number of raters."""
    return insights.latest_rating_average(_review_log(spark, folder))


def review_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Movies and reviews per power-of-two band of review counts."""
    return insights.review_count_histogram(reviews_table(spark, folder))


def late_review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, the share of reviews loaded more than a day after rating."""
    return insights.late_review_share(_review_log(spark, folder))


def release_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, average rating and top-rated movies per release year in the titles."""
    return insights.release_year_summary(movies_table(spark, folder), reviews_table(spark, folder))


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, average rating and top-rated movies per catalog genre."""
    movies = read_table(spark, folder, "movies", "movie_id", "genres")
    return insights.genre_summary(movies, reviews_table(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For every movie, the ten movies whose fans overlap most with its own."""
    return tastes.similar_movies(read_table(spark, folder, "reviews", "user_id", "movie_id", "rating"))


def leniency_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's rating as if all reviewers were equally strict."""
    return tastes.leniency_adjusted_ratings(read_table(spark, folder, "reviews", "user_id", "movie_id", "rating"))


def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen movies for every reviewer; reports how well such predictions hold on ratings held out of learning."""
    reviews = read_table(spark, folder, "reviews", "user_id", "movie_id", "rating")
    logger.warning("prediction error on held-out ratings: %s", tastes.prediction_error(reviews).first().asDict())
    return tastes.recommend_movies(reviews)


def prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far predicted ratings are from ratings held out of learning."""
    return tastes.prediction_error(read_table(spark, folder, "reviews", "user_id", "movie_id", "rating"))


# --- the review log over time ----------------------------------------------------


def rating_before_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every review beside the average that its movie had just before."""
    return history.rating_before_review(_review_log(spark, folder))


def reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewer's ratings in spells between pauses of more than seven days."""
    return history.reviewer_sessions(_review_log(spark, folder))


def reviewers_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many people reviewed each movie in each month, quarter and year, from a stored table of daily sketches."""
    daily = stored_copy(history.daily_reviewers(_review_log(spark, folder)), "daily-reviewers")
    return history.reviewers_per_period(daily)


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new reviewers still review in the months that follow."""
    return history.reviewer_retention(_review_log(spark, folder))


def genre_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and reviewers per genre and year, with subtotals."""
    return history.genre_year_totals(read_table(spark, folder, "movies", "movie_id", "genres"), _review_log(spark, folder))


def near_equal_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Movies whose titles are equal or differ by one typing error, in groups."""
    return title_matches.near_equal_titles(movies_table(spark, folder))


def rating_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's history in periods of steady rating."""
    return periods_of_steady_rating(read_table(spark, folder, "reviews", "movie_id", "rating", "loaded_at"))


# --- audiences and publication ---------------------------------------------------


def liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """All sets of three or more movies that over a twentieth of all fans like together."""
    return audiences.liked_together(read_table(spark, folder, "reviews", "user_id", "movie_id", "rating"))


def taste_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Eight groups of reviewers by the genres they watch; writes each group's size and average profile as a table."""
    movies = read_table(spark, folder, "movies", "movie_id", "genres")
    grouped, averages = audiences.taste_groups(read_table(spark, folder, "reviews", "user_id", "movie_id"), movies)
    path = fresh_scratch_path(spark, "taste-group-profiles")
    averages.write.parquet(path)
    logger.warning("sizes and average profiles of the groups: %s", path)
    return grouped


def publish_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review log of well-reviewed movies, with random numbers for the reviewers."""
    return published_reviews(_review_log(spark, folder))
