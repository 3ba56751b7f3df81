"""The review log over time: what stood before each review, and when people review.

* :func:`rating_before_review`: each review beside its movie's average just before it.
* :func:`reviewer_sessions`: each reviewer's ratings in spells between long pauses.
* :func:`daily_reviewers`, :func:`reviewers_between`, :func:`reviewers_per_period`:
  how many people reviewed a movie in any span of days, from one sketch per day.
* :func:`reviewer_retention`: how many of each month's new reviewers come back.
* :func:`genre_year_totals`: the audience of each genre in each year, with subtotals.

A movie or a reviewer can hold a large share of the log, so all of them first
combine rows by movie or reviewer and a stretch of time.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE = dt.timedelta(days=7)
SKETCH_BITS = 13  # 2^13 registers: a standard error of about 1.2 %
UNKNOWN_GENRE = "(unknown)"
REVIEWS_PER_TASK = 500_000
MOVIE_SHARES = 16  # tasks that can work on the reviews of one movie


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Every review with ``reviews_before`` and ``average_before``: its movie's reviews loaded strictly earlier.

    Reviews loaded at the same moment do not count for each other. The average is
    NULL if there are none before, and NaN once an earlier rating was NaN.

    A movie's reviews are split by load day, so a popular movie is spread over
    many tasks. The totals of all earlier days are added to the running ones of
    the day; both need the same partitioning, so the log is shuffled once.
    """
    at = F.unix_micros("loaded_at")
    log = reviews.select("user_id", "movie_id", "rating", "loaded_at", F.floor(at / 86_400_000_000).alias("day"), at.alias("at"))
    totals = log.groupBy("movie_id", "day").agg(F.count("*").alias("day_reviews"), F.sum("rating").alias("day_ratings"))
    earlier_days = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        "movie_id", "day", F.coalesce(F.sum("day_reviews").over(earlier_days), F.lit(0)).alias("reviews"),
        F.coalesce(F.sum("day_ratings").over(earlier_days), F.lit(0.0)).alias("ratings"),
    )
    same_day = Window.partitionBy("movie_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    running = log.withColumns({
        "reviews_today": F.count("*").over(same_day), "ratings_today": F.coalesce(F.sum("rating").over(same_day), F.lit(0.0))
    })
    before = F.col("reviews") + F.col("reviews_today")
    return running.join(earlier, ["movie_id", "day"]).select(
        "user_id", "movie_id", "rating", "loaded_at", before.alias("reviews_before"),
        F.when(before > 0, (F.col("ratings") + F.col("ratings_today")) / before).alias("average_before"),
    )


def reviewer_sessions(reviews: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """``user_id, started_at, ended_at, review_count, movie_count`` for every spell of a reviewer's ratings.

    Two ratings that follow each other belong to one spell unless more than
    ``pause`` lies between them. Only ``rated_at`` matters; reviews without it are
    left out. Repeats and re-ratings count as reviews, but a movie only once.

    Time is cut into stretches of the length of a pause. All of a reviewer's
    ratings in one stretch are in one spell, so a spell is found from one row per
    stretch, however many ratings a reviewer has.
    """
    micros = pause // dt.timedelta(microseconds=1)
    at = F.unix_micros("rated_at")
    per_movie = (
        reviews.where("rated_at IS NOT NULL").groupBy("user_id", F.floor(at / micros).alias("stretch"), "movie_id")
        .agg(F.count("*").alias("reviews"), F.min("rated_at").alias("first"), F.max("rated_at").alias("last"))
    )
    stretches = per_movie.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = stretches.withColumn("start", F.when(F.coalesce(quiet > micros, F.lit(True)), F.col("first")))
    spells = starts.select("user_id", "stretch", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))
    return (
        per_movie.join(spells, ["user_id", "stretch"])
        .groupBy("user_id", "started_at", "movie_id").agg(F.sum("reviews").alias("reviews"), F.max("last").alias("last"))
        .groupBy("user_id", "started_at")
        .agg(F.max("last").alias("ended_at"), F.sum("reviews").alias("review_count"), F.count("*").alias("movie_count"))
    )


def daily_reviewers(reviews: DataFrame) -> DataFrame:
    """``movie_id, load_day, reviewers``: a sketch of who reviewed a movie on a day.

    The sketches of any days can be merged, so this table answers for every span
    of days how many different people reviewed a movie, without the log.
    """
    return reviews.groupBy("movie_id", F.to_date("loaded_at").alias("load_day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("reviewers")
    )


def reviewers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``movie_id, reviewers``: about how many people reviewed each movie from ``first`` to ``last``, both included."""
    return daily.where(F.col("load_day").between(first, last)).groupBy("movie_id").agg(_merged())


def reviewers_per_period(daily: DataFrame) -> DataFrame:
    """``movie_id, period, first_day, reviewers`` for every calendar month, quarter and year with reviews."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("load_day", p).alias("first_day")) for p in ("month", "quarter", "year")]
    return (
        daily.select("movie_id", "reviewers", F.inline(F.array(*starts)))
        .groupBy("movie_id", "period", "first_day").agg(_merged())
    )


def _merged() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers")


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """``cohort_month, months_later, reviewers, cohort_size``: of the reviewers new in a month, how many review later.

    A reviewer belongs to the month of their first review by ``loaded_at``, and
    counts once per month. Months in which none of them reviewed have no row.
    """
    active = reviews.select("user_id", F.trunc("loaded_at", "month").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = active.join(cohorts, "user_id").groupBy("cohort_month", later).agg(F.count("*").alias("reviewers"))
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("reviewers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_later", "reviewers", "cohort_size")


def genre_year_totals(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """``genre, load_year, review_count, reviewers`` per genre and year, per genre, per year, and over everything.

    In subtotals the column that is summed over is NULL. A review counts in each
    genre of its movie, but once in a row over all genres. A movie without
    genres, or missing from the catalog, has the genre ``(unknown)``.

    The log is dealt out by reviewer, so that all that is counted for a reviewer
    is in one task. There are as many tasks as the log needs for each to hold a
    bounded number of reviews. A popular movie meets its genres in several tasks.
    """
    found = F.array_distinct(F.flatten(F.collect_list(F.split("genres", r"\|"))))
    genres = movies.groupBy("movie_id").agg(F.filter(found, lambda g: g != "").alias("genres")).where(F.size("genres") > 0)
    tasks = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, math.ceil(reviews.count() / REVIEWS_PER_TASK))
    share = F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_SHARES)).alias("share")
    log = reviews.select("movie_id", share, "user_id", F.year("loaded_at").alias("load_year"))
    shares = genres.select("movie_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MOVIE_SHARES - 1).cast("long"))).alias("share"), "genres")
    both = ["movie_id", "share"]
    placed = log.repartition(tasks, *both).join(shares.repartition(tasks, *both).hint("shuffle_hash"), both, "left")
    # NULL stands for all genres and for all years.
    every = F.lit(None)
    genre = F.explode(F.concat(F.coalesce("genres", F.array(F.lit(UNKNOWN_GENRE))), F.array(every.cast("string")))).alias("genre")
    year = F.explode(F.array("load_year", every.cast("int"))).alias("load_year")
    return (
        placed.select("user_id", "load_year", "genres").repartition(tasks, "user_id")
        .select("user_id", "load_year", genre).select("user_id", "genre", year)
        .groupBy("user_id", "genre", "load_year").agg(F.count("*").alias("reviews"))
        .groupBy("genre", "load_year").agg(F.sum("reviews").alias("review_count"), F.count("*").alias("reviewers"))
    )
