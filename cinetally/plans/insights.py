"""Further views of the review log, beside the two reports.

* :func:`latest_rating_average`: users re-rate movies; this averages only each
  user's latest rating of a movie, where the reports count every row.
* :func:`review_count_histogram`: how many movies fall in each power-of-two
  band of review counts, the shape behind the popularity report.
* :func:`late_review_share`: per load day, how many reviews reached the log
  more than a day after they were rated, which sizes the lateness a stream
  of the log has to absorb.
* :func:`release_year_summary`: reviews, average rating and top-rated movies
  per release year taken from the catalog titles.
* :func:`genre_summary`: the same per genre of the catalog's genres field.
* :func:`rating_drift`: average rating per movie and load year.
* :func:`monthly_chart`: the most reviewed movies of every month.

All are aggregations over the whole log with partial aggregation
before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators import AVERAGE_ABOVE, COUNT_ABOVE, attach_titles, rating_totals

# A review counts as late when it reached the log more than this many seconds after it was rated.
LATE_AFTER_SECONDS = 24 * 60 * 60


def _time_key(first_micros, second_micros):
    """Two microsecond counts packed into one DECIMAL(38,0) that orders like the pair.

    Both are offset by 5e16 (about 1,580 years) so each part is positive and
    below 1e17; the key then stays below 1e34. A fixed-width key lets Spark
    use hash aggregation instead of sorting.
    """
    offset = F.lit(50_000_000_000_000_000).cast("decimal(38,0)")
    a = first_micros.cast("decimal(38,0)") + offset
    b = second_micros.cast("decimal(38,0)") + offset
    return (a * F.lit(100_000_000_000_000_000).cast("decimal(38,0)") + b).cast("decimal(38,0)")


def latest_rating_average(reviews: DataFrame) -> DataFrame:
    """``DataFrame[movie_id, avg_latest_rating, rater_count]``.

    For each (user, movie) the latest rating wins: latest ``rated_at``
    (``loaded_at`` when it is missing), then latest ``loaded_at``, then the
    higher rating, so the choice is repeatable.

    Two hash aggregations do it: the highest rating per (user, movie, both
    times), then the rating at the greatest packed time key per (user,
    movie). Both
    combine map-side; the first spreads even a single user's re-ratings of one
    movie over partitions by their time, and the second then receives one
    partial row per task and pair.
    """
    at = F.unix_micros(F.coalesce(F.col("rated_at"), F.col("loaded_at"))).alias("at")
    loaded = F.unix_micros(F.col("loaded_at")).alias("loaded")
    per_time = reviews.groupBy("user_id", "movie_id", at, loaded).agg(F.max("rating").alias("rating"))
    keyed = per_time.select("user_id", "movie_id", "rating", _time_key(F.col("at"), F.col("loaded")).alias("time_key"))
    latest = keyed.groupBy("user_id", "movie_id").agg(F.max_by("rating", "time_key").alias("rating"))
    return latest.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_latest_rating"), F.count(F.lit(1)).alias("rater_count")
    )


def review_count_histogram(reviews: DataFrame) -> DataFrame:
    """``DataFrame[band_low, band_high, movies, reviews]`` per power-of-two band.

    A movie with ``n`` reviews falls in the band ``[2^k, 2^(k+1) - 1]`` with
    ``2^k <= n``.
    """
    counts = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    # log2 in floating point can land just below an exact power of two; step
    # the estimate to the largest power of two not above n.
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n.cast("double")))).cast("bigint")
    low = F.when(guess * 2 <= n, guess * 2).when(guess > n, F.floor(guess / 2).cast("bigint")).otherwise(guess)
    banded = counts.select(low.alias("band_low"), "n")
    return banded.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").cast("bigint").alias("reviews")
    ).select(
        "band_low", (F.col("band_low") * 2 - 1).alias("band_high"), "movies", "reviews"
    )


def late_review_share(reviews: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``DataFrame[load_day, reviews, late_reviews, late_share]`` per UTC load day.

    Rows without ``rated_at`` cannot be judged and count as not late.
    """
    lag = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    late = F.coalesce(lag > F.lit(late_after_seconds * 1_000_000), F.lit(False))
    # The UTC day from epoch microseconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = reviews.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(late).alias("late_reviews")
    )
    return per_day.withColumn("late_share", F.col("late_reviews") / F.col("reviews"))


# A release year: four digits in parentheses at the end of a title, trailing spaces or tabs allowed.
YEAR_PATTERN = r"\(([0-9]{4})\)[ \t]*\z"


def release_year_summary(
    movies: DataFrame,
    reviews: DataFrame,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
) -> DataFrame:
    """``DataFrame[release_year, movies, reviews, avg_rating, top_rated_movies]``.

    Reviewed movies grouped by the release year in their catalog title
    (NULL when the title carries none, including unknown ids).
    ``avg_rating`` is over all reviews of those movies; ``top_rated_movies``
    counts the movies that pass the top-rated thresholds. The review log is
    reduced to one row per movie before the title join.
    """
    stats = attach_titles(rating_totals(reviews), movies)
    year = F.regexp_extract(F.col("title"), YEAR_PATTERN, 1)
    avg = F.col("rating_sum") / F.col("review_count")
    passes = (F.col("review_count") > F.lit(count_above)) & (avg > F.lit(float(average_above))) & ~F.isnan(avg)
    per_movie = stats.select(
        F.when(year != "", year.cast("int")).alias("release_year"), "rating_sum", "review_count", passes.alias("passes")
    )
    return per_movie.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
        F.count_if(F.col("passes")).alias("top_rated_movies"),
    )


def genre_summary(
    movies: DataFrame,
    reviews: DataFrame,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
) -> DataFrame:
    """``DataFrame[genre, movies, reviews, avg_rating, top_rated_movies]``.

    Each reviewed movie counts once in every genre of its pipe-separated
    ``genres`` field (the greatest value when a catalog id repeats); movies
    with NULL genres or missing from the catalog fall under a NULL genre.
    The review log is reduced to one row per movie before the join, and only
    those per-movie rows are exploded into genres.
    """
    genres = movies.groupBy("movie_id").agg(F.max("genres").alias("genres"))
    stats = rating_totals(reviews).join(genres, "movie_id", "left")
    avg = F.col("rating_sum") / F.col("review_count")
    passes = (F.col("review_count") > F.lit(count_above)) & (avg > F.lit(float(average_above))) & ~F.isnan(avg)
    per_genre = stats.select(
        F.explode_outer(F.array_distinct(F.split(F.col("genres"), r"\|", -1))).alias("genre"),
        "rating_sum",
        "review_count",
        passes.alias("passes"),
    )
    return per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
        F.count_if(F.col("passes")).alias("top_rated_movies"),
    )


def _utc_date(time: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int"))


def rating_drift(reviews: DataFrame) -> DataFrame:
    """``DataFrame[movie_id, load_year, avg_rating, review_count]``, years in UTC.

    Every row counts, repeats included; a NaN rating makes the average of that
    movie and year NaN.
    """
    return reviews.groupBy("movie_id", F.year(_utc_date("loaded_at")).alias("load_year")).agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")
    )


def monthly_chart(reviews: DataFrame, movies: DataFrame, top: int = 10) -> DataFrame:
    """``DataFrame[month, place, movie_id, title, review_count, previous_place]``.

    Movies are placed by the reviews loaded in a UTC month, most first, equal
    counts by lower id. ``previous_place`` is NULL unless the movie was in the
    chart of the calendar month before.
    """
    counts = reviews.groupBy(F.trunc(_utc_date("loaded_at"), "month").alias("month"), "movie_id").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    by_count = Window.partitionBy("month").orderBy(F.desc("review_count"), "movie_id")
    chart = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= top)
    history = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    chart = chart.withColumn("previous_place", F.when(follows, F.lag("place").over(history)))
    return attach_titles(chart, movies).select(
        "month", "place", "movie_id", "title", "review_count", "previous_place"
    )
