"""The review log in a form that can be given away."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.dates import utc_month

# Users are numbered in so many ranges of their random draws, each in a task of its own.
DRAW_DIGITS = 3  # 16^3 ranges


def publish_reviews(reviews: DataFrame, *, reviewers_above: int = 10) -> DataFrame:
    """``public_id, movie_id, rating, rated_month``: the reviews of movies with more than ``reviewers_above`` reviewers.

    Every review of such a movie is in it, repeats included. ``public_id`` stands
    for the reviewer and runs from 1 without gaps, in the order of a digest of the
    user's id and a secret that is new for each call. Rows come in an order drawn
    in the same way. So neither numbers nor places tell anything about who someone
    is, when they joined or how much they reviewed.

    The secret is not kept, and no list of users and numbers is stored. It is
    part of the query plan: whoever can read Spark's event log could find it.
    """
    secret = F.lit(secrets.token_hex(32))
    reviewers = reviews.select("movie_id", "user_id").distinct().groupBy("movie_id").agg(F.count("*").alias("reviewers"))
    published = reviews.join(reviewers.where(F.col("reviewers") > reviewers_above), "movie_id", "left_semi")
    draw = F.sha2(F.concat_ws(":", secret, F.col("user_id").cast("string")), 256)
    draws = published.select("user_id").distinct().withColumn("draw", draw).withColumn("range", F.substring("draw", 1, DRAW_DIGITS))
    sizes = draws.groupBy("range").agg(F.count("*").alias("size"))
    lower = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("range", F.coalesce(F.sum("size").over(lower), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("draw"))
    numbers = draws.withColumn("place", place).join(before, "range").select("user_id", (F.col("before") + F.col("place")).alias("public_id"))
    turn = F.xxhash64(secret, "user_id", "movie_id", "rating", "rated_at", "loaded_at")
    return (
        published.join(numbers, "user_id")
        .select("public_id", "movie_id", "rating", utc_month("rated_at").alias("rated_month"), turn.alias("turn"))
        .repartition("turn").sortWithinPartitions("turn").drop("turn")
    )
