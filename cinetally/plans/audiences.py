"""Whom a movie is for: movies that many people like together, and reviewers in groups of like taste.

* :func:`liked_together`: sets of movies with many fans in common.
* :func:`reviewer_profiles`, :func:`taste_groups`, :func:`group_profiles`:
  reviewers grouped by the genres that they watch.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy


def liked_together(
    reviews: DataFrame, *, liked_above: float = 4.0, share_above: float = 0.05, size: int = 3
) -> DataFrame:
    """``movie_ids, fans``: every set of at least ``size`` movies that many people like.

    A fan rated the movie above ``liked_above`` at least once. The fans of all
    movies in a set must be more than ``share_above`` of the people who are a fan
    of anything. Sets have no largest size; each is listed once, ids ascending.

    Only movies with enough fans of their own can be in a set, so all others
    leave before the fans are gathered by person. The sets are then grown by
    Spark's FP-growth, which gives each task the part of the baskets that its
    movies need.
    """
    spark = reviews.sparkSession
    liked = (F.col("rating") > liked_above) & ~F.isnan("rating")
    fans = stored_copy(reviews.where(liked).select("user_id", "movie_id").distinct(), "fans")
    people = fans.select(F.count_distinct("user_id")).first()[0]
    least = math.floor(Fraction(str(share_above)) * people) + 1
    popular = fans.groupBy("movie_id").agg(F.count("*").alias("fans")).where(F.col("fans") >= least)
    baskets = fans.join(popular, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("basket"))
    baskets = stored_copy(baskets.where(F.size("basket") >= size).select("basket"), "baskets")
    n_baskets = baskets.count()
    if n_baskets < least:
        return spark.createDataFrame([], "movie_ids array<bigint>, fans bigint")
    # Half a person less than needed, as a share: rounding cannot move the limit.
    growth = FPGrowth(
        itemsCol="basket", minSupport=(least - 0.5) / n_baskets, numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sets = growth.fit(baskets).freqItemsets.where(F.size("items") >= size)
    return sets.select(F.sort_array("items").alias("movie_ids"), F.col("freq").alias("fans"))


def reviewer_profiles(reviews: DataFrame, movies: DataFrame) -> tuple[list[str], DataFrame]:
    """The catalog's genres in order, and ``user_id, profile`` with one share per genre.

    A share is the part of the user's reviews whose movie has the genre. Reviews
    of movies without genres count in the total only. The names of the genres
    pass through the driver, like the group averages that are as long.
    """
    genre = F.explode(F.filter(F.split("genres", r"\|"), lambda g: g != "")).alias("genre")
    genres = movies.select("movie_id", genre).groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    names = sorted(r.genre for r in genres.select(F.explode("genres").alias("genre")).distinct().collect())
    watched = reviews.groupBy("user_id", "movie_id").agg(F.count("*").alias("reviews")).join(genres, "movie_id", "left")
    shares = [F.sum(F.when(F.array_contains("genres", name), F.col("reviews")).otherwise(0)) / F.sum("reviews") for name in names]
    return names, watched.groupBy("user_id").agg(F.array(*shares).cast("array<double>").alias("profile"))


def _distance(centre: list[float]) -> Column:
    """The squared distance of ``profile`` from ``centre``."""
    squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)


def group_profiles(grouped: DataFrame, length: int) -> DataFrame:
    """``group_no, users, profile``: size and average profile of each group.

    ``grouped`` has ``profile`` with ``length`` shares, ``group_no``, and in ``users`` how many people have that profile.
    """
    averages = [F.sum(F.col("users") * F.col("profile")[i]) / F.sum("users") for i in range(length)]
    return grouped.groupBy("group_no").agg(F.sum("users").alias("users"), F.array(*averages).cast("array<double>").alias("profile"))


def taste_groups(
    reviews: DataFrame, movies: DataFrame, *, groups: int = 8, well_placed: float = 0.99, attempts: int = 20
) -> tuple[DataFrame, DataFrame]:
    """``user_id, group_no``, and what :func:`group_profiles` says about the groups.

    Each different profile is one point, weighted by its users, so users with
    equal profiles share a group. With at most ``groups`` different profiles each
    is a group. Otherwise k-means places them; a division with an empty group, or
    with under ``well_placed`` of the users nearest to the average of their own
    group, is tried again from other starting points, and after ``attempts`` an
    error is raised.
    """
    names, profiles = reviewer_profiles(reviews, movies)
    profiles = stored_copy(profiles, "reviewer-profiles")
    points = stored_copy(profiles.groupBy("profile").agg(F.count("*").alias("users")), "different-profiles")
    if points.count() <= groups:
        grouped = points.withColumn("group_no", F.row_number().over(Window.orderBy("profile")))
        averages = group_profiles(grouped, len(names))
    else:
        grouped, averages = _nearest_groups(points, len(names), groups, well_placed, attempts)
    return profiles.join(grouped, "profile").select("user_id", "group_no"), averages


def _nearest_groups(points: DataFrame, length: int, groups: int, well_placed: float, attempts: int) -> tuple[DataFrame, DataFrame]:
    vectors = points.withColumn("vector", array_to_vector("profile"))
    for seed in range(attempts):
        means = KMeans(k=groups, featuresCol="vector", weightCol="users", maxIter=200, tol=1e-6, seed=seed).fit(vectors)
        placed = means.transform(vectors).select("profile", "users", (F.col("prediction") + 1).alias("group_no"))
        placed = stored_copy(placed, "placed-profiles")
        averages = stored_copy(group_profiles(placed, length), "group-profiles")
        centres = {r.group_no: r.profile for r in averages.collect()}
        if len(centres) < groups:
            continue
        distances = F.array(*[_distance(centres[no]) for no in sorted(centres)])
        nearest = F.element_at(distances, F.col("group_no")) <= F.array_min(distances)
        if placed.agg(F.sum(F.when(nearest, F.col("users")).otherwise(0)) / F.sum("users")).first()[0] >= well_placed:
            return placed, averages
    raise RuntimeError(f"no division into {groups} groups found in {attempts} attempts")
