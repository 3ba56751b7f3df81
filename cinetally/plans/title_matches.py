"""Movies that are probably in the catalog twice, as their titles are equal or differ by one typing error.

Titles are not compared in pairs. Every title is given keys: itself, itself
without one character, and the same together with that character's place. If one
character more makes a title equal to another, the first is among the second's
keys; if one character differs, both have the rest and its place in common. All
that share a key are linked to one of them, so the work grows with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators.components import connected_components
from cinetally.sources.tables import stored_copy


def near_equal_titles(movies: DataFrame) -> DataFrame:
    """``group_id, movie_id, title`` of all movies whose title matches that of another id.

    Letter case and spaces at either end do not count. Two titles match if they
    are equal, or if one character that is no digit, inserted, removed or replaced
    by another that is no digit, makes them equal. Movies linked directly or
    through others form a group, named by its smallest id. ``title`` is one of the
    movie's titles as it stands in the catalog. NULL and empty titles match
    nothing, and titles of the same id do not link it to others.
    """
    titles = movies.select("movie_id", F.lower(F.trim("title")).alias("title")).where("title <> ''").distinct()
    character = F.substring("title", F.col("place"), F.lit(1))
    rest = F.concat(F.substring("title", F.lit(1), F.col("place") - 1), F.substring("title", F.col("place") + 1, F.length("title")))
    # Two hashes stand for a key: a long title has as many keys as characters.
    key = lambda text, place: F.struct(F.xxhash64(text, place).alias("one"), F.xxhash64(F.lit(1), text, place).alias("two"))
    shorter = titles.select("movie_id", "title", F.explode(F.sequence(F.lit(1), F.length("title"))).alias("place")).where(~character.between("0", "9"))
    keyed = (
        titles.select("movie_id", key(F.col("title"), F.lit(0)).alias("key"), F.lit(True).alias("meets"))
        .unionAll(shorter.select("movie_id", key(rest, F.lit(0)), F.lit(False)))
        .unionAll(shorter.select("movie_id", key(rest, F.col("place")), F.lit(True)))
    )
    keyed = stored_copy(keyed.distinct(), "title-keys")
    # Titles that only have the same rest, without being it, need not match: all are linked to a title that is it.
    shared = keyed.groupBy("key").agg(F.min(F.when(F.col("meets"), F.col("movie_id"))).alias("hub"), F.count("*").alias("movies"))
    links = keyed.join(shared.where("movies > 1 AND hub IS NOT NULL"), "key").where("movie_id <> hub").select("movie_id", "hub").distinct()
    found = stored_copy(connected_components(links), "title-groups")
    groups = found.select(F.col("node").alias("movie_id"), F.col("component").alias("group_id"))
    groups = groups.unionAll(groups.select(F.col("group_id").alias("movie_id"), "group_id").distinct())
    shown = movies.where(F.trim("title") != "").groupBy("movie_id").agg(F.min("title").alias("title"))
    return groups.join(shown, "movie_id").select("group_id", "movie_id", "title")
