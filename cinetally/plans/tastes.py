"""What the review log says about movies through the people who rated them.

* :func:`similar_movies`: the movies whose fans overlap most.
* :func:`leniency_adjusted_ratings`: movie ratings without the effect of
  lenient or harsh reviewers.
* :func:`recommend_movies`: unseen movies with the rating a user would likely
  give; :func:`prediction_error` measures such predictions on ratings that the
  model has not seen.

The log is first reduced to one row per user and movie. A movie that holds a
large share of the log is combined before each shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy

# Movies in a group of those whose shared fans are counted together; two groups take four bytes per pair.
BASKET_BLOCK = 4096
# Reviews in a group of users whose leniencies are worked out together, in one task.
REVIEWS_IN_GROUP = 2_000_000


def _overlap_counter(top: int):
    """The function that counts the shared fans of two groups of movies and returns the best partners of each movie."""

    # Defined in here, so that it travels to the executors by value.
    def count_overlaps(baskets, members):
        import numpy as np
        import pyarrow as pa

        def flat(column):
            lists = baskets[column].combine_chunks()
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), sizes

        def best(shared, movies, fans, partners, partner_fans):
            for start in range(0, len(movies), 256):
                part = shared[start : start + 256]
                similarity = part / (fans[start : start + 256, None] + partner_fans - part)
                chosen = part > 0
                if len(partners) > top:
                    chosen &= similarity >= np.partition(similarity, -top, axis=1)[:, -top, None]
                row, column = np.nonzero(chosen)
                order = np.lexsort((column, -similarity[row, column], row))  # partners are in order of id
                row, column = row[order], column[order]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < top
                row, column = row[kept], column[kept]
                yield movies[start + row], partners[column], part[row, column].astype(np.int64), similarity[row, column]

        found = []
        if baskets.num_rows:
            groups = {m["group"]: (np.array(m["movies"]), np.array(m["fans"])) for m in members.to_pylist()}
            low, high = baskets["low"][0].as_py(), baskets["high"][0].as_py()
            (first, n_first), (second, n_second) = flat("first"), flat("second")
            width = len(groups[high][0])
            shared = np.zeros(len(groups[low][0]) * width, np.int32)
            # Each movie of a user's first list meets that user's whole second list, some millions of pairs at a time.
            pairs = np.repeat(n_second, n_first)
            begins = np.repeat(np.cumsum(n_second) - n_second, n_first)
            ends = np.cumsum(pairs)
            at = 0
            while at < len(first):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + 2_000_000)))
                n, before = pairs[at:to], ends[at:to] - pairs[at:to] - (ends[at] - pairs[at])
                partner = second[np.arange(n.sum()) + np.repeat(begins[at:to] - before, n)]
                np.add.at(shared, np.repeat(first[at:to] * width, n) + partner, np.int32(1))
                at = to
            shared = shared.reshape(-1, width)
            if low == high:
                np.fill_diagonal(shared, 0)
            else:
                found += best(shared.T, *groups[high], *groups[low])
            found += best(shared, *groups[low], *groups[high])
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], t) for t in ("i8", "i8", "i8", "f8")]
        return pa.table(columns, names=["movie_id", "similar_id", "shared_fans", "similarity"])

    return count_overlaps


def similar_movies(
    reviews: DataFrame, *, liked_above: float = 4.0, fans_above: int = 10, top: int = 10
) -> DataFrame:
    """``DataFrame[movie_id, place, similar_id, shared_fans, similarity]``.

    A fan rated the movie above ``liked_above`` at least once; only movies with
    more than ``fans_above`` fans take part. Similarity is the fans of both
    movies over the fans of either. Equal similarity goes by lower id.

    Movies are dealt into groups of at most about ``BASKET_BLOCK``. For every two
    groups, one call gets what each user likes in both and counts all pairs of
    movies in place. So lists of movies are shuffled rather than pairs, of which
    a user who likes very many movies has very many, and only the ``top``
    partners of a movie in each group leave the call.
    """
    liked = (F.col("rating") > liked_above) & ~F.isnan("rating")
    fans = stored_copy(reviews.where(liked).select("user_id", "movie_id").distinct(), "fans")
    sizes = fans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") > fans_above)
    sizes = stored_copy(sizes, "fan-counts")
    # Enough groups to give every task two pairs of them, however few movies there are.
    tasks = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(math.ceil(sizes.count() / BASKET_BLOCK), math.ceil(2 * tasks**0.5))
    group = F.pmod(F.xxhash64("movie_id"), F.lit(n_groups)).cast("int").alias("group")
    groups = sizes.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("movie_id", "fans"))).alias("members"))
    numbered = groups.select("group", F.posexplode("members").alias("number", "member")).select(
        "group", F.col("number").cast("short").alias("number"), "member.movie_id"
    )
    baskets = (
        fans.join(numbered, "movie_id")
        .repartition("user_id")
        .groupBy("user_id", "group").agg(F.collect_list("number").alias("numbers"))
        .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("group", "numbers"))).alias("basket"))
        .select("basket", F.posexplode("basket").alias("at", "first"))
        .select("first", F.explode(F.expr("slice(basket, at + 1, size(basket))")).alias("second"))
        .select(
            F.col("first.group").alias("low"), F.col("second.group").alias("high"),
            F.col("first.numbers").alias("first"), F.col("second.numbers").alias("second"),
        )
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("other")
    members = groups.select("group", F.col("members.movie_id").alias("movies"), F.col("members.fans").alias("fans"), other).select(
        F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"), "group", "movies", "fans"
    )
    # A fixed number of tasks, as small partitions with much to count would otherwise be merged.
    similar = (
        baskets.repartition(tasks, "low", "high").groupBy("low", "high")
        .cogroup(members.repartition(tasks, "low", "high").groupBy("low", "high"))
        .applyInArrow(_overlap_counter(top), "movie_id long, similar_id long, shared_fans long, similarity double")
    )
    by_similarity = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id")
    return (
        similar.withColumn("place", F.row_number().over(by_similarity))
        .where(F.col("place") <= top)
        .select("movie_id", "place", "similar_id", "shared_fans", "similarity")
    )


def _is_finite(rating: str) -> Column:
    return F.abs(F.col(rating)) < float("inf")  # NaN is greater than infinity


def _rated_pairs(reviews: DataFrame) -> DataFrame:
    """Number and sum of the finite ratings of every user and movie."""
    rated = reviews.where(_is_finite("rating")).groupBy("user_id", "movie_id")
    return rated.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def _leniency_functions(penalty: float):
    """The three functions that :func:`leniency_adjusted_ratings` runs on groups of users and groups of movies."""

    # Defined in here, so that they travel to the executors by value.
    def flat(table, column):
        import numpy as np

        lists = table[column].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        return lists.flatten().to_numpy(zero_copy_only=False), sizes

    def lists(values, sizes):
        import numpy as np
        import pyarrow as pa

        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))

    def pack(pairs):
        """All pairs of one group of users, in a row per group of movies, with the sums that the first scores need."""
        import numpy as np
        import pyarrow as pa

        part, movie, user, n, total = (pairs[c].to_numpy() for c in ("part", "movie_id", "user_id", "n", "total"))
        order = np.lexsort((movie, part))
        part, movie, n, total = part[order], movie[order], n[order], total[order]
        user = np.unique(user[order], return_inverse=True)[1]
        starts = np.flatnonzero(np.append(True, (movie[1:] != movie[:-1]) | (part[1:] != part[:-1])))
        parts, pairs_in, movies_in = (*np.unique(part, return_counts=True), np.unique(part[starts], return_counts=True)[1])
        place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(part))))
        place -= np.repeat(np.cumsum(movies_in) - movies_in, pairs_in)
        weight = np.bincount(user, n) + penalty
        sums = (n, total, n * (np.bincount(user, total) / weight)[user], n * (penalty / weight)[user])
        return pa.table({
            "group": pa.array(np.full(len(parts), pairs["group"][0].as_py()), pa.int32()),
            "part": pa.array(parts, pa.int32()),
            "user": lists(user.astype(np.int32), pairs_in),
            "place": lists(place.astype(np.int32), pairs_in),
            "n": lists(n, pairs_in),
            "movies": lists(movie[starts], movies_in),
            **{c: lists(np.add.reduceat(x, starts), movies_in) for c, x in zip(("reviews", "total", "explained", "own"), sums)},
        })

    def send(wanted, movies):
        """The directions of one group of movies, for each group of users those of the movies that it rated."""
        import numpy as np
        import pyarrow as pa

        ids, direction = movies["movie_id"].to_numpy(), movies["direction"].to_numpy()
        order = np.argsort(ids)
        rated, sizes = flat(wanted, "movies")
        values = direction[order][np.searchsorted(ids[order], rated)]
        return pa.table({"group": wanted["group"], "part": wanted["part"], "values": lists(values, sizes)})

    def answer(packed, sent):
        """What the leniencies of one group of users take from the directions, summed per movie."""
        import numpy as np
        import pyarrow as pa

        packed, sent = packed.sort_by("part"), sent.sort_by("part")
        (user, pairs_in), (place, _), (n, _) = (flat(packed, c) for c in ("user", "place", "n"))
        values, movies_in = flat(sent, "values")
        place = place + np.repeat(np.cumsum(movies_in) - movies_in, pairs_in)
        leniency = np.bincount(user, n * values[place]) / (np.bincount(user, n) + penalty)
        expected = np.bincount(place, n * leniency[user], len(values))
        return pa.table({"part": packed["part"], "movies": packed["movies"], "expected": lists(expected, movies_in)})

    return pack, send, answer


def leniency_adjusted_ratings(
    reviews: DataFrame, *, penalty: float = 10.0, tolerance: float = 1e-5, max_steps: int = 200
) -> DataFrame:
    """``DataFrame[movie_id, adjusted_rating, review_count]``.

    Every movie has a score and every user a leniency, chosen to minimise the
    squared errors of ``score + leniency`` over all finite ratings plus
    ``penalty`` times the squared leniencies.

    With the leniencies written in terms of the scores, the scores solve one
    linear system, which is done by conjugate gradients. The pairs of user and
    movie are packed once, in groups of users with about ``REVIEWS_IN_GROUP``, and
    stay where they are: a step sends each group one number per movie that its
    users rated, and gets one back. Only sums over all movies reach the driver.

    A change of all scores by one moves the system by ``own``, which is above
    zero for every movie. So the largest residual over ``own`` bounds the error
    of every score, however many there are; steps go on until that is at most
    ``tolerance``. More than ``max_steps`` steps raise an error.
    """
    pairs = _rated_pairs(reviews.dropna(subset=["user_id", "movie_id"]))
    # Eight more than needed, so that a short log is shared between tasks as well.
    n_groups = 8 + reviews.count() // REVIEWS_IN_GROUP
    pack, send, answer = _leniency_functions(penalty)

    def dealt(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_groups)).cast("int")

    def per_movie(rows: DataFrame, *columns: str) -> DataFrame:
        """Sums per movie of lists beside ``movies``; the lists are shuffled whole and only then taken apart."""
        rows = rows.select("part", F.arrays_zip("movies", *columns).alias("listed")).repartitionById(n_groups, "part")
        rows = rows.select("part", F.explode("listed").alias("one")).groupBy("part", F.col("one.movies").alias("movie_id"))
        return rows.agg(*(F.sum(f"one.{c}").alias(c) for c in columns))

    lists = "user array<int>, place array<int>, n array<long>, movies array<long>"
    sums = "reviews array<long>, total array<double>, explained array<double>, own array<double>"
    packed = pairs.withColumns({"group": dealt("user_id"), "part": dealt("movie_id")}).repartitionById(n_groups, "group")
    packed = packed.groupBy("group").applyInArrow(pack, f"group int, part int, {lists}, {sums}")
    packed = stored_copy(packed, "packed-pairs")
    movies = stored_copy(per_movie(packed, "reviews", "total", "explained", "own"), "movie-sums")
    average = movies.agg(F.sum("total") / F.sum("reviews")).first()[0] or 0.0
    residual, direction = F.col("residual"), F.col("direction")
    movies = movies.select(
        "part", "movie_id", "reviews", "own", F.lit(average).alias("score"),
        (F.col("total") - F.col("explained") - average * F.col("own")).alias("residual"), F.lit(0.0).alias("direction"),
    )
    by_user = packed.select("group", "part", "user", "place", "n", "movies").repartitionById(n_groups, "group").persist()
    by_movie = packed.select("group", "part", "movies").repartitionById(n_groups, "part").persist()
    size_before = math.inf
    try:
        by_user.count(), by_movie.count()  # once they are loaded, Spark knows that they need no shuffle
        for _ in range(max_steps + 1):
            left = movies.agg(
                F.max(F.abs(residual) / F.col("own")).alias("error"), F.sum(residual * residual / F.col("reviews")).alias("size")
            ).first()
            if not left.size or left.error <= tolerance:  # no ratings, nothing left to explain, or close enough
                break
            movies = movies.withColumn("direction", residual / F.col("reviews") + left.size / size_before * direction)
            sent = by_movie.groupBy("part").cogroup(movies.repartitionById(n_groups, "part").groupBy("part"))
            sent = sent.applyInArrow(send, "group int, part int, values array<double>").repartitionById(n_groups, "group")
            answers = by_user.groupBy("group").cogroup(sent.groupBy("group"))
            answers = answers.applyInArrow(answer, "part int, movies array<long>, expected array<double>")
            moved = movies.join(per_movie(answers, "expected"), ["part", "movie_id"])
            image = F.col("reviews") * direction - F.col("expected")
            moved = stored_copy(moved.withColumn("image", image).drop("expected"), "scores")
            step = left.size / moved.agg(F.sum(direction * F.col("image"))).first()[0]
            movies = moved.select(
                "part", "movie_id", "reviews", "own", (F.col("score") + step * direction).alias("score"),
                (residual - step * F.col("image")).alias("residual"), "direction",
            )
            size_before = left.size
        else:
            raise RuntimeError(f"scores not settled after {max_steps} steps")
    finally:
        by_user.unpersist()
        by_movie.unpersist()
    return movies.select("movie_id", F.col("score").alias("adjusted_rating"), F.col("reviews").alias("review_count"))


def _learn(pairs: DataFrame, damping: float) -> tuple[float, DataFrame, DataFrame]:
    """The overall average, a score per movie and a leniency per user.

    ``damping`` counts as so many ratings at the average, which keeps movies
    and users with few ratings from extreme values.
    """
    overall = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    extra = F.sum(F.col("total") - F.col("n") * overall) / (F.sum("n") + damping)
    movies = pairs.groupBy("movie_id").agg((overall + extra).alias("score"))
    beyond = F.sum(F.col("total") - F.col("n") * F.col("score")) / (F.sum("n") + damping)
    users = pairs.join(movies, "movie_id").groupBy("user_id").agg(beyond.alias("leniency"))
    return overall, movies, users


def prediction_error(reviews: DataFrame, *, damping: float = 5.0, held_out: float = 0.1) -> DataFrame:
    """``DataFrame[ratings, mean_absolute_error, rms_error, rms_error_of_average]``, one row.

    A share of ``held_out`` of all pairs of user and movie, chosen by a hash,
    is kept from learning with all its ratings, and then predicted. The last
    column is the error of predicting the overall average for everything.
    """
    kept = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(10_000)) >= int(held_out * 10_000)
    overall, movies, users = _learn(_rated_pairs(reviews.where(kept)), damping)
    judged = reviews.where(~kept & _is_finite("rating")).join(movies, "movie_id", "left").join(users, "user_id", "left")
    error = F.col("rating") - F.coalesce("score", F.lit(overall)) - F.coalesce("leniency", F.lit(0.0))
    return judged.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
        F.sqrt(F.avg((F.col("rating") - overall) ** 2)).alias("rms_error_of_average"),
    )


def recommend_movies(reviews: DataFrame, *, top: int = 10, damping: float = 5.0) -> DataFrame:
    """``DataFrame[user_id, place, movie_id, predicted_rating]``.

    The predicted rating is the movie's score plus the user's leniency, both
    learned from all finite ratings. Every user with a finite rating gets the
    ``top`` best movies that they have no review of, or all if there are fewer.

    As the movies have the same order for every user, a user with ``n``
    reviewed movies finds the best others among the first ``n + top`` of it.
    No user is compared with every movie.
    """
    pairs = stored_copy(_rated_pairs(reviews), "rated-pairs")
    _, movies, users = _learn(pairs, damping)
    # Places in the order by score: ranks within narrow bands of scores, after all movies of higher bands.
    banded = movies.withColumn("band", F.floor(F.col("score") * 1000))
    bands = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("band", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("before"))
    in_band = Window.partitionBy("band").orderBy(F.desc("score"), "movie_id")
    ranked = banded.join(bands, "band").select(
        "movie_id", "score", (F.col("before") + F.row_number().over(in_band)).alias("rank")
    )
    ranked = stored_copy(ranked, "ranked-movies")
    n_movies = ranked.count()
    seen = reviews.select("user_id", "movie_id").distinct().join(ranked, "movie_id")
    seen = seen.groupBy("user_id").agg(F.collect_list("rank").alias("seen"))
    first = F.sequence(F.lit(1).cast("long"), F.least(F.size("seen") + top, F.lit(n_movies)).cast("long"))
    unseen = F.slice(F.array_except(first, "seen"), 1, top)
    chosen = users.join(seen, "user_id").select("user_id", "leniency", F.posexplode(unseen).alias("at", "rank"))
    return chosen.join(ranked, "rank").select(
        "user_id",
        (F.col("at") + 1).alias("place"),
        "movie_id",
        (F.col("score") + F.col("leniency")).alias("predicted_rating"),
    )
