"""Movies liked together and groups of reviewers, against direct computations; ratings are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from cinetally.plans import audiences

SCHEMA = "user_id bigint, movie_id bigint, rating double"


def sets_by_counting(rows, share, size):
    likes = defaultdict(set)
    for user, movie, rating in rows:
        if rating > 4.0:
            likes[user].add(movie)
    movies = range(8)  # all others have one fan, which is too few for any share tried here
    found = {}
    for n in range(size, len(movies) + 1):
        for ids in combinations(movies, n):
            fans = sum(liked.issuperset(ids) for liked in likes.values())
            if fans * 100 > share * len(likes):
                found[ids] = fans
    return found


@pytest.mark.parametrize("share,size", [(5, 3), (20, 3), (20, 2), (50, 1), (99, 3)])
def test_every_set_is_found_once(spark, share, size):
    rng = random.Random(share)
    rows = [(u, m, rng.choice([4.0, 4.5, 5.0, math.nan])) for u in range(40) for m in range(8) if rng.random() < 0.9]
    rows += rows[:30] + [(u, 100 + u, 5.0) for u in range(60)]  # repeats, and people who like one rare movie each
    found = audiences.liked_together(spark.createDataFrame(rows, SCHEMA), share_above=share / 100, size=size).collect()
    assert len(found) == len({tuple(r.movie_ids) for r in found})
    assert {tuple(r.movie_ids): r.fans for r in found} == sets_by_counting(rows, share, size)


def test_exactly_the_share_is_not_enough(spark):
    rows = [(u, m, 5.0) for u in range(20) for m in ((1, 2, 3) if u < 2 else (u,))]
    reviews = spark.createDataFrame(rows, SCHEMA)
    assert audiences.liked_together(reviews, share_above=0.1).collect() == []
    assert [tuple(r) for r in audiences.liked_together(reviews, share_above=0.05).collect()] == [([1, 2, 3], 2)]
    assert audiences.liked_together(reviews.limit(0)).collect() == []


def catalog(spark):
    rows = [(1, "Drama|War"), (1, "Drama||Comedy"), (2, "Comedy"), (3, None), (4, ""), (5, "War")]
    return spark.createDataFrame(rows, "movie_id bigint, genres string")


def test_profiles(spark):
    reviews = [(1, 1, 5.0), (1, 1, 5.0), (1, 2, 1.0), (1, 9, 1.0), (2, 3, 1.0)]
    names, profiles = audiences.reviewer_profiles(spark.createDataFrame(reviews, SCHEMA), catalog(spark))
    assert names == ["Comedy", "Drama", "War"]
    assert dict(map(tuple, profiles.collect())) == {1: [0.75, 0.5, 0.5], 2: [0.0, 0.0, 0.0]}


@pytest.mark.parametrize("users", [0, 3, 200])
def test_groups_are_full_and_near(spark, users):
    rng = random.Random(users)
    rows = [(u, rng.choice([1, 2, 3, 5]), 3.0) for u in range(users) for _ in range(1 + u % 9)]
    reviews = spark.createDataFrame(rows, SCHEMA)
    grouped, averages = audiences.taste_groups(reviews, catalog(spark))
    group = dict(map(tuple, grouped.collect()))
    profile = dict(map(tuple, audiences.reviewer_profiles(reviews, catalog(spark))[1].collect()))
    assert group.keys() == profile.keys() == set(range(users))
    different = {tuple(p) for p in profile.values()}
    assert len({(tuple(profile[u]), group[u]) for u in group}) == len(different)
    assert set(group.values()) == set(range(1, min(8, len(different)) + 1))
    members = {no: [profile[u] for u in group if group[u] == no] for no in set(group.values())}
    centres = {no: [sum(x) / len(own) for x in zip(*own)] for no, own in members.items()}
    told = {r.group_no: (r.users, r.profile) for r in averages.collect()}
    assert {no: n for no, (n, _) in told.items()} == {no: len(own) for no, own in members.items()}
    assert all(told[no][1] == pytest.approx(centres[no]) for no in centres)
    near = [math.dist(profile[u], centres[group[u]]) <= min(math.dist(profile[u], c) for c in centres.values()) + 1e-9 for u in group]
    assert sum(near) >= 0.99 * users


def test_catalog_without_genres_gives_one_group(spark):
    reviews = spark.createDataFrame([(1, 1, 5.0), (2, 3, 5.0)], SCHEMA)
    grouped, _ = audiences.taste_groups(reviews, catalog(spark).where("movie_id = 3"))
    assert sorted(map(tuple, grouped.collect())) == [(1, 1), (2, 1)]
