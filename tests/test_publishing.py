"""What a published review log keeps, and what it must not give away; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from cinetally.plans.publishing import publish_reviews

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"


def make_log():
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        at = dt.datetime(2021, 1, 1) + dt.timedelta(hours=i)
        rated = at if rng.random() < 0.9 else None
        rows.append((1000 + rng.randrange(400), rng.choice([7, rng.randrange(200)]), rng.choice([1.0, 4.5]), rated, at))
    return rows + rows[:50]


def first_of_month(at):
    return at and dt.date(at.year, at.month, 1)


def test_published_rows_and_ids(spark):
    log = make_log()
    reviewers = defaultdict(set)
    for user, movie, *_ in log:
        reviewers[movie].add(user)
    kept = [r for r in log if len(reviewers[r[1]]) > 10]
    found = publish_reviews(spark.createDataFrame(log, SCHEMA)).collect()
    assert Counter((r.movie_id, r.rating, r.rated_month) for r in found) == Counter((r[1], r[2], first_of_month(r[3])) for r in kept)
    # Each user's rows stay together under one number, without gaps.
    by_user, by_number = defaultdict(Counter), defaultdict(Counter)
    for user, movie, rating, rated, _ in kept:
        by_user[user][movie, rating, first_of_month(rated)] += 1
    for r in found:
        by_number[r.public_id][r.movie_id, r.rating, r.rated_month] += 1
    own = lambda groups: Counter(frozenset(rows.items()) for rows in groups.values())
    assert own(by_user) == own(by_number)
    assert sorted(by_number) == list(range(1, len(by_user) + 1))


def test_numbers_and_places_follow_nothing(spark):
    # One movie; the rating tells the user here, so that numbers can be traced back.
    log = [(u, 1, float(u), None, dt.datetime(2021, 1, 1) + dt.timedelta(hours=u)) for u in range(500)]
    reviews = spark.createDataFrame(log, SCHEMA)
    first, second = ([(r.rating, r.public_id) for r in publish_reviews(reviews).collect()] for _ in range(2))
    assert dict(first) != dict(second)
    for pairs in (first, [(i, user) for i, (user, _) in enumerate(first)], [(i, number) for i, (_, number) in enumerate(first)]):
        ordered = [y for _, y in sorted(pairs)]
        rising = sum(a < b for a, b in zip(ordered, ordered[1:]))
        assert 200 < rising < 300
