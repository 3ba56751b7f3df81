"""Fan overlap, leniency and recommendations against direct computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cinetally.plans import tastes
from tests.helpers import assert_same_rows

SCHEMA = "user_id bigint, movie_id bigint, rating double"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def reviews(spark, data_root, request):
    return spark.read.parquet(f"{data_root}/{request.param}/reviews.parquet").select("user_id", "movie_id", "rating")


def test_similar_movies_by_hand(spark):
    # Users 1-3 like movie 1, users 2-4 movie 2; user 2 twice. Movie 3 has one fan and takes no part.
    likes = [(1, 1), (2, 1), (2, 1), (3, 1), (2, 2), (3, 2), (4, 2), (4, 3)]
    rows = [(u, m, 4.5) for u, m in likes] + [(1, 2, 4.0), (1, 2, NAN)]
    found = tastes.similar_movies(spark.createDataFrame(rows, SCHEMA), fans_above=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)]


def test_blocks_of_a_long_basket_pair_every_movie_once(spark, monkeypatch):
    rows = [(u, m, 5.0) for u in (1, 2) for m in range(23)]
    found = lambda: sorted(map(tuple, tastes.similar_movies(spark.createDataFrame(rows, SCHEMA), fans_above=1, top=99).collect()))
    whole = found()
    monkeypatch.setattr(tastes, "BASKET_BLOCK", 4)
    assert found() == whole and len(whole) == 23 * 22 and {r[3] for r in whole} == {2}


def test_shared_fans_are_counted_before_they_are_shuffled(spark):
    # Two users like the same 600 movies: 360,000 ordered pairs, of which two per movie are asked for.
    fans = spark.range(1200).selectExpr("id % 2 AS user_id", "id DIV 2 AS movie_id", "5.0D AS rating")
    similar = tastes.similar_movies(fans, fans_above=1, top=2)
    assert "FlatMapCoGroupsInArrow" in similar._jdf.queryExecution().toString()
    found = {(r.movie_id, r.place): (r.similar_id, r.shared_fans, r.similarity) for r in similar.collect()}
    assert len(found) == 1200 and found[0, 1] == (1, 2, 1.0) and found[0, 2] == (2, 2, 1.0) and found[599, 2] == (1, 2, 1.0)


def best_scores(rows, penalty=10.0):
    """Movie scores of the least-squares problem, solved as one dense system."""
    rows = [r for r in rows if math.isfinite(r[2])]
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    u, m = {x: i for i, x in enumerate(users)}, {x: len(users) + i for i, x in enumerate(movies)}
    matrix, right = np.diag([penalty] * len(users) + [0.0] * len(movies)), np.zeros(len(users) + len(movies))
    for user, movie, rating in rows:
        for a in (u[user], m[movie]):
            right[a] += rating
            for b in (u[user], m[movie]):
                matrix[a, b] += 1
    solved = np.linalg.solve(matrix, right)
    return {x: solved[i] for x, i in m.items()}


def test_leniency_is_the_least_squares_solution(reviews):
    expected = best_scores([tuple(r) for r in reviews.collect()])
    found = {r.movie_id: r.adjusted_rating for r in tastes.leniency_adjusted_ratings(reviews).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[m] - expected[m]) for m in found) < 1e-5


def test_leniency_of_separate_audiences_and_odd_ratings(spark):
    rows = [(1, 1, 5.0)] * 40 + [(1, 2, 3.0), (2, 3, 1.0), (3, 3, 4.0), (3, 4, NAN), (4, 5, INF)]
    found = tastes.leniency_adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = best_scores(rows)
    assert_same_rows([(r.movie_id, round(r.adjusted_rating, 4), r.review_count) for r in found],
                     [(m, round(expected[m], 4), n) for m, n in ((1, 40), (2, 1), (3, 2))])


def test_leniency_steps_leave_the_rated_pairs_in_place(spark, monkeypatch):
    # Users 0-59 and movies 0-39 in small groups; user 0 rated every movie, and movie 0 was rated by every user.
    rows = [(u, m, float((u * u + m * 3) % 5 + u % 3)) for u in range(60) for m in range(40) if (u * m) % 4 == 0]
    plans = []

    def watched_copy(df, label, store=tastes.stored_copy):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString().splitlines()))
        return store(df, label)

    monkeypatch.setattr(tastes, "REVIEWS_IN_GROUP", 50)
    monkeypatch.setattr(tastes, "stored_copy", watched_copy)
    found = {r.movie_id: r.adjusted_rating for r in tastes.leniency_adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == pytest.approx(best_scores(rows), abs=1e-5)
    steps = [lines for label, lines in plans if label == "scores"]
    assert steps
    for lines in steps:
        # The stored pairs are read and sorted right where the users' leniencies are worked out, without an exchange between.
        at = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "place#" in line)
        assert "Sort" in lines[at - 1] and "FlatMapCoGroupsInArrow" in lines[at - 2]


def test_recommendations_are_the_best_unseen_movies(reviews):
    rows = [tuple(r) for r in reviews.collect()]
    finite = [r for r in rows if math.isfinite(r[2])]
    seen, by_user, by_movie = defaultdict(set), defaultdict(list), defaultdict(list)
    for user, movie, _ in rows:
        seen[user].add(movie)
    for user, movie, rating in finite:
        by_user[user].append(rating)
        by_movie[movie].append(rating)
    overall = np.mean([r[2] for r in finite])
    _, movies, users = tastes._learn(tastes._rated_pairs(reviews), 5.0)
    score = {r.movie_id: r.score for r in movies.collect()}
    found, differences = defaultdict(list), []
    for user, place, movie, predicted in tastes.recommend_movies(reviews).orderBy("user_id", "place").collect():
        found[user].append(movie)
        assert place == len(found[user])
        differences.append(abs(predicted - (np.mean(by_movie[movie]) + np.mean(by_user[user]) - overall)))
    for user in by_user:
        best = sorted((-score[m], m) for m in by_movie.keys() - seen[user])[:10]
        assert [score[m] for m in found[user]] == pytest.approx([-s for s, _ in best])
        assert len(set(found[user])) == len(best) and not seen[user] & set(found[user])
    assert not found.keys() - by_user.keys()
    assert np.mean(differences) < 0.5
    assert np.mean([np.mean(by_movie[m]) for ms in found.values() for m in ms]) >= overall


def test_predictions_beat_the_average_on_unseen_ratings(reviews):
    row = tastes.prediction_error(reviews).first()
    assert row.ratings > 0 and row.rms_error < row.rms_error_of_average


def test_no_reviews_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (tastes.similar_movies, tastes.leniency_adjusted_ratings, tastes.recommend_movies):
        assert job(empty).count() == 0
    assert tastes.prediction_error(empty).first().ratings == 0
