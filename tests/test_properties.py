"""Properties of the reports over generated half-star review logs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cinetally.operators import merge_totals, rating_totals
from cinetally.plans.reports import popularity, top_rated

# (movie_id, rating in half stars); a few ids, so counts cross the threshold.
reviews_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 10).map(lambda h: h / 2)), min_size=0, max_size=120
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, rows):
    movies = spark.createDataFrame([(i, f"Movie {i}") for i in range(1, 5)], "movie_id bigint, title string")
    reviews = spark.createDataFrame(rows, "movie_id bigint, rating double")
    return movies, reviews


def brute_force(rows):
    by_movie: dict[int, list[float]] = {}
    for movie, rating in rows:
        by_movie.setdefault(movie, []).append(rating)
    return by_movie


@SETTINGS
@given(rows=reviews_strategy)
def test_popularity_counts_every_review(spark, rows):
    movies, reviews = frames(spark, rows)
    result = popularity(movies, reviews).collect()
    assert sum(r.review_count for r in result) == len(rows)
    counts = [r.review_count for r in result]
    assert counts == sorted(counts)
    expected = sorted(
        (len(v), f"Movie {m}" if m <= 4 else "") for m, v in brute_force(rows).items()
    )
    assert sorted((r.review_count, r.title) for r in result) == expected


@SETTINGS
@given(rows=reviews_strategy)
def test_top_rated_is_the_passing_subset(spark, rows):
    movies, reviews = frames(spark, rows)
    result = top_rated(movies, reviews).collect()
    expected = sorted(
        (f"Movie {m}" if m <= 4 else "", sum(v) / len(v), len(v))
        for m, v in brute_force(rows).items()
        if len(v) > 10 and sum(v) / len(v) > 4.0
    )
    assert sorted(tuple(r) for r in result) == expected
    averages = [r.avg_rating for r in result]
    assert averages == sorted(averages)


@SETTINGS
@given(rows=reviews_strategy, cut=st.integers(0, 120))
def test_merging_any_split_equals_one_pass(spark, rows, cut):
    _, reviews = frames(spark, rows)
    first, second = frames(spark, rows[:cut])[1], frames(spark, rows[cut:])[1]
    merged = merge_totals(rating_totals(first).unionByName(rating_totals(second)))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in rating_totals(reviews).collect())


def test_repartitioning_changes_nothing(spark):
    rows = [(m % 7, ((m * 37) % 10 + 1) / 2) for m in range(2000)]
    movies, reviews = frames(spark, rows)
    base = top_rated(movies, reviews, count_above=0, average_above=0.0).collect()
    for n in (1, 3, 17):
        again = top_rated(movies, reviews.repartition(n), count_above=0, average_above=0.0).collect()
        assert again == base


def test_null_rating_fails_the_top_rated_report(spark):
    movies, _ = frames(spark, [])
    reviews = spark.createDataFrame([(1, 4.5), (1, None)], "movie_id bigint, rating double")
    with pytest.raises((Py4JJavaError, PySparkException)):
        top_rated(movies, reviews, count_above=0).collect()
