"""Periods of steady rating against every possible division; ratings are made up."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from cinetally.plans.rating_periods import rating_change_points

SCHEMA = "movie_id bigint, rating double, loaded_at timestamp"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def best_division(months):
    """``months`` maps a month to its ratings; all divisions are tried, costs are exact."""
    order = sorted(months)
    options = []
    for n in range(len(order)):
        for cuts in combinations(range(1, len(order)), n):
            edges = [0, *cuts, len(order)]
            periods = [order[a:b] for a, b in zip(edges, edges[1:])]
            cost = Fraction(7 * len(periods))
            for period in periods:
                own = [Fraction(r) for m in period for r in months[m]]
                cost += sum((r - sum(own) / len(own)) ** 2 for r in own)
            options.append((cost, [-len(p) for p in periods], periods))
    return min(options)[2]


def test_best_of_all_divisions(spark):
    rng = random.Random(3)
    rows, expected = [], set()
    for movie in range(60):
        months = {}
        for i in rng.sample(range(30), rng.randrange(1, 9)):
            level = rng.choice([[0.5, 1.0], [5.0], [5.0, 0.5]])
            months[month(i)] = [rng.choice(level) for _ in range(rng.choice([1, 2, 7]))]
        # Equal changes in both directions make equal costs.
        if movie % 3 == 0:
            months = {month(i): [r] * 4 for i, r in enumerate([1.0, 3.0, 5.0, 3.0, 1.0][: 2 + movie % 4])}
        for m, ratings in months.items():
            rows += [(movie, r, dt.datetime(m.year, m.month, rng.randrange(1, 28))) for r in ratings]
        for period in best_division(months):
            own = [r for m in period for r in months[m]]
            expected.add((movie, period[0], period[-1], sum(own) / len(own), len(own)))
    odd = [(99, float("nan"), dt.datetime(2020, 1, 1)), (99, float("inf"), dt.datetime(2020, 1, 1)), (99, None, dt.datetime(2020, 1, 1))]
    reviews = spark.createDataFrame(rows + odd, SCHEMA)
    assert {tuple(r) for r in rating_change_points(reviews).collect()} == expected
    higher = rating_change_points(reviews.withColumn("rating", reviews.rating + 8)).collect()
    assert {(r.movie_id, r.first_month, r.last_month) for r in higher} == {r[:3] for r in expected}


def test_planted_change_is_found_and_steady_series_give_none(spark):
    rows = [(movie, 4.0 + i % 2 / 2 - (2.0 if movie == 1 and m >= 20 else 0), dt.datetime.combine(month(m), dt.time()))
            for movie in (1, 2) for m in range(40) for i in range(6)]
    found = sorted(tuple(r) for r in rating_change_points(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, month(0), month(19), 4.25, 120), (1, month(20), month(39), 2.25, 120), (2, month(0), month(39), 4.25, 240)]
    assert rating_change_points(spark.createDataFrame([], SCHEMA)).collect() == []
