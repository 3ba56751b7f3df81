"""The review log over time, against plain loops over small logs; all times and ratings are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cinetally.plans import history, table_jobs
from cinetally.plans.title_matches import near_equal_titles
from cinetally.streaming.distinct_reviews import start_distinct_reviews
from tests.helpers import assert_same_rows

LOG = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
T0 = dt.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def log():
    """Half of all rows are of one movie; times repeat, and some are missing."""
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        at = T0 + dt.timedelta(hours=rng.choice([1, 24, 24 * 7]) * rng.randrange(60))
        rating = rng.choice([0.5, 2.0, 4.5]) if rng.random() < 0.995 else float("nan")
        rows.append((rng.randrange(12), rng.choice([7, rng.randrange(5)]), rating, at if rng.random() < 0.95 else None, at))
    return rows + rows[:20]


def test_average_before_each_review(spark, log):
    expected = []
    for user, movie, rating, _, loaded in log:
        before = [r[2] for r in log if r[1] == movie and r[4] < loaded]
        expected.append((user, movie, rating, loaded, len(before), sum(before) / len(before) if before else None))
    assert_same_rows([tuple(r) for r in history.rating_before_review(spark.createDataFrame(log, LOG)).collect()], expected)


def test_sessions_end_after_more_than_the_pause(spark, log):
    edges = [(90, 1, 1.0, T0 + dt.timedelta(days=7 * i, microseconds=i // 3), T0) for i in range(6)]
    rows, expected = log + edges, []
    for user in {r[0] for r in rows}:
        own, spell = sorted((r[3], r[1]) for r in rows if r[0] == user and r[3]), []
        for i, (at, movie) in enumerate(own):
            spell.append((at, movie))
            if i + 1 == len(own) or own[i + 1][0] - at > history.PAUSE:
                expected.append((user, spell[0][0], at, len(spell), len({m for _, m in spell})))
                spell = []
    assert_same_rows([tuple(r) for r in history.reviewer_sessions(spark.createDataFrame(rows, LOG)).collect()], expected)


def test_sketches_answer_any_span_of_days(spark, data_root):
    reviews = spark.read.parquet(f"{data_root}/sf0.1/reviews.parquet")
    daily = history.daily_reviewers(reviews).cache()
    first, last = dt.date(2018, 3, 5), dt.date(2021, 8, 2)
    spans = reviews.where(F.to_date("loaded_at").between(first, last)).groupBy("movie_id").agg(F.count_distinct("user_id").alias("exact"))
    periods = table_jobs.reviewers_per_period(spark, f"{data_root}/sf0.1")
    day = F.to_date("loaded_at")
    exact = reviews.select("movie_id", "user_id", F.inline(F.array(*(
        F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("first_day")) for p in ("month", "quarter", "year")
    )))).groupBy("movie_id", "period", "first_day").agg(F.count_distinct("user_id").alias("exact"))
    error = F.abs(F.col("reviewers") / F.col("exact") - 1)
    for found, true, keys in (
        (history.reviewers_between(daily, first, last), spans, ["movie_id"]), (periods, exact, ["movie_id", "period", "first_day"]),
    ):
        both = found.join(true, keys, "full").agg(F.avg(error), F.percentile(error, 0.999), F.count_if(error.isNull())).first()
        assert both[0] < 0.02 and both[1] < 0.1 and both[2] == 0


def test_titles_match_up_to_one_typing_error(spark):
    titles = ["Alien (1979)", "alien (1979) ", "Aliens (1979)", "Alien (1986)", "Alein (1979)", "Up", "Ups", "U", "up2", "", None, "  ", "Ōp", "ōp", "aab", "ab", "abb"]
    titles += ["x" * 400, "x" * 401, "x" * 403, "Rocky 2", "Rocky 3", "Rocky II", "Rocky  II"]
    rows = [(i + 1, t, "g") for i, t in enumerate(titles)] + [(1, "Zorro", "g"), (1, "Alien (1979)", "g"), (60, "Zoro", "g")]

    def match(a, b):
        a, b = sorted((a, b), key=len)
        start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        if a == b:
            return True
        changed = b[start] + (a[start] if len(a) == len(b) else "")
        fits = a[start + (len(a) == len(b)) :] == b[start + 1 :] and len(b) - len(a) < 2
        if fits and len(a) < len(b):  # in a run of equal characters any of them may be the new one
            return not b[start].isdigit()
        return fits and not any(c in "0123456789" for c in changed)

    clean = [(i, t.strip(" ").lower()) for i, t, _ in rows if t and t.strip(" ")]
    group = {i: i for i, _ in clean}
    linked = set()
    for i, a in clean:
        for j, b in clean:
            if i != j and match(a, b):
                linked |= {i, j}
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_equal_titles(spark.createDataFrame(rows, "movie_id bigint, title string, genres string")).collect()
    assert {(r.movie_id, r.group_id) for r in found} == {(i, group[i]) for i in linked} and len(found) == len(linked)
    assert all((r.movie_id, r.title, "g") in rows for r in found)


def test_the_stream_passes_on_each_row_once_across_restarts(spark, log, workdir):
    rows = sorted(log + log[:200], key=lambda r: r[4])
    for i in range(4):
        part = spark.createDataFrame(rows[i * 205 : (i + 1) * 205], LOG)
        part.write.parquet(f"{workdir}/in/part={i}")
        stream = spark.readStream.schema(LOG).parquet(f"{workdir}/in/part=*")
        start_distinct_reviews(stream, f"{workdir}/out", f"{workdir}/checkpoint").awaitTermination()
    expected = [tuple(r) for r in spark.createDataFrame(rows, LOG).distinct().collect()]
    assert_same_rows([tuple(r) for r in spark.read.schema(LOG).parquet(f"{workdir}/out").collect()], expected)


def test_genre_totals_take_more_tasks_for_a_longer_log(spark, monkeypatch):
    monkeypatch.setattr(history, "REVIEWS_PER_TASK", 10)
    reviews = spark.range(300).selectExpr("id % 7 AS user_id", "id % 3 AS movie_id", "TIMESTAMP '2020-05-01' AS loaded_at")
    movies = spark.createDataFrame([(0, "A|B"), (0, "B||C"), (1, "")], "movie_id long, genres string")
    totals = history.genre_year_totals(movies, reviews)
    assert "hashpartitioning(user_id#" in (plan := totals._jdf.queryExecution().toString()) and ", 30), REPARTITION_BY_NUM" in plan
    counts = {"A": 100, "B": 100, "C": 100, "(unknown)": 200, None: 300}
    expected = {(genre, year, n, 7) for genre, n in counts.items() for year in (2020, None)}
    assert {(r.genre, r.load_year, r.review_count, r.reviewers) for r in totals.collect()} == expected
