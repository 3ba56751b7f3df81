"""Alerts for floods of reviews against a plain loop; all reviews are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cinetally.streaming.burst_alerts import ALERT_SCHEMA, MOVIE_GROUPS, start_burst_alerts
from cinetally.streaming.running_reports import REVIEW_SCHEMA, review_stream

MONDAY = dt.datetime(2021, 1, 4)


def make_log():
    rng = random.Random(11)
    rows = []
    for week in range(30):
        for movie in range(6):
            reviews = rng.choice([0, 0, 2, 5, 6, 7]) + (40 if (week, movie) in {(12, 3), (13, 3), (29, 0)} else 0)
            for _ in range(reviews):
                rows.append((1, movie, 3.0, None, MONDAY + dt.timedelta(weeks=week, hours=rng.randrange(168))))
    edge = [(1, 50, 1.0, None, MONDAY + dt.timedelta(weeks=1, microseconds=-1))] * 5 + [(1, 50, 1.0, None, MONDAY + dt.timedelta(weeks=1))] * 6
    return sorted(rows + edge, key=lambda r: r[4])


def alerts_by_loop(rows):
    counts, found = Counter(), {}
    for _, movie, _, _, at in rows:
        week = (at - MONDAY).days // 7
        counts[movie, week] += 1
        average = sum(counts[movie, week - i] for i in range(1, 9)) / 8
        if counts[movie, week] > max(5, 3 * average):
            found.setdefault((movie, (MONDAY + dt.timedelta(weeks=week)).date()), (at, average))
    return sorted((*key, *value) for key, value in found.items())


@pytest.mark.parametrize("batches", [1, 4])
def test_one_alert_per_flood_whatever_the_batches(spark, workdir, batches):
    rows = make_log()
    edges = [len(rows) * i // batches for i in range(batches + 1)]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        part = spark.createDataFrame(random.Random(i).sample(rows[a:b], b - a), REVIEW_SCHEMA)
        part.write.parquet(f"{workdir}/landing/wave={i}")
        # Each batch is a restart on the same checkpoint.
        start_burst_alerts(review_stream(spark, f"{workdir}/landing"), f"{workdir}/alerts", f"{workdir}/checkpoint").awaitTermination()
    found = spark.read.schema(ALERT_SCHEMA).parquet(f"{workdir}/alerts").collect()
    expected = alerts_by_loop(rows)
    assert sorted(map(tuple, found)) == expected and len(expected) > 10


def test_many_movies_share_calls_and_keep_their_alerts_apart(spark, workdir):
    rows = spark.range(1500 * 7).selectExpr(
        "1L AS user_id", "id DIV 7 AS movie_id", "3.0D AS rating", "CAST(NULL AS TIMESTAMP) AS rated_at",
        "TIMESTAMP '2021-01-04' + make_dt_interval(id DIV 7 % 3 * 7, id % 7) AS loaded_at",
    )
    rows.where("movie_id % 2 = 0 OR hour(loaded_at) < 5").write.parquet(f"{workdir}/landing/wave=0")
    query = start_burst_alerts(review_stream(spark, f"{workdir}/landing"), f"{workdir}/alerts", f"{workdir}/checkpoint")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= MOVIE_GROUPS < 1500
    found = spark.read.schema(ALERT_SCHEMA).parquet(f"{workdir}/alerts").collect()
    expected = [(m, (at := MONDAY + dt.timedelta(weeks=m % 3, hours=5)).date(), at, 0.0) for m in range(0, 1500, 2)]
    assert sorted(map(tuple, found)) == expected
