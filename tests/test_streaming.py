"""Running reports over a streamed review log: restarts and batch sizes do not matter."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from cinetally.streaming import running_reports
from cinetally.streaming.running_reports import (
    current_report,
    review_stream,
    start_running_popularity,
    start_running_top_rated,
)


def make_reviews(seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(600):
        movie = rng.choice([1, 1, 1, 2, 3, 4, 5, 99])
        rating = rng.randint(1, 10) / 2
        if movie == 2:
            rating = 5.0 if i < 300 else 0.5  # passes early, fails by the end
        loaded = base + dt.timedelta(minutes=i)
        rows.append((i % 50, movie, rating, loaded, loaded))
    rows.append((1, 3, float("nan"), base, base + dt.timedelta(days=3)))
    return rows


def movies_df(spark):
    # Made-up catalog with a repeated id and a NULL title.
    rows = [(1, "One (2001)"), (2, "Two (2002)"), (3, None), (4, "Four (2004)"), (4, "Four (2004)"), (5, "Five")]
    return spark.createDataFrame(rows, "movie_id bigint, title string")


SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"


def run(spark, root, rows, waves, start, max_files=None):
    landing, result, checkpoint = f"{root}/landing", f"{root}/result", f"{root}/checkpoint"
    rows = sorted(rows, key=lambda r: r[4])
    size = -(-len(rows) // waves)
    for w in range(waves):
        chunk = rows[w * size:(w + 1) * size]
        spark.createDataFrame(chunk, SCHEMA).repartition(3).write.parquet(f"{landing}/wave={w:03d}")
        stream = review_stream(spark, landing, max_files_per_trigger=max_files)
        query = start(stream, movies_df(spark), result, checkpoint)
        query.awaitTermination()
    return current_report(spark, result)


def expected_counts(rows):
    titles = {1: "One (2001)", 2: "Two (2002)", 3: "", 4: "Four (2004)", 5: "Five"}
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    return sorted((m, c, titles.get(m, "")) for m, c in counts.items())


@pytest.mark.parametrize("waves,max_files", [(1, None), (4, 1), (7, 2)])
def test_running_popularity(spark, workdir, waves, max_files):
    rows = make_reviews()
    df = run(spark, workdir, rows, waves, start_running_popularity, max_files)
    assert sorted(tuple(r) for r in df.collect()) == expected_counts(rows)


@pytest.mark.parametrize("waves,max_files", [(1, None), (5, 1)])
def test_running_top_rated_drops_movies_that_stop_passing(spark, workdir, waves, max_files):
    rows = make_reviews()
    df = run(spark, workdir, rows, waves, start_running_top_rated, max_files)
    sums, counts = {}, {}
    for r in rows:
        sums[r[1]] = sums.get(r[1], 0.0) + r[2]
        counts[r[1]] = counts.get(r[1], 0) + 1
    expected = sorted(
        m for m in counts if counts[m] > 10 and sums[m] / counts[m] > 4.0 and sums[m] == sums[m]
    )
    assert sorted(r.movie_id for r in df.collect()) == expected
    assert 2 not in expected
    assert 3 not in expected  # its NaN rating keeps it out


def test_restart_does_not_double_count(spark, workdir):
    rows = make_reviews()
    df1 = run(spark, workdir, rows, 2, start_running_popularity)
    # Restart on the same checkpoint with no new input: nothing changes.
    query = start_running_popularity(
        review_stream(spark, f"{workdir}/landing"), movies_df(spark), f"{workdir}/result", f"{workdir}/checkpoint"
    )
    query.awaitTermination()
    df2 = current_report(spark, f"{workdir}/result")
    assert sorted(tuple(r) for r in df2.collect()) == sorted(tuple(r) for r in df1.collect()) == expected_counts(rows)


def test_unfinished_reports_are_not_read(spark, workdir):
    rows = make_reviews()
    run(spark, workdir, rows, 1, start_running_popularity)
    # Made-up leftovers of a run that stopped while it wrote the next report.
    broken = f"{workdir}/result/batch={99:020d}/stopped"
    movies_df(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert sorted(tuple(r) for r in current_report(spark, f"{workdir}/result").collect()) == expected_counts(rows)
    assert current_report(spark, f"{workdir}/nothing") is None


def test_restart_after_a_crash_between_publishing_and_the_checkpoint(spark, workdir, monkeypatch):
    rows = make_reviews()
    attach = running_reports.attach_titles

    class Crashing:
        """A report that is written, after which the stream stops."""

        def __init__(self, df):
            self.df, self.write = df, self

        def select(self, *columns):
            return Crashing(self.df.select(*columns))

        def mode(self, mode):
            return self

        def parquet(self, path):
            self.df.write.parquet(path)
            raise RuntimeError("crash made for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(running_reports, "attach_titles", lambda *args, **options: Crashing(attach(*args, **options)))
        run(spark, workdir, rows, 1, start_running_popularity)
    start = lambda checkpoint: start_running_popularity(
        review_stream(spark, f"{workdir}/landing"), movies_df(spark), f"{workdir}/result", f"{workdir}/{checkpoint}"
    )
    start("checkpoint").awaitTermination()
    found = current_report(spark, f"{workdir}/result").collect()
    assert sorted(tuple(r) for r in found) == expected_counts(rows)
    with pytest.raises(ValueError, match="another checkpoint"):
        start("new-checkpoint")
