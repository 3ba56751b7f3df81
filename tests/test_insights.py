"""Further review-log views against brute force on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from cinetally.plans import insights, table_jobs
from cinetally.plans.insights import late_review_share, latest_rating_average, review_count_histogram
from cinetally.sources.lines import scan_lines
from cinetally.sources.reviews import parse_review_lines

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)
SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_latest_rating_wins(spark):
    rows = [
        (1, 10, 2.0, at(0), at(0)),
        (1, 10, 4.0, at(5), at(5)),      # re-rated later: this one counts
        (1, 10, 4.0, at(5), at(5)),      # exact repeat
        (2, 10, 1.0, None, at(9)),       # no rated_at: loaded_at stands in
        (2, 10, 3.0, at(8), at(8)),
        (3, 10, 5.0, at(1), at(2)),
        (3, 10, 0.5, at(1), at(3)),      # same rated_at, loaded later: wins
        (4, 11, 2.5, at(1), at(1)),
        (4, 11, 3.5, at(1), at(1)),      # full tie: the higher rating wins
    ]
    df = latest_rating_average(spark.createDataFrame(rows, SCHEMA))
    got = {r.movie_id: (r.avg_latest_rating, r.rater_count) for r in df.collect()}
    assert got == {10: ((4.0 + 1.0 + 0.5) / 3, 3), 11: (3.5, 1)}


def test_histogram_bands(spark):
    counts = {1: 1, 2: 2, 3: 3, 4: 4, 5: 7, 6: 8, 7: 1024, 8: 1023}
    rows = [(0, m, 3.0, T0, T0) for m, n in counts.items() for _ in range(n)]
    df = review_count_histogram(spark.createDataFrame(rows, SCHEMA))
    got = sorted(tuple(r) for r in df.collect())
    expected: dict[int, list[int]] = {}
    for n in counts.values():
        low = 1 << (n.bit_length() - 1)
        expected.setdefault(low, []).append(n)
    assert got == sorted((low, 2 * low - 1, len(v), sum(v)) for low, v in expected.items())


def test_late_share(spark):
    rows = [
        (1, 1, 3.0, at(0), at(1)),
        (1, 1, 3.0, at(-30), at(2)),       # a day and more late
        (1, 1, 3.0, at(-24), at(0)),       # exactly one day: not late
        (1, 1, 3.0, None, at(3)),          # unknown rating time: not late
        (1, 1, 3.0, at(20), at(30)),       # next load day
    ]
    df = late_review_share(spark.createDataFrame(rows, SCHEMA))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(dt.date(2021, 3, 1), 4, 1, 0.25), (dt.date(2021, 3, 2), 1, 0, 0.0)]


def test_release_year_summary(spark):
    from cinetally.plans.insights import release_year_summary

    # Made-up titles: trailing spaces, no year, a year mid-title, a repeated id.
    movies = spark.createDataFrame(
        [(1, "Alpha (1999)"), (2, "Beta (1999)  "), (3, "Gamma"), (4, "Delta (2001) Redux"), (5, "Eps (2005)"), (5, "Eps (2005)")],
        "movie_id bigint, title string",
    )
    ratings = {1: [5.0] * 11, 2: [2.0] * 3, 3: [4.5] * 12, 4: [3.0], 5: [4.0] * 20, 9: [1.0] * 2}
    rows = [(0, m, r, T0, T0) for m, values in ratings.items() for r in values]
    df = release_year_summary(movies, spark.createDataFrame(rows, SCHEMA).select("movie_id", "rating"))
    got = {r.release_year: (r.movies, r.reviews, r.avg_rating, r.top_rated_movies) for r in df.collect()}
    assert got == {
        1999: (2, 14, (55.0 + 6.0) / 14, 1),
        None: (3, 15, (54.0 + 3.0 + 2.0) / 15, 1),
        2005: (1, 20, 4.0, 0),
    }


def test_genre_summary(spark):
    from cinetally.plans.insights import genre_summary

    # Made-up catalog: shared genres, a NULL genres field, an empty one, a repeated id.
    movies = spark.createDataFrame(
        [(1, "Drama|War"), (2, "Drama"), (3, None), (4, ""), (5, "(unknown)"), (5, "(unknown)")],
        "movie_id bigint, genres string",
    )
    ratings = {1: [5.0] * 11, 2: [2.0] * 3, 3: [4.5] * 12, 4: [3.0], 5: [4.0] * 2, 9: [1.0] * 2}
    rows = [(m, r) for m, values in ratings.items() for r in values]
    df = genre_summary(movies, spark.createDataFrame(rows, "movie_id bigint, rating double"))
    got = {r.genre: (r.movies, r.reviews, r.avg_rating, r.top_rated_movies) for r in df.collect()}
    assert got == {
        "Drama": (2, 14, 61.0 / 14, 1),
        "War": (1, 11, 5.0, 1),
        None: (2, 14, 56.0 / 14, 1),
        "": (1, 1, 3.0, 0),
        "(unknown)": (1, 2, 4.0, 0),
    }


def test_monthly_chart_by_hand(spark):
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    loads = [(1, "2020-01-31T23:59:59")] * 2 + [(2, "2020-01-01T00:00:00"), (3, "2020-01-05T00:00:00")]
    loads += [(2, "2020-02-01T00:00:00")] * 2 + [(1, "2020-02-02T00:00:00"), (1, "2020-04-01T00:00:00")]
    reviews = spark.createDataFrame([(m, at(t)) for m, t in loads], "movie_id bigint, loaded_at timestamp")
    movies = spark.createDataFrame([(1, "One"), (1, "One")], "movie_id bigint, title string")
    found = sorted(tuple(r) for r in insights.monthly_chart(reviews, movies, top=2).collect())
    day = lambda month: dt.date(2020, month, 1)
    assert found == [
        (day(1), 1, 1, "One", 2, None), (day(1), 2, 2, "", 1, None),
        (day(2), 1, 2, "", 2, 2), (day(2), 2, 1, "One", 1, 1), (day(4), 1, 1, "One", 1, None),
    ]


@pytest.mark.parametrize("job", ["write_popularity_text", "write_top_rated_text"])
def test_written_lines_come_back_in_report_order(spark, data_root, job):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several part files
    try:
        lines = [r.line.split("\t") for r in getattr(table_jobs, job)(spark, f"{data_root}/sf0.01").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keys = [int(x[0]) if "popularity" in job else float(x[1]) for x in lines]
    assert keys == sorted(keys) and len(keys) > 20


def test_bad_review_line_fails_whatever_is_used(spark):
    lines = spark.createDataFrame([("1,2,4.0,0",), ("1,x,4.0,0",)], "line string")
    for use in (lambda df: df.count(), lambda df: df.select("line").collect()):
        with pytest.raises(Exception, match="malformed review line"):
            use(parse_review_lines(lines, keep=("line",)))


def test_files_named_like_hidden_partitions_are_skipped(spark, workdir):
    for name in ("a.csv", "_x=1.csv", ".b.csv"):
        with open(f"{workdir}/{name}", "w") as out:
            out.write(f"header\n{name}\n")
    assert [r.line for r in scan_lines(spark, workdir).collect()] == ["a.csv"]
