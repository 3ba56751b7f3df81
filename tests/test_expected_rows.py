"""Reports from saved totals, rebuilt titles and sort orders against rows written by hand."""

from __future__ import annotations

import math

import pytest

from cinetally.functions import rebuild_title, split_fields
from cinetally.operators import average_rating, merge_totals
from cinetally.plans import reports, table_jobs

NAN = float("nan")


@pytest.fixture(scope="module")
def totals(spark):
    # Movie 1 passes both thresholds, 2 has exactly 10 reviews, 3 averages exactly 4.0, 4 holds a NaN, 9 has no title.
    rows = [(1, 27.0, 6), (1, 27.0, 6), (2, 50.0, 10), (3, 4.0, 1), (3, 44.0, 11), (4, NAN, 1), (4, 60.0, 12), (9, 55.0, 12)]
    return spark.createDataFrame(rows, "movie_id bigint, rating_sum double, review_count bigint")


@pytest.fixture(scope="module")
def movies(spark):
    rows = [(1, "One"), (1, "One"), (2, "Two"), (3, "Three"), (4, None), (5, "Not reviewed")]
    return spark.createDataFrame(rows, "movie_id bigint, title string")


def test_average_from_totals(totals):
    found = {r.movie_id: (r.avg_rating, r.review_count) for r in average_rating(merge_totals(totals)).collect()}
    assert math.isnan(found.pop(4)[0])
    assert found == {1: (4.5, 12), 2: (5.0, 10), 3: (4.0, 12), 9: (55 / 12, 12)}


def test_popularity_from_totals(movies, totals):
    found = [tuple(r) for r in reports.popularity_from_totals(movies, totals).collect()]
    assert found == [(10, "Two"), (12, ""), (12, "One"), (12, "Three"), (13, "")]


def test_top_rated_from_totals(movies, totals):
    found = [tuple(r) for r in reports.top_rated_from_totals(movies, totals).collect()]
    assert found == [("One", 4.5, 12), ("", 55 / 12, 12)]


@pytest.mark.parametrize(
    "line,title",
    [
        ("7,Plain (1999),Drama", "Plain (1999)"),
        ('7,"Cut, The (2006)",Drama|War', '"Cut, The (2006)"'),
        ("7,Cut, The (2006),", "Cut"),  # the empty last field is gone, so the year's part counts as genres
        ("7,Only a title", "Only a title"),
        ("7,,Drama", ""),
        ("7", None),
        ("7,,", None),
        (",,", None),
    ],
)
def test_rebuilt_title(spark, line, title):
    lines = spark.createDataFrame([(line,)], "line string")
    assert lines.select(rebuild_title(split_fields("line"))).first()[0] == title


@pytest.mark.parametrize(
    "job,column",
    [
        ("sort_by_count", "review_count"),
        ("sort_by_average", "avg_rating"),
        ("popularity_from_tables", "review_count"),
        ("popularity_from_totals", "review_count"),
        ("top_rated_from_tables", "avg_rating"),
        ("top_rated_from_totals", "avg_rating"),
    ],
)
def test_rows_come_in_order(spark, data_root, job, column):
    values = [r[column] for r in getattr(table_jobs, job)(spark, f"{data_root}/odd").collect()]
    nan_last = [math.inf if math.isnan(v) else v for v in values]
    assert values and nan_last == sorted(nan_last)
    if job == "sort_by_average":
        assert math.isnan(values[-1])
