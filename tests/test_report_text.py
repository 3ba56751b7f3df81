"""Report text files: exact line format, round trips and refusals."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cinetally.sources.report_text import (
    read_popularity_text,
    read_top_rated_text,
    write_popularity_text,
    write_top_rated_text,
)
from cinetally.functions import format_average

ERRORS = (Py4JJavaError, PySparkException)


def lines_of(path):
    names = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
    return [line for n in names for line in open(os.path.join(path, n), encoding="utf-8").read().splitlines()]


def test_popularity_lines_round_trip(spark, workdir):
    rows = [(3, ""), (5, '  Spaced "Quote" (1999) '), (7, "Tab\tInside"), (9, "語 (2001)")]
    df = spark.createDataFrame(rows, "review_count bigint, title string").orderBy("review_count")
    write_popularity_text(df, f"{workdir}/p")
    assert lines_of(f"{workdir}/p") == ["3\t", '5\t  Spaced "Quote" (1999) ', "7\tTab\tInside", "9\t語 (2001)"]
    back = read_popularity_text(spark, f"{workdir}/p").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_top_rated_lines_round_trip(spark, workdir):
    rows = [("", 4.1, 20), ("Repeating (2000)", 13 / 3, 12), ("Comma, The (2001)", 4.5, 11)]
    df = spark.createDataFrame(rows, "title string, avg_rating double, review_count bigint").orderBy("avg_rating")
    write_top_rated_text(df, f"{workdir}/t", single_file=True)
    assert lines_of(f"{workdir}/t") == [
        "\t4.1000000000000000\t20",
        "Repeating (2000)\t4.3333333333333330\t12",
        "Comma, The (2001)\t4.5000000000000000\t11",
    ]
    back = read_top_rated_text(spark, f"{workdir}/t").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_existing_folder_is_never_overwritten(spark, workdir):
    df = spark.createDataFrame([(1, "A")], "review_count bigint, title string")
    os.makedirs(f"{workdir}/p")
    with pytest.raises(ERRORS):
        write_popularity_text(df, f"{workdir}/p")


def test_unwritable_titles_fail(spark, workdir):
    pop = spark.createDataFrame([(1, "Line\nBreak")], "review_count bigint, title string")
    with pytest.raises(ERRORS):
        write_popularity_text(pop, f"{workdir}/p")
    top = spark.createDataFrame([("Tab\tTitle", 4.5, 11)], "title string, avg_rating double, review_count bigint")
    with pytest.raises(ERRORS):
        write_top_rated_text(top, f"{workdir}/t")


def test_malformed_saved_lines_fail(spark, workdir):
    os.makedirs(f"{workdir}/bad")
    with open(f"{workdir}/bad/part-0", "w") as f:
        f.write("12 no tab here\n")
    for read in (read_popularity_text, read_top_rated_text):
        with pytest.raises(ERRORS):
            read(spark, f"{workdir}/bad").collect()
        with pytest.raises(ERRORS):
            read(spark, f"{workdir}/bad").count()


def test_format_average(spark):
    values = [4.1, 13 / 3, 4.0, 5.0, 0.1 + 0.2, 1e-20, 123456789.123456789]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.s for r in df.select(format_average("a").alias("s")).collect()]
    assert got == [
        "4.1000000000000000",
        "4.3333333333333330",
        "4.0000000000000000",
        "5.0000000000000000",
        "0.3000000000000000",
        "0.0000000000000000",
        "123456789.1234567900000000",
    ]


def test_part_files_in_name_order_are_globally_sorted(spark, workdir):
    from cinetally.plans.reports import popularity

    # Made-up catalog and log: 3,000 movies with 1 to 60 reviews each, many equal counts.
    movies = spark.createDataFrame([(i, f"Movie {i % 700}") for i in range(3000)], "movie_id bigint, title string")
    reviews = spark.range(0, 3000 * 30).selectExpr("id % 3000 AS movie_id", "cast((id % 7) / 2 + 1 AS double) AS rating")
    reviews = reviews.where("movie_id % 60 >= (movie_id * 7) % 60 / 2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_popularity_text(popularity(movies, reviews), f"{workdir}/p")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [n for n in os.listdir(f"{workdir}/p") if n.startswith("part-")]
    assert len(parts) > 1
    lines = lines_of(f"{workdir}/p")
    counts = [int(line.split("\t", 1)[0]) for line in lines]
    assert counts == sorted(counts)
    assert len(lines) == reviews.select("movie_id").distinct().count()
