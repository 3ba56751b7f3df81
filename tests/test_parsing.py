"""Line parsing: field splitting, titles, ids and ratings, header skipping.

The lines below are made up for the test, including the malformed ones.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cinetally.functions import split_fields
from cinetally.sources.catalog import parse_catalog_lines
from cinetally.sources.lines import scan_lines
from cinetally.sources.reviews import parse_review_lines

CATALOG_CASES = [
    ("1,Plain (1995),Drama", "Plain (1995)"),
    ('2,"Harbor, The (1999)",Drama', "Harbor, The (1999)"),
    ('3,"A, B, and C (2001)",Comedy', "A, B, and C (2001)"),
    ('4,"Say ""Hi"" (2003)",Comedy', 'Say ""Hi"" (2003)'),
    ("5,Bare, Comma (2004),Drama", "Bare, Comma (2004)"),
    ("6,No Genre (2005),", "No Genre (2005)"),
    ('7,"Cut, The (2006)",', "Cut"),
    ("8,Two Fields", "Two Fields"),
    ('9,Multi (2007),"Drama,War"', 'Multi (2007),"Drama'),
    ("10,,Drama", ""),
    ('11,Single 12",Music', "Single 12"),
    ("12,Été (2008),Drama", "Été (2008)"),
    ("+013,Signed And Padded (2009),Drama", "Signed And Padded (2009)"),
    ('14,"""Quoted"" Start (2010)",Drama', '""Quoted"" Start (2010)'),
    ('15, "Space First (2011)",Drama', ' "Space First (2011)'),
]

BAD_CATALOG_LINES = ["13,,", "x,Bad Id,Drama", "", ",,,", "2147483648,Too Big,Drama", " 1,Space,Drama", "١,Arabic Digit,Drama"]

# line -> (movie id or None when the id read fails, rating or "error")
REVIEW_CASES = [
    ("1,7,4.5,0", 7, 4.5),
    ("anyone,+007,9.5", 7, 9.5),
    ("1,7,4.5,0,extra", 7, 4.5),
    ("1,7", 7, "error"),
    ("1,7,oops,0", 7, "error"),
    ("1,7,,0", 7, "error"),
    ("1,7, 4.5,0", 7, 4.5),
    ("1,7,4.,0", 7, 4.0),
    ("1,7,.5e1,0", 7, 5.0),
    ("1,7,-Infinity,0", 7, float("-inf")),
    ("1,7,4.5d,0", 7, "error"),
    ("1,7,0x1p2,0", 7, "error"),
    ("1,-2147483648,1,0", -2147483648, 1.0),
    ("1,,4.5,0", None, "error"),
    ("1,7.0,4.5,0", None, "error"),
    ("1,2147483648,4.5,0", None, "error"),
    ("1, 6,3.0,0", None, "error"),
    ("userId,movieId,rating,timestamp", None, "error"),
    ("", None, "error"),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def fails(df) -> bool:
    try:
        df.collect()
    except (Py4JJavaError, PySparkException):
        return True
    return False


def test_split_fields(spark):
    cases = {
        "a,b,c": ["a", "b", "c"],
        "a,,b": ["a", "", "b"],
        "a,b,,": ["a", "b"],
        ",,,": [],
        "": [""],
        ",a": ["", "a"],
        ' "q", x ': [' "q"', " x "],
        "a,b, ": ["a", "b", " "],
    }
    rows = lines_df(spark, list(cases)).select("line", split_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == cases


@pytest.mark.parametrize("line,title", CATALOG_CASES)
def test_catalog_title(spark, line, title):
    row = parse_catalog_lines(lines_df(spark, [line])).collect()[0]
    assert row.title == title
    assert row.movie_id == int(line.split(",")[0])


@pytest.mark.parametrize("line", BAD_CATALOG_LINES)
def test_bad_catalog_line_fails(spark, line):
    assert fails(parse_catalog_lines(lines_df(spark, ["1,Fine (1999),Drama", line])))


@pytest.mark.parametrize("line,movie_id,rating", REVIEW_CASES)
def test_review_fields(spark, line, movie_id, rating):
    ids = parse_review_lines(lines_df(spark, [line]), with_rating=False)
    both = parse_review_lines(lines_df(spark, [line]))
    if movie_id is None:
        assert fails(ids)
        assert fails(both)
        return
    assert ids.collect()[0].movie_id == movie_id
    if rating == "error":
        assert fails(both)
    else:
        assert both.collect()[0].rating == rating


def test_nan_rating_reads_as_nan(spark):
    row = parse_review_lines(lines_df(spark, ["1,7,NaN,0"])).collect()[0]
    assert row.rating != row.rating


def brute_force_lines(root: str) -> list[str]:
    """Every line but the first of each visible file, read with plain Python."""
    out = []
    for folder, dirs, files in os.walk(root):
        dirs[:] = [d for d in dirs if not d.startswith(("_", "."))]
        for name in files:
            if name.startswith(("_", ".")):
                continue
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                text = f.read()
            lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            out.extend(lines[1:])
    return out


def write_random_files(root: str, seed: int) -> None:
    rng = random.Random(seed)
    alphabet = ["a", "b", ",", " ", '"', "é", "語", "\t"]
    for i in range(12):
        folder = os.path.join(root, rng.choice(["movies", "reviews", "movies/sub"]))
        os.makedirs(folder, exist_ok=True)
        name = rng.choice(["part-{}.csv", "_skip-{}.csv", ".hide-{}.csv", "x{}"]).format(i)
        n_lines = rng.choice([0, 1, 2, 5, 40, 300])
        lines = []
        for _ in range(n_lines):
            kind = rng.random()
            if kind < 0.1:
                lines.append("")
            elif kind < 0.15:
                lines.append("   ")
            else:
                lines.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))))
        ending = rng.choice(["\n", "\r\n"])
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(ending.join(lines) + (ending if lines and rng.random() < 0.8 else ""))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scan_lines_drops_exactly_one_line_per_file(spark, workdir, seed):
    write_random_files(workdir, seed)
    expected = brute_force_lines(workdir)
    # Tiny splits: every file is cut into many splits and many files share a partition.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        actual = [r.line for r in scan_lines(spark, workdir).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(actual) == sorted(expected)


def test_cast_fields(spark):
    from cinetally.functions import cast_fields

    df = spark.createDataFrame([("+007", " 4.5", "x"), ("12", "NaN", "y")], "movie_id string, rating string, other string")
    rows = cast_fields(df, {"movie_id": "int", "rating": "double"}).collect()
    assert [(r.movie_id, r.other) for r in rows] == [(7, "x"), (12, "y")]
    assert rows[0].rating == 4.5 and rows[1].rating != rows[1].rating
    bad = spark.createDataFrame([("7.0", "4")], "movie_id string, rating string")
    assert fails(cast_fields(bad, {"movie_id": "int", "rating": "double"}))
    missing = spark.createDataFrame([("7", None)], "movie_id string, rating string")
    assert fails(cast_fields(missing, {"movie_id": "int", "rating": "double"}))


def test_scan_lines_reads_compressed_files(spark, workdir):
    import gzip

    os.makedirs(f"{workdir}/reviews")
    for i in range(3):
        body = "".join(f"{i},{n},4.0,0\n" for n in range(50))
        with gzip.open(f"{workdir}/reviews/part-{i}.csv.gz", "wt", encoding="utf-8") as f:
            f.write("userId,movieId,rating,timestamp\n" + body)
    lines = [r.line for r in scan_lines(spark, f"{workdir}/reviews").collect()]
    assert len(lines) == 150
    assert not any(line.startswith("userId") for line in lines)


def test_validators_list_exactly_the_lines_ingest_rejects(spark):
    from cinetally.plans.validation import invalid_catalog_lines, invalid_review_lines

    # Made-up files: line 0 is each file's header and is never judged.
    catalog = ["movieId,title,genres", "1,Fine (1999),Drama", "x,Bad,Drama", "2,,Drama", "3,,", "", "4,Two Fields"]
    reviews = ["header,is,not,judged", "1,7,4.5,0", "1,7", "1,7,oops", "1,+7,NaN", "1, 7,4.0", "1,7,4.0,0,extra", ""]
    cat_df = spark.createDataFrame([("m.csv", i, line) for i, line in enumerate(catalog)], "file string, line_no bigint, line string")
    rev_df = spark.createDataFrame([("r.csv", i, line) for i, line in enumerate(reviews)], "file string, line_no bigint, line string")
    bad_catalog = sorted(r.line_no for r in invalid_catalog_lines(cat_df).collect())
    bad_reviews = sorted(r.line_no for r in invalid_review_lines(rev_df).collect())
    assert bad_catalog == [2, 4, 5]
    assert bad_reviews == [2, 3, 5, 7]
    # Each rejected line fails ingestion on its own; each accepted one parses.
    for i, line in enumerate(catalog[1:], start=1):
        assert fails(parse_catalog_lines(lines_df(spark, [line]))) == (i in bad_catalog), line
    for i, line in enumerate(reviews[1:], start=1):
        assert fails(parse_review_lines(lines_df(spark, [line]))) == (i in bad_reviews), line
