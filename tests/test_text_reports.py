"""The two-stage text reports on a small hand-built dataset, byte for byte.

The movie titles and ratings below are made up for the test. The dataset has
no sort ties and no unknown ids, so the expected report files are fully
determined, including their order.
"""

from __future__ import annotations

import os

import pytest

from cinetally.plans.text_jobs import resume_popularity_sort, run_popularity_job, run_top_rated_job

CATALOG = """movieId,title,genres
1,Quiet Harbor (1995),Drama
2,"Long Road, The (1999)",Drama|War
3,Exactly Ten (2001),Comedy
4,Exactly Four (2002),Comedy
5,Never Seen (2003),Horror
6,Twin (2004),Drama
7,Twin (2004),Drama
8,Round Tenth (2005),Drama
"""

# movie id -> ratings; movie 5 has none.
RATINGS = {
    1: [4.5] * 11,
    2: [4.0] * 8 + [5.0] * 4,
    3: [5.0] * 10,
    4: [4.0] * 13,
    6: [3.0],
    7: [2.0] * 2,
    8: [4.0] * 16 + [4.5] * 4,
}

EXPECTED_POPULARITY = """1\tTwin (2004)
2\tTwin (2004)
10\tExactly Ten (2001)
11\tQuiet Harbor (1995)
12\tLong Road, The (1999)
13\tExactly Four (2002)
20\tRound Tenth (2005)
"""

EXPECTED_TOP_RATED = """Round Tenth (2005)\t4.1000000000000000\t20
Long Road, The (1999)\t4.3333333333333330\t12
Quiet Harbor (1995)\t4.5000000000000000\t11
"""

REVIEW_HEADER = "userId,movieId,rating,timestamp\n"


def review_lines(ratings: dict[int, list[float]]) -> list[str]:
    lines = []
    user = 1
    for movie, values in ratings.items():
        for value in values:
            lines.append(f"{user},{movie},{value},0\n")
            user += 1
    return lines


def write_dataset(base: str, catalog: str = CATALOG, reviews: list[str] | None = None) -> None:
    """Catalog in one file, reviews spread over two files that each start with a header."""
    reviews = review_lines(RATINGS) if reviews is None else reviews
    os.makedirs(f"{base}/movies")
    os.makedirs(f"{base}/reviews")
    with open(f"{base}/movies/movies.csv", "w", encoding="utf-8") as f:
        f.write(catalog)
    half = len(reviews) // 2
    for i, chunk in enumerate([reviews[:half], reviews[half:]]):
        with open(f"{base}/reviews/part-{i}.csv", "w", encoding="utf-8") as f:
            f.write(REVIEW_HEADER + "".join(chunk))


def read_folder(path: str) -> str:
    """Part files concatenated in name order, as a reader of the report would see them."""
    names = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
    out = []
    for name in names:
        with open(os.path.join(path, name), encoding="utf-8") as f:
            out.append(f.read())
    return "".join(out)


def test_popularity_golden(spark, workdir):
    write_dataset(f"{workdir}/in")
    rows = run_popularity_job(spark, f"{workdir}/in", f"{workdir}/out")
    assert read_folder(f"{workdir}/out/stage2") == EXPECTED_POPULARITY
    assert [tuple(r) for r in rows.collect()] == [
        (int(a), b) for a, b in (line.split("\t") for line in EXPECTED_POPULARITY.splitlines())
    ]
    # Stage one holds the same lines, in any order.
    assert sorted(read_folder(f"{workdir}/out/stage1").splitlines()) == sorted(EXPECTED_POPULARITY.splitlines())


def test_top_rated_golden(spark, workdir):
    write_dataset(f"{workdir}/in")
    rows = run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/out")
    assert read_folder(f"{workdir}/out/stage2") == EXPECTED_TOP_RATED
    assert [r.title for r in rows.collect()] == ["Round Tenth (2005)", "Long Road, The (1999)", "Quiet Harbor (1995)"]


def test_existing_output_path_fails(spark, workdir):
    write_dataset(f"{workdir}/in")
    os.makedirs(f"{workdir}/out")
    with pytest.raises(FileExistsError):
        run_popularity_job(spark, f"{workdir}/in", f"{workdir}/out")
    with pytest.raises(FileExistsError):
        run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/out")


def test_resume_reads_stage_one_only(spark, workdir):
    write_dataset(f"{workdir}/in")
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/out")
    before = read_folder(f"{workdir}/out/stage1")
    resume_popularity_sort(spark, f"{workdir}/out/stage1", f"{workdir}/again")
    assert read_folder(f"{workdir}/again") == EXPECTED_POPULARITY
    assert read_folder(f"{workdir}/out/stage1") == before
    with pytest.raises(FileExistsError):
        resume_popularity_sort(spark, f"{workdir}/out/stage1", f"{workdir}/again")


def test_unknown_id_gets_empty_title(spark, workdir):
    reviews = review_lines({**RATINGS, 99: [5.0] * 14})
    write_dataset(f"{workdir}/in", reviews=reviews)
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/t")
    assert "14\t\n" in read_folder(f"{workdir}/p/stage2")
    assert read_folder(f"{workdir}/t/stage2").endswith("\t5.0000000000000000\t14\n")


def test_ties_break_on_title(spark, workdir):
    reviews = review_lines({**RATINGS, 5: [4.5] * 11})
    write_dataset(f"{workdir}/in", reviews=reviews)
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/t")
    pop = read_folder(f"{workdir}/p/stage2").splitlines()
    top = read_folder(f"{workdir}/t/stage2").splitlines()
    assert pop.index("11\tNever Seen (2003)") + 1 == pop.index("11\tQuiet Harbor (1995)")
    assert top[-2:] == ["Never Seen (2003)\t4.5000000000000000\t11", "Quiet Harbor (1995)\t4.5000000000000000\t11"]


def test_repeated_catalog_id_counts_once(spark, workdir):
    write_dataset(f"{workdir}/in", catalog=CATALOG + "1,Zed (1995),Drama\n")
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    lines = read_folder(f"{workdir}/p/stage2").splitlines()
    assert "11\tZed (1995)" in lines
    assert not any("Quiet Harbor" in line for line in lines)
    assert len(lines) == 7


def test_nan_rating_counts_but_fails_the_average(spark, workdir):
    reviews = review_lines(RATINGS) + ["500,1,NaN,0\n"]
    write_dataset(f"{workdir}/in", reviews=reviews)
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/t")
    assert "12\tQuiet Harbor (1995)" in read_folder(f"{workdir}/p/stage2").splitlines()
    assert "Quiet Harbor" not in read_folder(f"{workdir}/t/stage2")


def test_header_only_reviews_give_empty_reports(spark, workdir):
    write_dataset(f"{workdir}/in", reviews=[])
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/t")
    assert read_folder(f"{workdir}/p/stage2") == ""
    assert read_folder(f"{workdir}/t/stage2") == ""


def test_hidden_files_and_crlf_change_nothing(spark, workdir):
    write_dataset(f"{workdir}/in")
    for name in ("_SUCCESS", ".hidden"):
        with open(f"{workdir}/in/reviews/{name}", "w") as f:
            f.write("junk,not,a,review\n")
    with open(f"{workdir}/in/movies/movies.csv", "w", newline="") as f:
        f.write(CATALOG.replace("\n", "\r\n"))
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    assert read_folder(f"{workdir}/p/stage2") == EXPECTED_POPULARITY


def test_file_without_header_loses_its_first_line(spark, workdir):
    reviews = review_lines(RATINGS)
    write_dataset(f"{workdir}/in", reviews=reviews)
    second = f"{workdir}/in/reviews/part-1.csv"
    with open(second, encoding="utf-8") as f:
        body = f.read()
    with open(second, "w", encoding="utf-8") as f:
        f.write(body[len(REVIEW_HEADER):])
    run_popularity_job(spark, f"{workdir}/in", f"{workdir}/p")
    lines = read_folder(f"{workdir}/p/stage2").splitlines()
    assert sum(int(line.split("\t", 1)[0]) for line in lines) == len(reviews) - 1


def test_bad_catalog_line_fails_even_without_reviews(spark, workdir):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    write_dataset(f"{workdir}/in", catalog=CATALOG + "x,Bad Id,Drama\n", reviews=[])
    for job, out in ((run_popularity_job, "p"), (run_top_rated_job, "t")):
        with pytest.raises((Py4JJavaError, PySparkException)):
            job(spark, f"{workdir}/in", f"{workdir}/{out}")


def test_top_rated_thresholds_are_parameters(spark, workdir):
    write_dataset(f"{workdir}/in")
    rows = run_top_rated_job(spark, f"{workdir}/in", f"{workdir}/t", count_above=9, average_above=4.4)
    assert [r.title for r in rows.collect()] == ["Quiet Harbor (1995)", "Exactly Ten (2001)"]
