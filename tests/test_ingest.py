"""Ingest jobs and the command line on small made-up text files."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cinetally.plans.ingest import ingest_catalog, ingest_reviews, text_dataset_rows
from tests.test_text_reports import EXPECTED_POPULARITY, read_folder, write_dataset


def test_ingest_catalog_writes_a_typed_table(spark, workdir):
    write_dataset(f"{workdir}/in", catalog="movieId,title,genres\n1,A (1),X\n1,A (1),X\n2,\"B, The (2)\",\n")
    table = ingest_catalog(spark, f"{workdir}/in/movies", f"{workdir}/catalog")
    assert sorted(tuple(r) for r in table.collect()) == [(1, "A (1)"), (1, "A (1)"), (2, "B")]
    assert dict(table.dtypes) == {"movie_id": "int", "title": "string"}
    with pytest.raises(FileExistsError):
        ingest_catalog(spark, f"{workdir}/in/movies", f"{workdir}/catalog")


def test_failed_ingest_leaves_no_table(spark, workdir):
    write_dataset(f"{workdir}/in", reviews=["1,5,4.0,0\n", "1,5,oops,0\n"])
    with pytest.raises((Py4JJavaError, PySparkException)):
        ingest_reviews(spark, f"{workdir}/in/reviews", f"{workdir}/reviews")
    assert not os.path.exists(f"{workdir}/reviews/_SUCCESS")
    ids = ingest_reviews(spark, f"{workdir}/in/reviews", f"{workdir}/ids", with_rating=False)
    assert sorted(r.movie_id for r in ids.collect()) == [5, 5]


def test_text_dataset_rows(spark, workdir):
    write_dataset(f"{workdir}/in")
    rows = text_dataset_rows(spark, f"{workdir}/in").collect()
    assert sum(r.table == "movies" for r in rows) == 8
    assert sum(r.table == "reviews" for r in rows) == 69
    assert all((r.title is None) == (r.table == "reviews") for r in rows)


def test_command_line_popularity(workdir):
    write_dataset(f"{workdir}/in")
    repo = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(repo), os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run(
        [sys.executable, "-m", "cinetally", "popularity", f"{workdir}/in", f"{workdir}/out"],
        cwd=workdir, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert read_folder(f"{workdir}/out/stage2") == EXPECTED_POPULARITY


def test_validate_text_files(spark, workdir):
    from cinetally.plans.validation import invalid_catalog_text, invalid_review_text, write_rejected_lines

    # Made-up files with one bad line each beyond their headers.
    write_dataset(f"{workdir}/in", catalog="movieId,title,genres\n1,A (1),X\nbad,B,Y\n", reviews=["1,5,4.0,0\n", "1,5,oops,0\n"])
    bad_catalog = invalid_catalog_text(spark, f"{workdir}/in/movies").collect()
    assert [r.line for r in bad_catalog] == ["bad,B,Y"]
    assert bad_catalog[0].file.endswith("movies/movies.csv")
    assert [r.line for r in invalid_review_text(spark, f"{workdir}/in/reviews").collect()] == ["1,5,oops,0"]
    assert write_rejected_lines(invalid_catalog_text(spark, f"{workdir}/in/movies"), f"{workdir}/bad") == 1
    with pytest.raises(FileExistsError):
        write_rejected_lines(invalid_catalog_text(spark, f"{workdir}/in/movies"), f"{workdir}/bad")
