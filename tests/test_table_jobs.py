"""Every table job against its SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cinetally.plans import table_jobs
from cinetally.plans.sql import result_sql, result_sql_names
from tests.helpers import assert_same_rows, duckdb_rows

# Jobs whose result leaves the order or the choice among equals open are compared as bags.
JOBS = result_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_result_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    df = getattr(table_jobs, name)(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(folder, result_sql(name))
    assert_same_rows(actual, expected)


def test_every_statement_has_a_job():
    for name in JOBS:
        assert callable(getattr(table_jobs, name))
