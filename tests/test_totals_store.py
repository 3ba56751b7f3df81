"""The incremental totals store: upserts, reruns and failed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import cinetally.plans.totals_store as store_module
from cinetally.plans.totals_store import TotalsStore


def partials(spark):
    rows = [(1, 9.0, 2), (1, 9.0, 2), (2, 3.0, 1), (3, 12.5, 3)]
    return spark.createDataFrame(rows, "movie_id bigint, rating_sum double, review_count bigint")


def batch(spark):
    rows = [(1, 4.0), (2, 2.5), (2, 2.5), (7, 5.0), (7, float("nan"))]
    return spark.createDataFrame(rows, "movie_id bigint, rating double")


def as_dict(df):
    return {r.movie_id: (r.rating_sum, r.review_count) for r in df.collect()}


def test_upsert_updates_known_and_adds_new(spark, workdir):
    store = TotalsStore(spark, f"{workdir}/store")
    assert as_dict(store.create(partials(spark))) == {1: (18.0, 4), 2: (3.0, 1), 3: (12.5, 3)}
    after = as_dict(store.apply_batch("b1", batch(spark)))
    assert after[1] == (22.0, 5)
    assert after[2] == (8.0, 3)
    assert after[3] == (12.5, 3)
    assert after[7][1] == 2 and after[7][0] != after[7][0]


def test_rerun_adds_nothing(spark, workdir):
    store = TotalsStore(spark, f"{workdir}/store")
    store.create(partials(spark))
    once = as_dict(store.apply_batch("b1", batch(spark)))
    twice = as_dict(store.apply_batch("b1", batch(spark)))
    assert str(once) == str(twice)


def test_failed_run_leaves_totals_unchanged(spark, workdir):
    store = TotalsStore(spark, f"{workdir}/store")
    before = as_dict(store.create(partials(spark)))
    broken = batch(spark).withColumn("rating", F.when(F.col("movie_id") == 7, F.raise_error(F.lit("made for the test"))).otherwise(F.col("rating")))
    with pytest.raises(Exception, match="made for the test"):
        store.apply_batch("b1", broken)
    # Made-up leftovers of a run that stopped before it had written everything.
    partials(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/store/batch=b1/stopped")
    assert as_dict(store.totals()) == before
    # The batch was not recorded, so applying it now counts it exactly once.
    after = as_dict(store.apply_batch("b1", batch(spark)))
    assert after[1] == (22.0, 5)


def test_create_twice_fails(spark, workdir):
    store = TotalsStore(spark, f"{workdir}/store")
    store.create(partials(spark))
    with pytest.raises(FileExistsError):
        store.create(partials(spark))


@pytest.mark.parametrize("other,expected", [("b 2/{x}", (26.0, 6)), ("b1", (22.0, 5))])
def test_batches_applied_at_the_same_moment_count_once_each(spark, workdir, monkeypatch, other, expected):
    store = TotalsStore(spark, f"{workdir}/store")
    store.create(partials(spark))
    finished = store_module.finished_outputs

    def overtaken(session, folder):
        found = finished(session, folder)
        monkeypatch.setattr(store_module, "finished_outputs", finished)
        store.apply_batch(other, batch(spark))  # starts and ends after the first has looked whether it is new
        return found

    monkeypatch.setattr(store_module, "finished_outputs", overtaken)
    assert as_dict(store.apply_batch("b1", batch(spark)))[1] == expected
    assert as_dict(store.apply_batch(other, batch(spark)))[1] == expected
