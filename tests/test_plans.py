"""Plan shape of the reports: native operators only, aggregation below the join."""

from __future__ import annotations

from cinetally.plans import table_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_table_reports_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ["popularity_from_tables", "top_rated_from_tables", "top_rated_from_totals"]:
        df = getattr(table_jobs, name)(spark, folder)
        text = plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text, (name, forbidden)


def test_aggregate_runs_below_the_join(spark, data_root):
    df = table_jobs.top_rated_from_tables(spark, f"{data_root}/sf0.001")
    text = optimized_text(df)
    join_at = text.index("Join LeftOuter")
    # The review aggregate is part of the join's input, i.e. below it in the tree.
    assert "Aggregate [movie_id" in text[join_at:]


def test_scan_reads_only_needed_columns(spark, data_root):
    df = table_jobs.popularity_from_tables(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<movie_id:bigint>" in text
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in text


def test_reviews_are_combined_before_the_shuffle(spark, data_root):
    # A movie holding a large share of the log must reach the shuffle as one
    # partial row per task, so every aggregate over reviews is split in two.
    folder = f"{data_root}/sf0.001"
    for name in ["count_reviews", "rating_totals", "popularity_from_tables", "top_rated_from_tables", "genre_summary"]:
        text = plan_text(getattr(table_jobs, name)(spark, folder))
        partial = [line for line in text.splitlines() if "partial_count(1)" in line]
        assert partial and all("HashAggregate" in line for line in partial), name
