"""Command line: ``python -m cinetally <command> ...`` (or through ``spark-submit``).

Commands:

* ``popularity IN OUT``          popularity report from ``IN/movies`` and ``IN/reviews``
* ``top-rated IN OUT``           top-rated report from the same layout
  (``--count-above N`` and ``--average-above X`` change the thresholds)
* ``resume-popularity S1 S2``    finish a popularity run from its stage-one folder
* ``resume-top-rated S1 S2``     finish a top-rated run from its stage-one folder
* ``ingest-catalog SRC DST``     catalog text to a Parquet table
* ``ingest-reviews SRC DST``     review text to a Parquet table
* ``validate-catalog SRC DST``   write the catalog lines an ingest would reject (``file<TAB>line``)
* ``validate-reviews SRC DST``   the same for review lines

The session takes its master and settings from ``spark-submit`` or the
environment; nothing here fixes the cluster size.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from cinetally.plans.ingest import ingest_catalog, ingest_reviews
from cinetally.plans.validation import invalid_catalog_text, invalid_review_text, write_rejected_lines
from cinetally.plans.text_jobs import (
    resume_popularity_sort,
    resume_top_rated_sort,
    run_popularity_job,
    run_top_rated_job,
)

COMMANDS = {
    "popularity": run_popularity_job,
    "top-rated": run_top_rated_job,
    "resume-popularity": resume_popularity_sort,
    "resume-top-rated": resume_top_rated_sort,
    "ingest-catalog": ingest_catalog,
    "ingest-reviews": ingest_reviews,
    "validate-catalog": lambda spark, source, target: write_rejected_lines(invalid_catalog_text(spark, source), target),
    "validate-reviews": lambda spark, source, target: write_rejected_lines(invalid_review_text(spark, source), target),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinetally", description="Movie popularity and rating reports on Spark.")
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("source", help="input base folder, stage-one folder or text source")
    parser.add_argument("target", help="output folder (must not exist)")
    parser.add_argument("--count-above", type=int, default=None, help="top-rated: reviews needed, strictly more")
    parser.add_argument("--average-above", type=float, default=None, help="top-rated: average needed, strictly more")
    args = parser.parse_args(argv)
    thresholds = {}
    if args.count_above is not None:
        thresholds["count_above"] = args.count_above
    if args.average_above is not None:
        thresholds["average_above"] = args.average_above
    if thresholds and args.command != "top-rated":
        parser.error("--count-above and --average-above apply to top-rated only")

    spark = (
        SparkSession.builder.appName(f"cinetally {args.command}")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    started = time.perf_counter()
    try:
        result = COMMANDS[args.command](spark, args.source, args.target, **thresholds)
        if args.command.startswith("ingest"):
            result.count()
        if args.command.startswith("validate"):
            print(f"{result} rejected lines written to {args.target}", file=sys.stderr)
    finally:
        print(f"{args.command} finished in {time.perf_counter() - started:.1f}s", file=sys.stderr)
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
