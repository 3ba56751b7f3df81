"""Per-movie rating totals that batches of reviews are added to.

Every batch has its own folder of partial totals, written by plain Parquet
writes; the current totals are their sum::

    <store>/batch=<id>/<attempt>/     movie_id, rating_sum, review_count

An attempt counts once Spark has marked it as finished (``_SUCCESS``), so a run
that fails midway leaves the totals as they were. Of several finished attempts
at one batch only one counts, so applying a batch again adds nothing, whether
later or at the same moment, and different batches can be applied side by side.
To merge the folders of a long-lived store, create a new one from its totals.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import merge_totals, rating_totals
from cinetally.sources.files import finished_outputs, list_children

SAVED = "saved"
TOTALS_SCHEMA = "movie_id BIGINT, rating_sum DOUBLE, review_count BIGINT"


class TotalsStore:
    """Per-movie rating totals at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _add(self, folder: str, totals: DataFrame) -> DataFrame:
        if not finished_outputs(self.spark, f"{self.path}/{folder}"):
            totals.write.mode("errorifexists").parquet(f"{self.path}/{folder}/{uuid.uuid4().hex}")
        return self.totals()

    def totals(self) -> DataFrame:
        """The current totals: ``DataFrame[movie_id, rating_sum, review_count]``."""
        attempts = [finished_outputs(self.spark, f"{self.path}/{name}") for name, _ in list_children(self.spark, self.path)]
        counted = [found[0] for found in attempts if found]
        if not counted:
            raise FileNotFoundError(f"no totals in {self.path}")
        return merge_totals(self.spark.read.schema(TOTALS_SCHEMA).parquet(*counted))

    def create(self, totals: DataFrame) -> DataFrame:
        """Start the store from saved partial totals (merged per movie)."""
        if finished_outputs(self.spark, f"{self.path}/{SAVED}"):
            raise FileExistsError(f"totals store already exists: {self.path}")
        return self._add(SAVED, merge_totals(totals.select("movie_id", "rating_sum", "review_count")))

    def apply_batch(self, batch_id: str, reviews: DataFrame) -> DataFrame:
        """Add a batch of reviews (``movie_id``, ``rating``) to the totals; returns them.

        A batch id that has been applied before changes nothing.
        """
        return self._add(f"batch={quote(batch_id, safe='')}", rating_totals(reviews.select("movie_id", "rating")))
