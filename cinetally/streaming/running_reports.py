"""The reports kept current while the review log arrives as a stream.

Per-movie running totals live in Structured Streaming's state store
(``groupBy(movie_id)`` with count and sum). Spark combines each
micro-batch per task before the shuffle, so a popular movie costs one
partial row per task, and the checkpoint holds both the source offsets and
the totals: a restarted query resumes after the last committed micro-batch
and neither loses nor double-counts rows. Lateness plays no part; every row
counts whenever it arrives.

Each micro-batch writes the whole report, one row per movie, as a Parquet
folder of its own; readers take the newest that Spark has finished. A report is
small beside the log: it has as many rows as there are movies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from cinetally.operators import AVERAGE_ABOVE, COUNT_ABOVE, attach_titles, filter_by_average, filter_by_count, one_title_per_movie
from cinetally.sources.files import finished_outputs, list_children
from cinetally.sources.tables import stored_copy
from cinetally.streaming.state import start_with_partitions

# Schema of the typed review log as it lands in the stream source folder.
REVIEW_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def review_stream(
    spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The review log folder read as an unbounded stream of Parquet files."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(
    totals: DataFrame, movies: DataFrame, shape, result: str, checkpoint: str, trigger: dict | None, state_partitions: int | None
) -> StreamingQuery:
    spark, result = totals.sparkSession, result.rstrip("/")
    if list_children(spark, result) and not list_children(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{result} holds the reports of another checkpoint; start with a new result folder")
    # The catalog is static: reduce it to one title per id once, store it
    # under the checkpoint folder, and join every micro-batch against that.
    titles = stored_copy(one_title_per_movie(movies), "stream-titles")

    def publish(current: DataFrame, batch_id: int) -> None:
        # A batch repeated after a failure is written again, beside its first attempt.
        report = shape(attach_titles(current, titles, titles_unique=True))
        report.write.mode("errorifexists").parquet(f"{result}/batch={batch_id:020d}/{uuid.uuid4().hex}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start_with_partitions(spark, writer.trigger(**(trigger or {"availableNow": True})), state_partitions)


def start_running_popularity(
    reviews: DataFrame,
    movies: DataFrame,
    result: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping per-movie review counts and titles current at ``result``.

    ``reviews`` is a streaming DataFrame with ``movie_id``; ``movies`` a
    static catalog. ``trigger`` takes ``DataStreamWriter.trigger`` keywords;
    the default processes everything available and stops.
    ``state_partitions`` sets how many partitions hold the running totals on
    a first start (default: the session's shuffle partitions); size it to
    the number of movies, since every micro-batch visits all of them.
    """
    totals = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("review_count"))

    def shape(df: DataFrame) -> DataFrame:
        return df.select("movie_id", "review_count", "title")

    return _start(totals, movies, shape, result, checkpoint, trigger, state_partitions)


def start_running_top_rated(
    reviews: DataFrame,
    movies: DataFrame,
    result: str,
    checkpoint: str,
    *,
    count_above: int = COUNT_ABOVE,
    average_above: float = AVERAGE_ABOVE,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the top-rated list current at ``result``.

    A movie that stops passing the thresholds leaves the list. Other arguments
    as for :func:`start_running_popularity`.
    """
    totals = reviews.groupBy("movie_id").agg(
        F.sum("rating").cast("double").alias("rating_sum"), F.count(F.lit(1)).alias("review_count")
    )

    def shape(df: DataFrame) -> DataFrame:
        average = F.try_divide(F.col("rating_sum"), F.col("review_count").cast("double"))
        rated = df.select("movie_id", "title", average.alias("avg_rating"), "review_count")
        return filter_by_average(filter_by_count(rated, count_above), average_above)

    return _start(totals, movies, shape, result, checkpoint, trigger, state_partitions)


def current_report(spark: SparkSession, result: str) -> DataFrame | None:
    """The newest finished report at ``result``, or None before the first."""
    result = result.rstrip("/")
    for batch, _ in sorted(list_children(spark, result), reverse=True):
        finished = finished_outputs(spark, f"{result}/{batch}")
        if finished:
            return spark.read.parquet(finished[0])
    return None
