"""The review stream without its exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_distinct_reviews(
    reviews: DataFrame, result: str, checkpoint: str, *, late_by: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Pass on each different row of a stream of reviews once, as Parquet files in ``result``.

    Rows are repeats if all their columns are equal, NULL and NaN included. As
    this includes ``loaded_at``, a repeat arrives within ``late_by`` of the first,
    and only rows of that time are remembered. The stream must not be further out
    of order: rows older than that are dropped. ``trigger`` takes
    ``DataStreamWriter.trigger`` keywords; by default all that is there is
    processed. Started again with the same ``checkpoint``, the stream goes on
    where it stopped, without losing or repeating rows.
    """
    once = reviews.withWatermark("loaded_at", late_by).dropDuplicates(reviews.columns)
    writer = once.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(result)
