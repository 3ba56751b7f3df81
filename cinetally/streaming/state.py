"""How many partitions hold the state of a stream."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_with_partitions(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with that many state partitions; None takes the session's shuffle partitions.

    A stream keeps as many state partitions as shuffle partitions were set when
    it first started (the checkpoint remembers them for restarts), so the setting
    only needs to hold while it starts.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
