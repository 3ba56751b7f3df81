"""Packing texts into training batches with as little padding as possible.

Texts are cut into pieces of at most ``max_tokens`` words. Pieces of similar
length share a bucket and are padded to its longest length. The histogram of
all piece lengths has at most ``max_tokens`` rows, so the best bucket limits
can be found exactly, by dynamic programming. Inside a bucket, pieces form
batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def words_of(text: Column) -> Column:
    """The white-space separated words of a text as an array; empty for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, _SEPARATORS)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of white-space separated words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def bucket_limits(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The ascending longest lengths of at most ``buckets`` buckets that pad least.

    ``lengths`` are distinct and ascending, ``counts`` their pieces. The cost of
    a bucket is its longest length times its pieces, less their tokens; the
    tokens are the same for every choice, so only the first part is minimised.
    """
    if not lengths:
        return []
    length = np.array(lengths, np.float64)
    before = np.concatenate([[0.0], np.cumsum(counts)])
    n = len(lengths)
    # padded[i, j]: padded size of a bucket with lengths i..j; impossible if i > j.
    padded = np.where(np.arange(n)[:, None] <= np.arange(n), length * (before[1:] - before[:-1, None]), np.inf)
    best = padded[0]
    cuts = []
    for _ in range(min(buckets, n) - 1):
        options = np.concatenate([[np.inf], best[:-1]])[:, None] + padded
        first = np.argmin(options, axis=0)
        better = options[first, np.arange(n)] < best
        cuts.append(np.where(better, first, -1))
        best = np.where(better, options[first, np.arange(n)], best)
    limits, last = [], n - 1
    for cut in reversed(cuts):
        if cut[last] >= 0:
            limits.append(lengths[last])
            last = int(cut[last]) - 1
    return [*limits, lengths[last]][::-1]


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = 2048,
    buckets: int = 12,
    batch_tokens: int = 65536,
    with_text: bool = False,
) -> DataFrame:
    """Every word of every text in exactly one piece of one batch.

    Returns per piece: ``id_column``, ``piece`` (from 0), ``first_word``,
    ``n_tokens``, ``bucket_length`` (the length it is padded to), ``batch`` (an
    id; a batch holds pieces of one bucket and at most ``batch_tokens`` padded
    tokens) and, with ``with_text``, the piece's ``text``.

    A NULL text or one without words has no piece. Repeated rows are packed
    each. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = docs.select("id", "text", word_count(F.col("text")).alias("words")).where("words > 0")
    piece_lengths = counted.select(
        F.explode(F.expr(f"sequence(0L, words - 1, {max_tokens}L)")).alias("start"), "words"
    ).select(F.least(F.col("words") - F.col("start"), F.lit(max_tokens)).alias("tokens"))
    histogram = sorted(piece_lengths.groupBy("tokens").count().collect())
    limits = bucket_limits([r[0] for r in histogram], [r[1] for r in histogram], buckets)

    text = [words_of(F.col("text")).alias("all_words")] if with_text else []
    pieces = counted.select("id", "words", *text).select(
        "*", F.explode(F.expr(f"sequence(0L, words - 1, {max_tokens}L)")).alias("start")
    )
    tokens = F.least(F.col("words") - F.col("start"), F.lit(max_tokens)).cast("int")
    if with_text:
        piece_text = F.array_join(F.slice("all_words", (F.col("start") + 1).cast("int"), tokens), " ")
        text = [piece_text.alias("text")]
    # A bucket's pieces are dealt over groups of about 64 batches, so that the
    # largest bucket is numbered by many tasks.
    limit, groups = F.lit(None).cast("int"), F.lit(1)
    for top in reversed(limits):
        held = sum(count for length, count in histogram if length <= top)
        held -= sum(count for length, count in histogram if length <= max([x for x in limits if x < top], default=0))
        limit = F.when(tokens <= top, top).otherwise(limit)
        groups = F.when(tokens <= top, max(1, held * top // (64 * batch_tokens))).otherwise(groups)
    placed = pieces.select(
        "id", "start", tokens.alias("tokens"), limit.alias("bucket"), *text,
        F.xxhash64("id", "start").alias("order"), groups.cast("long").alias("groups"),
    ).withColumn("group", F.pmod("order", "groups"))
    in_group = Window.partitionBy("bucket", "group").orderBy("order", "id", "start")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    number = F.floor((F.row_number().over(in_group) - 1) / per_batch)
    return placed.select(
        F.col("id").alias(id_column),
        F.floor(F.col("start") / max_tokens).cast("int").alias("piece"),
        F.col("start").alias("first_word"),
        F.col("tokens").alias("n_tokens"),
        F.col("bucket").alias("bucket_length"),
        F.concat_ws("-", "bucket", "group", number).alias("batch"),
        *(["text"] if with_text else []),
    )
