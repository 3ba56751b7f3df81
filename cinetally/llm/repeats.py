"""Removal of word passages that occur more than once in a corpus.

A window of 35 words can only be repeated if the shorter windows inside it
are. Repeats are therefore looked for at a quarter of the length first, and
what is repeated there is extended to twice the length, level by level, until
the full length is reached or no candidate survives.

Short windows need not all be compared. Of those inside a full-length window,
the one with the least hash stands for it: equal full-length windows choose
equal short ones, at different places. Neighbouring windows mostly share their
choice, so the first level compares one place in fourteen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.words import distinct, window_hashes, word_hashes, word_spans
from cinetally.sources.tables import stored_copy

SHORTEST = 9
_PLACE_BITS = np.uint64(28)  # places within one text


def level_lengths(window: int) -> list[int]:
    """Ascending window lengths, each at most twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def chosen_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the place of the least; the first of equal ones."""
    place = np.arange(len(hashes), dtype=np.uint64)
    ranked = hashes >> _PLACE_BITS << _PLACE_BITS | place
    return (sliding_minimum(ranked, width) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def open_windows(words: np.ndarray, shorter: int | None, window: int, repeated: pa.ListScalar) -> np.ndarray:
    """Whether each full window can be repeated, judged by the ``shorter`` one chosen inside it.

    ``repeated`` has the hashes of this text's repeated shorter windows. On the
    first level there is nothing to judge by, and every window is open.
    """
    if shorter is None:
        return np.ones(len(words) - window + 1, bool)
    hashes = window_hashes(words, shorter)
    known = repeated.values.to_numpy().view(np.uint64)
    return np.isin(hashes, known)[chosen_places(hashes, window - shorter + 1)]


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the marked words and the white space after each."""
    starts, _ = word_spans(np.frombuffer(text, np.uint8))
    limits = np.append(starts, len(text))
    kept = np.ones(len(text) + 1, np.int8)
    change = np.zeros(len(text) + 1, np.int8)
    np.add.at(change, limits[:-1][removed], -1)
    np.add.at(change, limits[1:][removed], 1)
    kept = np.cumsum(change)[:-1] == 0
    return np.frombuffer(text, np.uint8)[kept].tobytes()


def level_windows(texts: DataFrame, shorter: int | None, length: int, window: int) -> DataFrame:
    """``id`` and ``hash`` of the ``length``-word windows chosen inside open full windows, once per place."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, repeated) in enumerate(zip(batch.column(1), batch.column(2))):
                words = word_hashes((text.as_py() or "").encode())
                if len(words) >= window:
                    hashes = window_hashes(words, length)
                    chosen = chosen_places(hashes, window - length + 1)
                    chosen = distinct(chosen[open_windows(words, shorter, window, repeated)])
                    rows.append(np.full(len(chosen), row))
                    found.append(hashes[chosen].view(np.int64))
            if rows:
                owners = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate(found))], ["id", "hash"])

    return texts.mapInArrow(choose, f"id {texts.dtypes[0][1]}, hash long")


def cut_texts(texts: DataFrame, window: int) -> DataFrame | None:
    """``id``, the ``before`` and ``after`` of texts with repeats, and ``n_removed``.

    ``texts`` has ``id`` and ``text``. ``None`` if no candidate survives.
    """
    texts = texts.withColumn("repeated", F.lit(None).cast("array<bigint>"))
    *short_lengths, _ = level_lengths(window)
    shorter = None
    for length in short_lengths:
        found = stored_copy(level_windows(texts, shorter, length, window), f"windows-{length}")
        repeated = stored_copy(
            found.groupBy("hash").count().where("count > 1").select("hash"), f"repeated-{length}"
        )
        if repeated.isEmpty():
            return None
        surviving = found.join(repeated, "hash").groupBy(F.col("id").alias("found_id")).agg(F.collect_set("hash").alias("repeated"))
        # Texts without a surviving window are done; the next level reads the others only.
        texts = stored_copy(
            texts.select("id", "text").join(surviving, F.col("id").eqNullSafe(F.col("found_id"))).drop("found_id"),
            f"texts-{length}",
        )
        shorter = length

    # Most windows still open are repeated, so on the last level the others are
    # sent back to their texts: a window that occurs once has one text.
    single = (
        level_windows(texts, shorter, window, window).groupBy("hash")
        .agg(F.count("*").alias("places"), F.min("id").alias("single_id")).where("places = 1")
        .groupBy("single_id").agg(F.collect_list("hash").alias("single"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            after, removed = [], []
            for text, repeated, single in zip(*batch.columns[1:]):
                data = (text.as_py() or "").encode()
                words = word_hashes(data)
                covered = np.zeros(len(words), bool)
                if len(words) >= window:
                    found = open_windows(words, shorter, window, repeated)
                    if single.is_valid:
                        found &= ~np.isin(window_hashes(words, window), single.values.to_numpy().view(np.uint64))
                    change = np.zeros(len(words) + 1, np.int64)
                    change[: len(found)] += found
                    change[window:] -= found
                    covered = np.cumsum(change)[:-1] > 0
                after.append(without_words(data, covered).decode())
                removed.append(int(covered.sum()))
            columns = [batch.column(0), batch.column(1), pa.array(after, pa.string()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "before", "after", "n_removed"])

    judged = texts.join(single, F.col("id").eqNullSafe(F.col("single_id")), "left").drop("single_id")
    return judged.mapInArrow(cut, f"id {texts.dtypes[0][1]}, before string, after string, n_removed long")


def remove_repeats(
    docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with every word gone that a repeated window of ``window`` words covers.

    A window is repeated if its words, unchanged, also stand anywhere else in
    the corpus, the same text included; all its occurrences go. Windows are
    judged on the texts as given, not on what is left of them.

    All rows and columns are returned; a text keeps its own white space around
    the words left, and one that loses nothing, or is NULL, stays as it is.
    Repeated rows are repeats of each other. An empty table stays empty.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    cut = cut_texts(texts, window)
    if cut is None:
        return docs
    cut = cut.where("n_removed > 0").select("id", F.xxhash64("before").alias("text_hash"), "after")
    cut = cut.dropDuplicates(["id", "text_hash"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col(f"row.`{id_column}`").eqNullSafe(F.col("id")) & (F.xxhash64(F.col(f"row.`{text_column}`")) == F.col("text_hash"))
    text = F.coalesce("after", F.col(f"row.`{text_column}`"))
    columns = [text.alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return rows.join(cut, same, "left").select(*columns)


def summarize_repeats(
    docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """What :func:`remove_repeats` leaves of every text, without the texts.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    digest of the words left, joined by single spaces. A NULL text has no words.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    id_type = texts.dtypes[0][1]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shas = [], []
            for text in batch.column(1):  # one text's words at a time in memory
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                shas.append(hashlib.sha256(b" ".join(words)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(shas, pa.string()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "sha", *batch.schema.names[2:]])

    whole = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        digests, f"id {id_type}, n_words long, sha string, text_hash long"
    )
    cut = cut_texts(texts, window)
    if cut is None:
        result = whole.select("id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha").alias("kept_sha256"))
        return result.withColumnRenamed("id", id_column)
    cut = cut.where("n_removed > 0").select("id", "after", F.xxhash64("before").alias("cut_hash"), "n_removed")
    cut = cut.mapInArrow(digests, f"id {id_type}, n_words long, sha string, cut_hash long, n_removed long")
    cut = cut.dropDuplicates(["id", "cut_hash"]).select(
        F.col("id").alias("cut_id"), "cut_hash", "n_removed", F.col("sha").alias("cut_sha")
    )
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash"))
    return whole.join(cut, same, "left").select(
        F.col("id").alias(id_column), "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("cut_sha", "sha").alias("kept_sha256"),
    )
