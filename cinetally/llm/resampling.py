"""Importance resampling: a sample of the corpus that reads like chosen texts.

Two generative models give the chance of every hashed word and word pair, one
for the target texts and one for the whole corpus. The log ratio of a text's
chances under the two is its importance. Adding independent Gumbel noise and
keeping the highest sums draws without replacement, in proportion to the
importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.words import mixed, word_hashes
from cinetally.sources.tables import stored_copy

SLOT_BITS = 14
# The end of the sample is looked for in that many slices of the keys at a time, until few keys are left.
SLICES = 4096
ORDERED_ROWS = 100_000


def gram_slots(text: str | None) -> np.ndarray:
    """The slots of all words and word pairs of a text with A-Z lower-cased."""
    words = word_hashes((text or "").encode().lower())
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate([words, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def log_ratios(docs: DataFrame, target_ids: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """Per slot, the log of its chance in the target texts over that in all texts."""
    marked = docs.select(id_column, text_column).join(
        F.broadcast(target_ids.select(id_column).distinct().withColumn("is_target", F.lit(True))), id_column, "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for text, is_target in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = np.bincount(gram_slots(text.as_py()), minlength=1 << SLOT_BITS)
                totals[0] += counts
                if is_target:
                    totals[1] += counts
        slots = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(totals[0][slots]), pa.array(totals[1][slots])], ["slot", "everywhere", "target"]
        )

    counted = marked.select(text_column, "is_target").mapInArrow(count, "slot long, everywhere long, target long")
    model = np.ones((2, 1 << SLOT_BITS))  # one more of each, so that no chance is 0
    for slot, everywhere, target in counted.groupBy("slot").agg(F.sum("everywhere"), F.sum("target")).collect():
        model[:, slot] += everywhere, target
    chances = model / model.sum(axis=1, keepdims=True)
    return np.log(chances[1] / chances[0])


def sample_end(keys: DataFrame, wanted: int, ordered_rows: int = ORDERED_ROWS) -> tuple[float, float, int]:
    """A range of ``key`` in which the ``wanted`` highest keys end, and how many of them are above it.

    The range holds at most ``ordered_rows`` keys, or equal ones only.
    """
    low, high, held = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    above = 0
    while held > ordered_rows and low < high:
        slice_ = F.floor((F.col("key") - F.lit(low)) / F.lit(high - low) * SLICES).alias("slice")
        inside = keys.where(F.col("key").between(low, high)).groupBy(slice_)
        slices = inside.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("key").alias("held")).collect()
        for found in sorted(slices, key=lambda r: r.slice, reverse=True):
            low, high, held = found.low, found.high, found.held
            if above + held >= wanted:
                break
            above += held
    return low, high, above


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float = 0.8,
    max_targets: int = 20_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Importance of every text and whether it is in the sample of ``share`` of all rows.

    ``target_ids`` names texts of ``docs`` that the sample should resemble; at
    most ``max_targets`` of them, chosen by hash, are learned from, in full.
    The model of the corpus counts every text.

    Returns ``id_column``, ``importance`` (the log ratio; 0 without words or
    without targets) and ``selected``. Equal sums are broken by id. Rows with
    the same id share their noise; other columns are ignored.
    """
    targets = target_ids.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(max_targets)
    ratios = log_ratios(docs, targets, id_column, text_column)
    if not target_ids.take(1):
        ratios = np.zeros_like(ratios)
    selected = docs.select(id_column, text_column)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [float(ratios[gram_slots(text.as_py())].sum()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64())], ["id", "importance"])

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = stored_copy(
        selected.mapInArrow(weigh, f"id {selected.dtypes[0][1]}, importance double")
        .withColumn("key", F.col("importance") - F.log(-F.log(uniform))),
        "resampling-keys",
    )
    wanted = round(share * weighed.count())
    if wanted == 0:
        return weighed.select(F.col("id").alias(id_column), "importance", F.lit(False).alias("selected"))
    low, high, above = sample_end(weighed, wanted)
    inside = F.col("key").between(low, high)
    place = F.row_number().over(Window.orderBy(F.desc("key"), "id"))
    last = weighed.where(inside).withColumn("selected", place <= wanted - above)
    rest = weighed.where(~inside).withColumn("selected", F.col("key") > high)
    return rest.unionAll(last).select(F.col("id").alias(id_column), "importance", "selected")
