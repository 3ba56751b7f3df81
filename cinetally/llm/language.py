"""Language identification by the nearest of several centroids per language.

A text becomes one vector: counts of its letter 1- to 3-grams, hashed into a
fixed number of slots, weighted by inverse document frequency and scaled to
length one. Each language has several centroids, found by clustering labelled
texts, so a language written in several styles keeps a tight cluster for each.
A text gets the language of the centroid with the highest cosine.

Short texts are noisier than long ones, so a fixed limit on the distance would
reject them. The cosine is therefore taken as a share of the one that a text of
the same number of n-grams, drawn from the centroid's own n-grams, would have.
How low that share may be is read from labelled texts that the centroids were
not learned from, for every centroid and length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.words import mixed
from cinetally.sources.tables import stored_copy

SLOT_BITS = 12
UNKNOWN = "und"
LENGTH_BANDS = 16  # each up to four times as long as the one before
PIECES = (32, 128)  # characters that held-out texts are also judged by, as few texts are so short
LOST_SHARE = 0.01  # of held-out texts that may fall below the limit
LEAST_JUDGED = 100  # texts and pieces that a limit of its own needs
_NOT_LETTERS = re.compile(r"[\W\d_]+")  # numeric signs such as ½ remain


def letters_of(text: str | None) -> str:
    """``text`` in lower case, with one space for anything between letters and at both ends."""
    found = _NOT_LETTERS.sub(" ", f" {(text or '').lower()} ")
    if not found.replace(" ", "a").isalpha():
        found = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in found))
    return found


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter 1- to 3-grams; ``None`` for a text without letters.

    Anything between letters counts as one space, so digits and signs carry
    nothing.
    """
    letters = letters_of(text)
    if letters == " ":
        return None
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] | codes[1:] << np.uint64(21)
    triples = pairs[:-1] | codes[2:] << np.uint64(42)
    grams = np.concatenate([codes[codes != 32], pairs, triples])
    return np.bincount((mixed(grams) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS)


@dataclass
class LanguageModel:
    """Centroids of all languages. Its size is languages x clusters x 2^12 slots."""

    languages: list[str]
    weights: np.ndarray  # inverse document frequency per slot
    centroids: np.ndarray  # one mean weighted vector per row
    owners: np.ndarray  # index into languages per centroid
    spread: np.ndarray  # expected squared length that one n-gram adds
    limits: np.ndarray  # least share of the expected cosine, per centroid and length band

    def nearest(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, int]]:
        """Place in ``texts``, centroid, cosine, its share of the expected one and length band of texts with letters."""
        if not self.languages:
            return
        lengths = np.linalg.norm(self.centroids, axis=1)
        for i, text in enumerate(texts):
            counts = gram_counts(text)
            if counts is None:
                continue
            vector = counts * self.weights
            cosines = self.centroids @ vector / (lengths * (np.linalg.norm(vector) or 1.0))
            best = int(np.argmax(cosines))
            n, square = counts.sum(), lengths[best] ** 2
            expected = np.sqrt(n * square / ((n - 1) * square + self.spread[best]))
            yield i, best, cosines[best], cosines[best] / expected, min(LENGTH_BANDS - 1, (int(n).bit_length() - 1) // 2)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether the text is too far from its language."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for i, best, cosine, share, band in self.nearest(texts):
            names[i] = self.languages[self.owners[best]]
            scores[i] = min(1.0, max(0.0, cosine))
            rejected[i] = share < self.limits[best, band]
        return names, scores, rejected


def cluster_directions(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Cluster number per row, by cosine. The first centres are spread far apart."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = units.mean(axis=0, keepdims=True)
    for _ in range(min(clusters, len(units)) - 1):
        nearest = (units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T).max(axis=1)
        centres = np.vstack([centres, units[np.argmin(nearest)]])
    for _ in range(rounds):
        chosen = np.argmax(units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T, axis=1)
        for c in range(len(centres)):
            if (chosen == c).any():
                centres[c] = units[chosen == c].mean(axis=0)
    return chosen


def rejection_limits(held_out: DataFrame, model: LanguageModel) -> np.ndarray:
    """Limits that all but ``LOST_SHARE`` of the held-out texts reach, and never below the model's own.

    ``held_out`` has ``lang`` and ``text``. Every text is judged whole and by
    pieces from its middle, if its own language is the nearest. A centroid with
    few texts of some length gets the limit of all centroids for that length.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                middles = [text[(len(text) - n) // 2 :][:n] for n in PIECES if n < len(text)]
                rows += [(c, band, share) for _, c, _, share, band in model.nearest([text, *middles]) if model.languages[model.owners[c]] == lang]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = [pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["centroid", "band", "share"])

    judged = stored_copy(held_out.mapInArrow(judge, "centroid int, band int, share double"), "language-limits")
    limit = F.percentile("share", F.lit(LOST_SHARE)).alias("limit")
    limits = model.limits.copy()
    for keys in (["band"], ["centroid", "band"]):
        for row in judged.groupBy(*keys).agg(limit, F.count("*").alias("judged")).where(F.col("judged") >= LEAST_JUDGED).orderBy("band").collect():
            # Longer texts than any judged ones have the limit of the longest.
            chosen = (row.centroid, row.band) if "centroid" in keys else (slice(None), slice(row.band, None))
            limits[chosen] = np.maximum(model.limits[chosen], row.limit)
    return limits


def learn_languages(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    per_language: int = 400,
    clusters: int = 4,
    reject_below: float = 0.4,
    max_languages: int = 1000,
) -> LanguageModel:
    """Learn a model from labelled texts.

    At most about ``per_language`` texts of each language are used, chosen by a
    hash of text and language, so ids and other columns have no influence; each
    is read in full, and equal ones once. Up to twice as many others set
    the limits of rejection; where there are none, texts are rejected below
    ``reject_below`` of the expected cosine. Rows with a NULL language or
    no letters teach nothing, and without any usable row the model knows no
    language. More than ``max_languages`` labels raise ``ValueError``, so the
    model, which is sent to every task, stays below a known size.
    """
    labelled = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    totals = labelled.groupBy(lang_column).count().limit(max_languages + 1).collect()
    if len(totals) > max_languages:
        raise ValueError(f"more than {max_languages} languages; is {lang_column} the right column?")
    empty = np.zeros((0, 1 << SLOT_BITS))
    if not totals:
        return LanguageModel([], empty, empty, empty, empty, empty)
    share = F.lit(None).cast("double")
    for lang, total in totals:
        share = F.when(F.col(lang_column) == lang, per_language / total).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit(7), text_column, lang_column), F.lit(1_000_003)) / 1_000_003
    labelled = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), place.alias("place"), share.alias("share"))
    sample = labelled.where("place < share").select("lang", "text").distinct()
    held_out = labelled.where("place >= share AND place < 3 * share").select("lang", "text").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [gram_counts(text) for text in batch.column(1).to_pylist()]
            known = [i for i, c in enumerate(counts) if c is not None]
            packed = pa.array([counts[i].astype(np.uint32).tobytes() for i in known], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(known, pa.int64())), packed], ["lang", "counts"])

    stored = stored_copy(
        sample.mapInArrow(vectors, "lang string, counts binary"),
        "language-sample",
    )

    def unpacked(group: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(group["counts"]), np.uint32).reshape(len(group), -1).astype(np.float32)

    def presence(group: pd.DataFrame) -> pd.DataFrame:
        found = (unpacked(group) > 0).sum(axis=0).astype(np.int64)
        return pd.DataFrame({"texts": [len(group)], "found": [found.tobytes()]})

    seen = stored.groupBy("lang").applyInPandas(presence, "texts long, found binary").collect()
    found = sum(np.frombuffer(row.found, np.int64) for row in seen) if seen else np.zeros(1 << SLOT_BITS)
    weights = (np.log((1 + sum(row.texts for row in seen)) / (1 + found)) + 1).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = unpacked(group)
        means = counts / counts.sum(axis=1, keepdims=True)
        chosen = cluster_directions(means * weights, clusters)
        rows = []
        for c in np.unique(chosen):
            mean = means[chosen == c].mean(axis=0)
            rows.append((group["lang"].iloc[0], (mean * weights).astype(np.float64).tobytes(), float(mean @ weights**2)))
        return pd.DataFrame(rows, columns=["lang", "centroid", "spread"])

    rows = sorted(stored.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, spread double").collect())
    languages = sorted({row.lang for row in rows})
    model = LanguageModel(
        languages, weights,
        np.array([np.frombuffer(row.centroid) for row in rows]).reshape(-1, 1 << SLOT_BITS),
        np.array([languages.index(row.lang) for row in rows]), np.array([row.spread for row in rows]),
        np.full((len(rows), LENGTH_BANDS), reject_below),
    )
    model.limits = rejection_limits(held_out, model)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``lang_pred``, ``score`` and ``rejected`` for every row, from its whole text alone.

    ``lang_pred`` is always a learned language, the nearest, unless the text is
    NULL or has no letters; it is then ``und``, with score 0. ``score`` is the
    cosine to the nearest centroid. ``rejected`` marks texts too far from every
    language, ``und`` among them. Repeated rows are each predicted; other
    columns are ignored.
    """
    selected = docs.select(id_column, text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = model.predict(batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "lang_pred", "score", "rejected"])

    return selected.mapInArrow(
        predict, f"`{id_column}` {selected.dtypes[0][1]}, lang_pred string, score double, rejected boolean"
    )


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the model does not reject, with all their columns.

    Texts that are NULL or have no letters go. Of repeated rows all stay or all
    go. A model that knows no language, as no text was labelled, rejects nothing.
    """
    if not model.languages:
        return docs
    position = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~model.predict(batch.column(position).to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)
