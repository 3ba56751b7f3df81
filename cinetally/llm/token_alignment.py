"""Alignment of two tokenizers: which of their tokens cover the same bytes of the same texts.

Places where tokens of both end cut a text into groups. Most groups hold one
token of each, with the same bytes, so a table from each id of the first
tokenizer to the id with the same bytes in the second describes them, and one
vector of the vocabulary's length counts them. Only the other pairs are counted
by a shuffle.

A pair's count is the number of texts in which its tokens overlap. To score a
text, the counts of same-bytes pairs and of frequent pairs travel to the texts.
Their number is bounded by the vocabulary and by ``FREQUENT``. Pairs below that
meet their counts in a join, in which none of them can have many rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinetally.sources.tables import stored_copy

#: How GPT-2 style byte-level tokenizers split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{20000}")  # tiktoken's pattern matcher overflows on far longer white space
PAIR_BASE = 1 << 32  # a pair is first id * PAIR_BASE + second id
FREQUENT = 1 << 18  # most pairs, besides those of the same bytes, whose counts are sent to all tasks

ALIGNED_FIELDS = [
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("groups", pa.string()), ("same", pa.list_(pa.int32())), ("same_times", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())), ("pair_times", pa.list_(pa.int32())),
]
ALIGNED_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"
)


@dataclass
class TokenizerPair:
    """A byte-level BPE tokenizer (``tokenizers`` JSON) and a SentencePiece model, with the bytes of their tokens.

    Special tokens have no bytes: their strings in a text are ordinary text.
    """

    first_file: str
    second_file: bytes
    first_bytes: list[bytes]
    second_bytes: list[bytes]

    @classmethod
    def load(cls, first_path: str, second_path: str) -> TokenizerPair:
        first, second = Path(first_path).read_text(encoding="utf-8"), Path(second_path).read_bytes()
        model = json.loads(first)["model"]
        # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        first_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, number in model["vocab"].items():
            first_bytes[number] = bytes(byte_of[c] for c in token)
        merged = [first_bytes[256 + i] for i in range(len(model["merges"]))]
        if merged != [bytes(byte_of[c] for c in "".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]:
            raise ValueError(f"the ids of {first_path} do not follow the order of its merges")
        pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        second_bytes = [
            b"" if pieces.is_control(i) or pieces.is_unknown(i)
            else bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        ]
        return cls(first, second, first_bytes, second_bytes)

    def same_bytes(self) -> np.ndarray:
        """For each id of the first tokenizer, the id of the second with the same bytes; -1 if there is none."""
        found = {token: i for i, token in reversed([*enumerate(self.second_bytes)]) if token}
        return np.array([found.get(token, -1) for token in self.first_bytes])


class Aligner:
    """Both tokenizers, ready to align texts in one task."""

    def __init__(self, pair: TokenizerPair):
        ranks = {token: i for i, token in enumerate(pair.first_bytes) if token}
        self.first = tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_slow = None
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pair.second_file)
        self.pair, self.same = pair, pair.same_bytes()
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (pair.first_bytes, pair.second_bytes)]
        # Each id as text, followed by what stands after it inside a group and at the end of one.
        self.written = [
            np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(tokens))], object)
            for tokens, end in ((pair.first_bytes, "|"), (pair.second_bytes, ";"))
        ]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a space and ``text`` from both; the second adds the space itself."""
        if LONG_SPACE.search(text):
            if self.first_slow is None:
                self.first_slow = Tokenizer.from_str(self.pair.first_file)
                self.first_slow.encode_special_tokens = True
            return self.first_slow.encode(f" {text}", add_special_tokens=False).ids, self.second.encode(text)
        return self.first.encode_ordinary(f" {text}"), self.second.encode(text)

    def align(self, text: str | None, keep_groups: bool) -> tuple:
        """The values of :data:`ALIGNED_FIELDS` for one text."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", "", nothing, nothing, nothing, nothing
        ids = self.encode(text)
        covered = f" {text}".encode()
        if any(b"".join([tokens[i] for i in own]) != covered for tokens, own in zip((self.pair.first_bytes, self.pair.second_bytes), ids)):
            return 0, 0, 0, 0, "", "", nothing, nothing, nothing, nothing
        a, b = (np.array(own) for own in ids)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a, last_b = (np.isin(x, y, assume_unique=True) for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
        # Each stretch between two neighbouring ends, of whichever tokenizer, is the overlap of one pair of tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b[~last_b]]))
        linked_a, linked_b = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        alike = self.same[linked_a] == linked_b
        same, same_times = np.unique(linked_a[alike], return_counts=True)
        pairs, pair_times = np.unique(linked_a[~alike] * PAIR_BASE + linked_b[~alike], return_counts=True)
        # A group lists its tokens of the first tokenizer, then those of the second.
        order = np.argsort(np.concatenate([
            2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1,
        ]), kind="stable")
        words = np.concatenate([self.written[0][a + last_a * len(self.lengths[0])], self.written[1][b + last_b * len(self.lengths[1])]])
        groups = "".join(words[order].tolist())[:-1]
        digest = hashlib.sha256(groups.encode()).hexdigest()
        return len(a), len(b), int(last_a.sum()), len(ends), digest, groups if keep_groups else None, same, same_times, pairs, pair_times


def align_texts(
    docs: DataFrame, pair: TokenizerPair, id_column: str = "doc_id", text_column: str = "text", keep_groups: bool = False
) -> DataFrame:
    """How the tokens of both tokenizers align in every text; stored.

    Every text is encoded after a space. ``n_a`` and ``n_b`` are the numbers of
    tokens, ``n_groups`` that of the groups into which common ends cut the text,
    ``n_links`` that of the overlapping pairs of tokens. ``groups_sha256`` is the
    digest of the groups, written as ``a1,a2|b1;a3|b2,b3`` with the ids of both;
    ``groups`` is that text itself if ``keep_groups`` is set, else NULL. ``same``
    has the first tokenizer's ids of the pairs with the same bytes, ``pairs`` the
    other pairs, each with how often the text has them. ``row`` tells rows apart.

    A text that is NULL or empty, or whose tokens do not give back its bytes,
    has no tokens: zeros, empty strings and empty arrays. Repeated rows and rows
    without an id are kept. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(shared.value)
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [aligner.align(text.as_py(), keep_groups) for text in part.column(1)]
                made = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), ALIGNED_FIELDS)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], ["id", *(name for name, _ in ALIGNED_FIELDS)])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    aligned = docs.mapInArrow(align, f"id {docs.schema['id'].dataType.simpleString()}, {ALIGNED_SCHEMA}")
    return stored_copy(aligned.withColumnRenamed("id", id_column).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")


def count_pairs(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``a``, ``b`` and ``texts``: in how many texts a token ``a`` of the first and ``b`` of the second overlap; stored.

    ``alike`` tells the pairs of the same bytes.
    """
    size, same = len(pair.first_bytes), pair.same_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, np.int64)
        for batch in batches:
            texts += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64), minlength=size)
        a = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, same[a], texts[a])], ["a", "b", "texts"])

    alike = aligned.select("same").mapInArrow(count, "a long, b long, texts long").groupBy("a", "b").agg(F.sum("texts").alias("texts"), F.lit(True).alias("alike"))
    others = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    others = others.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(PAIR_BASE - 1).alias("b"), "texts", F.lit(False).alias("alike"))
    return stored_copy(alike.unionAll(others), "pair-counts")


def score_alignments(aligned: DataFrame, counts: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs.

    ``count_sum`` adds up, over all links of a text, in how many texts the
    linked pair occurs. ``n_best`` is the number of links to the partner that the
    first token has most often in the corpus, ties included.
    """
    most = counts.groupBy("a").agg(F.max("texts").alias("most"), F.max(F.when(F.col("alike"), F.col("texts"))).alias("texts"))
    known = most.fillna(0).toPandas()  # at most one row per token of the vocabulary
    tops, alike_texts = np.zeros((2, len(pair.first_bytes)), np.int64)
    tops[known["a"]], alike_texts[known["a"]] = known["most"], known["texts"]
    coded = counts.select((F.col("a") * PAIR_BASE + F.col("b")).alias("pair"), "texts", "a")
    # At most FREQUENT pairs can have this share of all occurrences.
    least = (counts.agg(F.sum("texts")).first()[0] or 0) // FREQUENT + 1
    frequent = coded.where(F.col("texts") >= least).select("pair", "texts").orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast((tops, alike_texts, frequent["pair"].to_numpy(), frequent["texts"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, alike_texts, known, known_texts = shared.value
        for batch in batches:
            rows = []
            for same, same_times, pairs, pair_times in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])):
                texts = alike_texts[same]
                place = np.searchsorted(known, pairs)
                found = np.append(known, -1)[place] == pairs
                pair_texts = np.append(known_texts, 0)[place] * found
                best = same_times[texts == tops[same]].sum() + pair_times[found & (pair_texts == tops[pairs // PAIR_BASE])].sum()
                rows.append((int(best), int(texts @ same_times + pair_texts @ pair_times), pairs[~found], pair_times[~found]))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            made = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["row", "best", "texts", "rare", "times"])

    scored = stored_copy(
        aligned.select("row", "same", "same_times", "pairs", "pair_times")
        .mapInArrow(score, "row long, best long, texts long, rare array<long>, times array<int>"), "scored-texts",
    )
    rare_counts = coded.where(F.col("texts") < least).join(most.select("a", "most"), "a")
    rare = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link")).select("row", F.col("link.rare").alias("pair"), "link.times")
        .join(rare_counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("texts") == F.col("most"), F.col("times")).otherwise(0)).alias("rare_best"),
            F.sum(F.col("texts") * F.col("times")).alias("rare_texts"),
        )
    )
    sums = scored.join(rare, "row", "left").select(
        "row", (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"), (F.col("texts") + F.coalesce("rare_texts", F.lit(0))).alias("count_sum")
    )
    return aligned.drop("same", "same_times", "pairs", "pair_times").join(sums, "row").drop("row")
