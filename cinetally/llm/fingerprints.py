"""Text fingerprints by locally consistent parsing.

A text is parsed into phrases whose limits depend only on the few symbols
around them. Deterministic coin tossing gives every symbol a small label that
differs from its neighbour's: the position of the lowest bit in which it
differs from the symbol before, and that bit. Repeated three times, few labels
are left, and a phrase begins at every local minimum. Phrases get names from
their contents, and the names are parsed in the same way into longer phrases.

Equal substrings are therefore cut into equal phrases but for a few at their
ends, wherever they stand. A fingerprint keeps a fixed number of the phrase
names of the upper levels, so texts that share passages share parts of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.words import BASE, span_hashes
from cinetally.sources.tables import stored_copy

LEVELS = 4  # phrases of the last level have some 60 characters
SLOTS = 64
CHUNK_CHARACTERS = 1 << 16

RESULT_SCHEMA = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


# Position of the lowest set bit of a byte.
_LOWEST_BIT = np.array([(b & -b).bit_length() - 1 if b else 0 for b in range(256)], np.uint8)


def coin_labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 8 or so that differ between neighbours which differ themselves.

    ``first`` marks the symbols that begin a text; they have no neighbour before.
    """
    differ = symbols[1:] ^ symbols[:-1]
    lowest = differ & (~differ + np.uint64(1))
    # The exponent of a power of two as a float is the position of its bit.
    position = (lowest.astype(np.float64).view(np.uint64) >> np.uint64(52)) - np.uint64(1023)
    position[first[1:]] = 0
    labels = np.zeros(len(symbols), np.uint8)
    labels[0] = symbols[0] & np.uint64(1)
    labels[1:] = position << np.uint64(1) | (symbols[1:] >> position) & np.uint64(1)
    for _ in range(2):
        low = _LOWEST_BIT[labels[1:] ^ labels[:-1]]
        low[first[1:]] = 0
        labels[1:] = low << 1 | (labels[1:] >> low) & 1
        labels[0] &= 1
    return labels


def parse_level(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and owning texts of the phrases of one level, given those of the level below."""
    # Coin tossing needs neighbours that differ, so a run of one symbol becomes one symbol.
    heads = np.flatnonzero(np.append(True, (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])))
    runs = np.diff(heads, append=len(symbols)).astype(np.uint64)
    symbols, owner = symbols[heads] + (runs - np.uint64(1)) * np.uint64(BASE), owner[heads]
    begins = np.append(True, owner[1:] != owner[:-1])
    labels = coin_labels(symbols, begins)
    lower = labels[1:] < labels[:-1]
    begins[1:-1] |= lower[:-1] & ~lower[1:] & ~begins[2:]
    starts = np.flatnonzero(begins)
    return span_hashes(symbols, starts, np.append(starts[1:], len(symbols))), owner[starts]


def sketches(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` numbers per text: the least phrase name of each slot, 0 if it has none."""
    result = np.zeros((len(texts), SLOTS), np.uint16)
    lengths = np.array([len(t) for t in texts])
    begin = 0
    while begin < len(texts):
        end = begin + max(1, int(np.searchsorted(np.cumsum(lengths[begin:]), CHUNK_CHARACTERS)))
        joined = "".join(texts[begin:end]).encode("utf-32-le", "surrogatepass")
        symbols = np.frombuffer(joined, np.uint32).astype(np.uint64) + np.uint64(1)
        owner = np.repeat(np.arange(begin, min(end, len(texts))), lengths[begin:end])
        names, owners = [], []
        for level in range(LEVELS if len(symbols) else 0):
            symbols, owner = parse_level(symbols, owner)
            if level >= LEVELS - 2:
                names.append(symbols)
                owners.append(owner)
        if names:
            name = np.concatenate(names)
            slot = np.concatenate(owners) * SLOTS + (name % np.uint64(SLOTS)).astype(np.int64)
            order = np.lexsort((name, slot))
            slot, name = slot[order], name[order]
            least = np.append(True, slot[1:] != slot[:-1])
            result.reshape(-1)[slot[least]] = (name[least] >> np.uint64(48)) | np.uint64(1)
        begin = end
    return result


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal slots among those that either text fills; 1 for two empty texts."""
    filled = (one > 0) | (other > 0)
    return float(((one == other) & filled).sum() / filled.sum()) if filled.any() else 1.0


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_neighbours(texts: list[str], marks: np.ndarray) -> tuple[list, np.ndarray]:
    """Result columns for every text but the last, each compared with the one after it.

    ``marks`` are the texts' sketches.
    """
    changed = [edited(text, following) for text, following in zip(texts, texts[1:])]
    changed_marks = sketches(changed)
    return [
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed], pa.string()),
        pa.array([m.astype(">u2").tobytes().hex() for m in marks[:-1]], pa.string()),
        pa.array([m.astype(">u2").tobytes().hex() for m in changed_marks], pa.string()),
        pa.array([likeness(*pair) for pair in zip(marks, changed_marks)], pa.float64()),
        pa.array([likeness(*pair) for pair in zip(marks, marks[1:])], pa.float64()),
    ]


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every whole text, compared with an edited copy and with the next text.

    Texts follow each other by descending ``id_column``; after the last comes
    the first. The edited copy has the text's last third replaced by the
    beginning of the next text. Returns ``id_column``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likenesses of fingerprints, 0 to 1).

    NULL counts as an empty text; its fingerprint is all zeros. A single row is
    its own next text. Rows with equal ids follow each other in the order of
    their texts. An empty table gives an empty one.
    """
    ordered = (
        docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"), F.desc("text"))
    )
    id_type = ordered.dtypes[0][1]
    names = ["id", *(field.split()[0] for field in RESULT_SCHEMA.split(", ")), "edge"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results for all texts but the partition's last; the first and last text go along as edges."""
        ids, texts, marks, first = [], [], np.zeros((0, SLOTS), np.uint16), True
        for batch in batches:
            ids += batch.column(0).to_pylist()
            new = batch.column(1).to_pylist()
            texts += new
            marks = np.concatenate([marks, sketches(new)])
            if len(texts) > 1:
                edge = [None] * (len(texts) - 1)
                if first:
                    edge[0], first = texts[0], False
                columns = [pa.array(ids[:-1], batch.schema.field(0).type), *compare_neighbours(texts, marks)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(edge, pa.string())], names)
                ids, texts, marks = ids[-1:], texts[-1:], marks[-1:]
        if texts:
            kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            columns = [pa.array(ids, batch.schema.field(0).type), *[pa.nulls(1, kind) for kind in kinds]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names)

    compared = stored_copy(ordered.mapInArrow(compare, f"id {id_type}, {RESULT_SCHEMA}, edge string"), "fingerprints")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results for the last texts of all partitions: two rows of each partition at most."""
        table = pa.Table.from_batches(list(batches))
        if len(table):
            texts = table.column("edge").to_pylist()
            texts.append(texts[0])
            columns = [table.column("id").combine_chunks(), *compare_neighbours(texts, sketches(texts))]
            open_rows = pa.compute.is_null(table.column("n_chars")).combine_chunks()
            yield pa.RecordBatch.from_arrays(columns, names[:-1]).filter(open_rows)

    edges = compared.where("edge IS NOT NULL").select("id", "n_chars", "edge").repartition(1)
    # A partition's last text follows its first one even if both are equal.
    edges = edges.sortWithinPartitions(F.desc("id"), F.desc("edge"), F.col("n_chars").isNull())
    closed = edges.mapInArrow(close, f"id {id_type}, {RESULT_SCHEMA}")
    return compared.where("n_chars IS NOT NULL").drop("edge").unionAll(closed).withColumnRenamed("id", id_column)
