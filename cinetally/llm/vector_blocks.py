"""Vectors stored in blocks of near neighbours, and searches that read only the blocks they need.

Vectors are ordered along a Hilbert curve through their widest dimensions and
stored in blocks of about equal size, one Parquet file each. A block's box (its
zone map) holds the least and the greatest value of every dimension. With
interval arithmetic it gives the range that a query's inner products with the
block's vectors can have, so a query goes only to blocks that can hold a score
it still looks for.

Every vector is sent to one task however many queries there are. A task first
takes in its block, then works through the queries sent to it batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.sources.tables import stored_copy

BLOCK_ROWS = 4096
PAGE_BLOCKS = 1024  # boxes that one task compares with a group of queries
GROUP_QUERIES = 1024
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
LOWEST, HIGHEST = -(2**62), 2**62

BLOCK_SCHEMA = "id long, label long, vector array<long>"
QUERY_SCHEMA = f"{BLOCK_SCHEMA}, low array<long>, high array<long>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as long; NULL unless all are finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``: float64, or int64 where sums could pass 2^53."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix.astype(np.float64) if np.abs(matrix.astype(np.float64)).max(initial=0) < 2**22 else matrix


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where the rows of ``cells`` (whole numbers of ``bits`` bits) lie along a Hilbert curve.

    Each level of the curve is a turned and mirrored copy of the whole, so the
    lower bits of the first dimension are swapped with, or flipped for, every
    other one; a Gray code then orders the cells of a level.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ turned:
            places = places << 1 | axis >> bit & 1
    return places


def curve_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` (columns of :data:`BLOCK_SCHEMA`) stored in blocks along the curve, with the number of their ``block``.

    Equal vectors are split by id, and rows equal in both by their place in the
    input, so that no block grows with the number of copies.
    """
    vectors = stored_copy(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = as_matrix(batch["vector"], int(batch["vector"].map(len).max())).astype(float)
                yield pd.DataFrame({
                    "dimension": np.arange(matrix.shape[1]), "total": matrix.sum(axis=0), "squares": (matrix**2).sum(axis=0),
                })

    count = vectors.count()
    moments = (
        vectors.select("vector").mapInPandas(sums, "dimension int, total double, squares double")
        .groupBy("dimension").agg((F.sum("total") / count).alias("mean"), (F.sum("squares") / count).alias("square"))
        .withColumn("spread", F.sqrt(F.greatest(F.lit(0.0), F.col("square") - F.col("mean") ** 2)))
        .orderBy(F.desc("spread"), "dimension").limit(CURVE_DIMENSIONS).toPandas()
    )
    dimensions, mean = moments["dimension"].to_numpy(), moments["mean"].to_numpy()
    cell = np.maximum(moments["spread"].to_numpy(), 1e-9) * 4 / (1 << CURVE_BITS)  # the cells span two deviations either way

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(dimensions):
                width = max(int(batch["vector"].map(len).max()), int(dimensions.max()) + 1)
                cells = (as_matrix(batch["vector"], width)[:, dimensions] - mean) // cell + (1 << CURVE_BITS - 1)
                yield batch.assign(place=curve_places(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS))
            else:
                yield batch.assign(place=0)

    ordered = vectors.mapInPandas(place, f"{BLOCK_SCHEMA}, row long, place long").repartitionByRange(
        max(1, -(-count // block_rows)), "place", "id", "row"
    )
    return stored_copy(ordered.select("id", "label", "vector", F.spark_partition_id().alias("block")), "vector-blocks")


def block_boxes(blocks: DataFrame) -> DataFrame:
    """``block`` and, for every dimension, the least and the greatest value in it (``low``, ``high``)."""

    def box(parts: pd.DataFrame) -> pd.DataFrame:
        width = int(parts["low"].map(len).max())
        # A vector that ends early counts as padded with zeros.
        low, high = as_matrix(parts["low"], width), as_matrix(parts["high"], width)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "low": [low.min(axis=0)], "high": [high.max(axis=0)]})

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("block"):
                yield box(pd.DataFrame({"block": rows["block"], "low": rows["vector"], "high": rows["vector"]}))

    schema = "block int, low array<long>, high array<long>"
    parts = blocks.select("block", "vector").mapInPandas(partial, schema)
    return stored_copy(parts.groupBy("block").applyInPandas(box, schema), "block-boxes")


def requests(queries: DataFrame, boxes: DataFrame, first: bool) -> DataFrame:
    """``queries`` with a ``block`` that each has to read, one row for every such block.

    A query looks for scores in any of its ranges ``low[i]`` to ``high[i]``.
    With ``first`` it gets the block that promises the highest scores, whatever
    its ranges (one of every ``PAGE_BLOCKS`` blocks); without, all others whose
    scores can fall into a range.
    """
    pages = max(1, -(-boxes.count() // PAGE_BLOCKS))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    paged = boxes.withColumn("page", F.pmod("block", F.lit(pages))).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    grouped = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))
    )

    def choose(queries: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(boxes):
            return queries.assign(block=0)[:0].drop(columns=["group", "page"])
        width = int(max(queries["vector"].map(len).max(), boxes["low"].map(len).max()))
        points, low, high = (as_matrix(v, width) for v in (queries["vector"], boxes["low"], boxes["high"]))
        above, below = np.maximum(points, 0), np.minimum(points, 0)
        most, least = above @ high.T + below @ low.T, above @ low.T + below @ high.T
        best = np.zeros(most.shape, bool)
        best[np.arange(len(best)), most.argmax(axis=1)] = True
        if first:
            wanted = best
        else:
            wanted = np.zeros(most.shape, bool)
            for i in range(int(queries["low"].map(len).max())):
                from_, to = (np.array([r[i] if i < len(r) else none for r in queries[c]]) for c, none in (("low", 1), ("high", 0)))
                wanted |= (most >= from_[:, None]) & (least <= to[:, None]) & (from_ <= to)[:, None]
            wanted &= ~best
        query, block = np.nonzero(wanted)
        return queries.drop(columns=["group", "page"]).iloc[query].assign(block=boxes["block"].to_numpy()[block])

    return grouped.groupBy("group", "page").cogroup(paged.groupBy("group", "page")).applyInPandas(
        choose, f"{QUERY_SCHEMA}, block int"
    )


def search_blocks(
    blocks: DataFrame, requested: DataFrame, search: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str
) -> DataFrame:
    """What the queries in ``requested`` find in their blocks.

    ``search(block)`` prepares a block and returns the function that answers a
    batch of its queries with rows of ``schema``. A block is held by one task,
    its queries pass through.
    """
    nothing = F.lit(None).cast("array<long>")
    both = (
        blocks.select("block", F.lit(0).alias("side"), "id", "label", "vector", nothing.alias("low"), nothing.alias("high"))
        .unionByName(requested.withColumn("side", F.lit(1)))
    )

    def answer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, find = [], None
        for part in parts:
            queries = part[part["side"] == 1]
            if find is None:
                held.append(part[part["side"] == 0])
            elif len(queries) < len(part):
                raise RuntimeError("a block's vectors must come before its queries")
            if len(queries):
                find = find or search(pd.concat(held, ignore_index=True))
                for start in range(0, len(queries), GROUP_QUERIES):
                    yield find(queries.iloc[start : start + GROUP_QUERIES])

    tasks = max(blocks.agg(F.max("block")).first()[0] or 0, 0) + 1
    dealt = both.repartition(tasks, "block").sortWithinPartitions("block", "side")
    return dealt.groupBy("block").applyInPandas(answer, schema)


def best_of_each(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of every row; equal scores go to the first columns."""
    scores = np.where(allowed, scores, LOWEST)
    if scores.shape[1] > k:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]
