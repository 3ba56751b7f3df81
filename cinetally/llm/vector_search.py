"""Exact top-k search by inner product, with one KD-tree per shard of vectors.

A tree splits its vectors at the median of the widest dimension until few are
left, and keeps the tight bounding box of every node. The inner product of a
query with any vector in a box is at most the sum, over the dimensions, of the
larger product with the box's two sides. Nodes are visited best bound first
until no open bound reaches the query's k-th best score.

Shards are blocks of near neighbours (see :mod:`~cinetally.llm.vector_blocks`).
Every query first searches the shard that promises most. The k-th score found
there goes along to the other shards, and only to those whose root box can reach
it. A shard's tree is built once, whatever the number of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.vector_blocks import HIGHEST, LOWEST, as_matrix, block_boxes, curve_blocks, requests, search_blocks, whole_numbers
from cinetally.sources.tables import stored_copy

SHARD_ROWS = 8192
LEAF_ROWS = 128

RESULT_SCHEMA = "query_id long, vec_id long, score long"


class BoxTree:
    """A KD-tree over rows of a matrix; every node has the bounding box of its rows."""

    def __init__(self, matrix: np.ndarray):
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(np.arange(len(matrix)), None)]
        while waiting:
            rows, parent = waiting.pop()
            if parent is not None:
                self.children[parent] = (*self.children[parent], len(self.rows))
            part = matrix[rows]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            widest = int(np.argmax(high[-1] - low[-1]))
            leaf = len(rows) <= LEAF_ROWS or low[-1][widest] == high[-1][widest]
            self.children.append(None if leaf else ())
            if not leaf:
                order = np.argpartition(part[:, widest], len(rows) // 2)
                for half in (order[: len(rows) // 2], order[len(rows) // 2 :]):
                    waiting.append((rows[half], len(self.rows)))
            self.rows.append(rows)
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query (row) and node (column), the most that an inner product can be."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search_shard(vectors: pd.DataFrame, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the best ``k`` vectors of one shard for each of its queries, but none below ``low``.

    Equal scores go to smaller ids. A query never finds its own id.
    """
    vectors = vectors.sort_values("id")
    width = int(vectors["vector"].map(len).max()) if len(vectors) else 0
    ids, matrix = vectors["id"].to_numpy(), as_matrix(vectors["vector"], width)
    tree = BoxTree(matrix) if len(vectors) else None

    def find(queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        # What a query has beyond the shard's longest vector meets zeros only.
        points = as_matrix(queries["vector"], max(width, int(queries["vector"].map(len).max())))[:, :width]
        bounds = tree.bounds(points) if tree else []
        for query_id, point, bound, (least,) in zip(queries["id"], points, bounds, queries["low"]):
            best: list[tuple[int, int]] = []  # (score, -id), the worst first
            open_nodes = [(-bound[0], 0)]
            while open_nodes and -open_nodes[0][0] >= max(least, best[0][0] if len(best) == k else least):
                node = heapq.heappop(open_nodes)[1]
                if tree.children[node]:
                    for child in tree.children[node]:
                        heapq.heappush(open_nodes, (-bound[child], child))
                    continue
                rows = tree.rows[node]
                scores = matrix[rows] @ point
                limit = max(least, best[0][0] if len(best) == k else least)
                for row in np.flatnonzero(scores >= limit):
                    item = (int(scores[row]), -int(ids[rows[row]]))
                    if -item[1] == query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)
            found += [(query_id, -negative, score) for score, negative in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return find


def top_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to smaller ids, and fewer candidates give fewer rows. A query's
    own id is no candidate. Vectors that are NULL or hold a NULL or non-finite
    component or have no id take no part on either side; shorter vectors count as
    padded with zeros. A repeated row is a candidate each time, and a query once.
    Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        named = df.select(
            F.col(id_column).cast("long").alias("id"), F.lit(0).cast("long").alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector")
        )
        return named.dropna()

    shards = curve_blocks(usable(vectors), shard_rows)
    boxes = block_boxes(shards)
    queries = stored_copy(usable(queries).distinct(), "search-queries")
    any_score = queries.select("*", F.array(F.lit(LOWEST)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))

    def search(requested: DataFrame) -> DataFrame:
        return search_blocks(shards, requested, lambda shard: search_shard(shard, k), RESULT_SCHEMA)

    def best(found: DataFrame) -> DataFrame:
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    first = stored_copy(search(requests(any_score, boxes, first=True)), "first-shard")
    # A query that found k candidates needs no others below the worst of them.
    least = best(first).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.array("score").alias("least"))
    narrowed = any_score.join(least, "id", "left").withColumn("low", F.coalesce("least", "low")).drop("least")
    others = search(requests(stored_copy(narrowed, "narrowed-queries"), boxes, first=False))
    return best(first.unionAll(others)).select("query_id", "rank", "vec_id", "score")
