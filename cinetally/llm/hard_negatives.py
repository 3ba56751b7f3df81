"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

An anchor's positives are its best matches of the same label. For each, the
search looks for rows of other labels in a window of scores below the
positive's: close enough to be hard to tell apart, but not so close that they
may be unlabelled positives. The windows decide which blocks of vectors an
anchor has to read (see :mod:`~cinetally.llm.vector_blocks`).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.vector_blocks import (
    BLOCK_ROWS, HIGHEST, LOWEST, as_matrix, best_of_each, block_boxes, curve_blocks, requests, search_blocks, whole_numbers,
)
from cinetally.sources.tables import stored_copy

FOUND_SCHEMA = "anchor_id long, place int, id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the window of scores.

    Components count as ``floor(scale * x)``, so scores (inner products) are
    exact integers. An anchor's positives are its ``positives`` best other rows
    of the same label. Of the rows with other labels whose score is at least
    ``percent[0]`` and at most ``percent[1]`` percent of the positive's, the
    ``negatives`` best are returned: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Equal
    scores go to smaller ids, and fewer candidates give fewer rows.

    ``vectors`` and ``anchors`` have the same columns; labels are whole numbers.
    Rows without an id, a label or a vector, or with a NULL or non-finite
    component, take no part on either side. Shorter vectors count as padded with
    zeros. A repeated row is a candidate each time. Of anchors that share an id,
    the one with the least label and vector counts. Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        named = df.select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
            whole_numbers(F.col(vector_column), scale).alias("vector"),
        )
        return named.dropna()

    def search(allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int, blocks: DataFrame, requested: DataFrame) -> DataFrame:
        def prepare(block: pd.DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
            block = block.sort_values("id")
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            widest = int(block["vector"].map(len).max()) if len(block) else 0

            def find(queries: pd.DataFrame) -> pd.DataFrame:
                width = max(widest, int(queries["vector"].map(len).max()))
                scores = as_matrix(queries["vector"], width) @ as_matrix(block["vector"], width).T
                anchors = queries["id"].to_numpy()
                fits = allowed(queries["label"].to_numpy()[:, None], labels) & (anchors[:, None] != ids)
                found = []
                for place in range(int(queries["low"].map(len).max())):
                    low, high = (np.array([r[place] if place < len(r) else none for r in queries[c]]) for c, none in (("low", 1), ("high", 0)))
                    rows, columns = best_of_each(scores, fits & (scores >= low[:, None]) & (scores <= high[:, None]), k)
                    found.append(pd.DataFrame(
                        {"anchor_id": anchors[rows], "place": place, "id": ids[columns], "score": scores[rows, columns].astype(np.int64)}
                    ))
                return pd.concat(found)

            return find

        return search_blocks(blocks, requested, prepare, FOUND_SCHEMA)

    def best(found: DataFrame, k: int) -> DataFrame:
        ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    def in_two_passes(queries: DataFrame, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
        """The ``k`` best in every range of every query: the first block's results narrow the ranges for the others."""
        near = stored_copy(search(allowed, k, blocks, requests(queries, boxes, first=True)), "first-blocks")
        least = (
            best(near, k).where(F.col("rank") == k)
            .groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("least"))
        )
        raised = F.transform("low", lambda low, place: F.greatest(low, F.try_element_at("least", place)))
        narrowed = queries.join(least, "id", "left").withColumn("low", F.when(F.col("least").isNull(), F.col("low")).otherwise(raised))
        others = requests(stored_copy(narrowed.drop("least"), "narrowed"), boxes, first=False)
        return stored_copy(best(near.unionAll(search(allowed, k, blocks, others)), k), "best-matches")

    blocks = curve_blocks(usable(vectors), block_rows)
    boxes = block_boxes(blocks)
    one_each = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    everything = one_each.select("*", F.array(F.lit(LOWEST)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))
    queries = stored_copy(everything, "anchors")

    matches = in_two_passes(queries, lambda own, other: own == other, positives)
    matches = matches.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Scores s with percent[0] * positive <= 100 * s <= percent[1] * positive.
    from_, to = (F.col("positive_score") * p for p in percent)
    ranges = matches.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", (-F.floor(-from_ / 100)).alias("low"), F.floor(to / 100).alias("high")))).alias("ranges")
    )
    windows = queries.drop("low", "high").join(ranges, "id").select(
        "id", "label", "vector", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high")
    )
    hard = in_two_passes(stored_copy(windows, "windows"), lambda own, other: own != other, negatives)
    return matches.join(hard, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
