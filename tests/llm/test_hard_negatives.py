"""Hard negatives and vector blocks against a plain search over all rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.llm.hard_negatives import mine_hard_negatives
from cinetally.llm.vector_blocks import best_of_each, curve_places

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row string, block string"  # the last three clash with inner names


def by_all_rows(rows, anchor_ids, positives=5, negatives=10, percent=(30, 90)):
    """Every anchor compared with every usable row."""
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in usable), default=0)
    whole = [(r[0], [int(np.floor(256 * float(np.float32(x)))) for x in r[1]] + [0] * (width - len(r[1])), r[2]) for r in usable]
    found = []
    for anchor in {r[0]: min((x[2], x[1]) for x in whole if x[0] == r[0]) for r in whole if r[0] in anchor_ids}.items():
        number, (label, vector) = anchor
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, other, own in whole if i != number)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and percent[0] * -score <= 100 * -s[0] <= percent[1] * -score]
            found += [(number, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near[:negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters: many equal ones, a short one, repeated ids, NULLs and non-finite values."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.6) for c in centres[i % 5]], (i + (i % 11 == 0)) % 5) for i in range(240)]
    rows += [(1000 + i, [0.5] * 6, i % 3) for i in range(90)]
    rows += [(20, [0.1] * 6, 4), (5000, [1.0, 2.0], 1), (5001, None, 1), (5002, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += [(5003, [None] + [1.0] * 5, 1), (5004, [float("nan")] * 6, 1), (5005, [float("inf")] * 6, 2), (5006, [], 2), (40, *rows[40][1:])]
    return [(*r, "x", "y", "z") for r in rows]


@pytest.mark.parametrize("block_rows", [25, 100000])
def test_hard_negatives_match_a_search_over_all_rows(spark, rows, block_rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 20 = 0"), block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 20 == 0}
    assert sorted(tuple(r) for r in found.collect()) == by_all_rows(rows, anchors)


def test_no_vectors_or_no_anchors_give_no_rows(spark, rows):
    vectors = spark.createDataFrame(rows[:30], SCHEMA)
    assert mine_hard_negatives(vectors.where("false"), vectors).count() == 0
    assert mine_hard_negatives(vectors, vectors.where("false")).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dimensions, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = curve_places(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_best_of_each_breaks_ties_by_column():
    scores = np.array([[3, 5, 5, 5, 1], [2, 2, 2, 2, 2]])
    allowed = np.array([[True, True, False, True, True], [False, False, False, True, False]])
    rows, columns = best_of_each(scores, allowed, 2)
    assert list(zip(rows, columns)) == [(0, 1), (0, 3), (1, 3)]
