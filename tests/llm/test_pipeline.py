"""Stages of the corpus pipeline on small rows that the tests build."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def test_one_row_stays_of_every_group_of_near_duplicates(spark):
    """Made-up texts: repeated rows, NULL ids, an id with two texts, and texts without words."""
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " more"), (None, text("a"))]
    rows += [(None, text("b")), (None, text("b")), (None, text("c"))]
    rows += [(3, text("d")), (4, text("d") + " more"), (4, text("e"))]
    rows += [(5, ""), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "7 AS key0", "8 AS id", "9 AS component_id", "doc_id AS doc")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (4, text("e")), (5, ""), (5, ""), (None, None)]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)
    left = corpus_pipeline.without_repeated_passages(spark, kept, "").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter(expected)


# Columns that the stages use inside, as extra columns of the input.
EXTRA = [f"{i} AS {name}" for i, name in enumerate(["id", "tokens", "words", "start", "bucket", "budget", "capacity", "weight", "domain", "epoch"])]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts of 1 to 90 words; half of them in one source, some without a label, one row twice."""
    rows = []
    for i in range(300):
        text = " ".join(f"w{i}x{j}" for j in range(1 + i % 90))
        rows.append((i, text, ["en", "de", "fr", "es", None, "xx"][i % 6], "hot" if i % 2 else f"s{i % 5}", len(text)))
    return documents(spark, rows + rows[:1] + [(None, None, None, None, None), (900, "", "en", "hot", 0)])


def test_mixing_takes_each_row_at_most_once_and_as_it_is(spark, labelled):
    docs = labelled.selectExpr("*", *EXTRA)
    mixed = corpus_pipeline.mixed_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    given, taken = (Counter(map(tuple, df.collect())) for df in (docs, mixed))
    assert taken and not taken - given
    assert corpus_pipeline.mixed_to_weights(spark, docs.limit(0), "").collect() == []


def test_packed_pieces_join_up_to_the_whole_texts(spark, labelled):
    docs = labelled.where("doc_id > 0 OR doc_id IS NULL").selectExpr("*", *EXTRA[1:])
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    found = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.n_tokens == len(r.text.split()) <= r.bucket_length
        found[r.doc_id] = " ".join(filter(None, [found.get(r.doc_id), r.text]))
    assert found == {r.doc_id: r.text for r in docs.collect() if r.text}


def test_empty_table_passes_through_packing(spark, labelled):
    assert corpus_pipeline.packed(spark, labelled.limit(0), "").collect() == []
