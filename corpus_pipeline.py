"""From raw documents to packed training batches, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before kept. All but the last return the columns of ``documents``. What a stage
returns is written as a table and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.language import keep_identified, learn_languages
from cinetally.llm.mixing import mix_sources
from cinetally.llm.packing import pack
from cinetally.llm.queries import MIX_LEVELS, MIX_WEIGHTS
from cinetally.llm.repeats import remove_repeats
from cinetally.llm.set_join import near_duplicates
from cinetally.sources.tables import read_table, stored_copy


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; those without letters or unlike every language go."""
    return keep_identified(docs, learn_languages(docs.select("doc_id", "text", "lang")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, NULL last.

    Ids may be missing, repeated, or shared by different texts, so id and text
    together tell documents apart. Of rows equal in both, one stays. Texts
    without words are in no group and all stay. Columns may have any names.
    """
    keys = [F.xxhash64(F.lit(i), "doc_id", "text").alias(f"key{i}") for i in range(2)]
    keyed = docs.select(F.struct("*").alias("doc"), *keys)
    texts = keyed.select(F.col("key0").alias("id"), F.col("doc.text").alias("text"))
    groups = near_duplicates(texts, id_column="id").where("n_shingles > 0").select(F.col("id").alias("key0"), "component_id").distinct()
    rows = keyed.groupBy("key0", "key1", F.col("doc.doc_id").alias("doc_id")).agg(F.count("*").alias("copies"))
    members = stored_copy(groups.join(rows, "key0"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key0", "key1")
    chosen = stored_copy(members.groupBy("component_id").agg(F.min_by(F.struct("key0", "key1"), order).alias("key")).select("key.*"), "chosen-rows")
    both = ["key0", "key1"]
    # Only rows that go or have copies are listed. Of a listed text one row stays, so the documents move once.
    listed = members.join(chosen.withColumn("stays", F.lit(True)), both, "left").where("stays IS NULL OR copies > 1")
    listed = stored_copy(listed.select(*both, F.coalesce("stays", F.lit(False)).alias("stays")), "listed-rows")
    kept = keyed.join(listed, both, "left").where("stays IS NULL OR stays")
    turn = F.when(F.col("stays").isNull(), F.monotonically_increasing_id()).otherwise(-1)
    return kept.withColumn("turn", turn).dropDuplicates([*both, "turn"]).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the passages that occur more than once."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in their target proportions, each at most once, as repeats have just been removed."""
    return mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, max_epochs=1)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their texts, placed in batches of similar length."""
    return pack(docs, with_text=True)


STAGES = [
    ("language identification", identified),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
