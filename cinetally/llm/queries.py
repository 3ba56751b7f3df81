"""The operators applied to whole tables of a folder: each takes (spark, folder).

Every job reads the full table and returns one compact row per input row or
per result, so results can be compared between runs; the operators themselves
also return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.fingerprints import fingerprint_texts
from cinetally.llm.language import identify_languages, learn_languages
from cinetally.llm.licenses import scan_licenses
from cinetally.llm.mixing import mix_sources
from cinetally.llm.packing import pack, word_count
from cinetally.llm.repeats import summarize_repeats
from cinetally.llm.resampling import resample
from cinetally.llm.set_join import near_duplicates
from cinetally.llm.token_alignment import TokenizerPair, align_texts, count_pairs, score_alignments
from cinetally.llm.url_filter import copied_addresses, judge_urls
from cinetally.llm.vector_search import top_by_inner_product
from cinetally.llm.warc import read_archives, write_archives
from cinetally.sources.files import fresh_scratch_path
from cinetally.sources.tables import read_table


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with their places and labels."""
    return scan_licenses(read_table(spark, folder, "documents", "doc_id", "text"))


def held_out() -> F.Column:
    """Whether a document is kept from learning: one in four, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three in four of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


#: The tree that a training mix is weighted by, from the top down. All texts without one of the weighted languages,
#: unlabelled ones included, share one weight, so that they cannot displace the others however many they are.
MIX_LEVELS = {
    "domain": "CASE WHEN length(text) <= 1000 THEN 'notes' WHEN length(text) <= 10000 THEN 'articles' ELSE 'books' END",
    "lang": "CASE WHEN lang IN ('en', 'de', 'fr', 'es') THEN lang ELSE 'other' END",
    "source": "source",
}
MIX_WEIGHTS = {
    "domain": {"notes": 0.1, "articles": 0.6, "books": 0.3},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "other": 0.05},
}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix weighted by length class, language and source."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, epoch_column="epoch")
    return mixed.select("doc_id", "lang", "source", "epoch", word_count(F.col("text")).alias("n_tokens"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in pieces, length buckets and batches."""
    return pack(read_table(spark, folder, "documents", "doc_id", "text"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to good, harmless ones, and whether it is sampled."""
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return resample(read_table(spark, folder, "documents", "doc_id", "text"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return top_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, without their payloads."""
    archives = fresh_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages", "page_id", "url", "html"), archives)
    return read_archives(spark, archives).drop("url", "payload")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return fingerprint_texts(read_table(spark, folder, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages that occur more than once."""
    return summarize_repeats(read_table(spark, folder, "documents", "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document; their files are in ``tokenizers`` (``TOKENIZER_DIR`` if not given)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.load(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    aligned = align_texts(read_table(spark, folder, "documents", "doc_id", "text"), pair)
    return score_alignments(aligned, count_pairs(aligned, pair), pair).drop("groups")


#: Which sites and languages a crawl keeps.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl keeps by their address: by rules, and otherwise unless the address only holds copies."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules, copied_addresses(pages)).select("page_id", "host", "path", "rule", "verdict")
