"""The corpus operators applied to whole tables.

Each function takes (spark, tables_dir), the folder with the corpus tables, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import decontamination, embeddings, extraction, language, licenses, quality, sharding, simhash, suffixes, tokens


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    encoded = tokens.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document has."""
    kept = suffixes.without_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    stats = quality.measure(read_table(spark, tables_dir, "documents"))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality.score(stats, quality.fit(stats, labels.select("doc_id", F.col("quality").cast("double").alias("label"))))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of each document, with at most 32 MB of text in a shard."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), limit=32_000_000)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.9."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document states, with the paragraphs that state them."""
    documents = read_table(spark, tables_dir, "documents")
    return licenses.find_licenses(documents, licenses.learn_licenses(documents))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page and its length."""
    articles = extraction.extract_articles(read_table(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))
