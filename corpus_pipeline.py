"""Clean a documents table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on every document that the one before it kept, and returns a
table. All but the last return the columns of ``docs``, whatever else those are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.llm import decontamination, language, simhash, suffixes, tokens
from dbfleet.llm.common import stored
from dbfleet.llm.queries import tokenizer_path
from dbfleet.sources.tables import read_table


def bundled(docs: DataFrame) -> DataFrame:
    """``doc_id, text, rest``: all other columns in one, so that none clashes with a column an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct("doc_id", *others).alias("rest"))


def unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`") for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents to which no language can be given: those without a letter. Texts in several languages stay."""
    labelled = language.identify(bundled(docs), language.learn_languages(docs), carry=("text", "rest"))
    return unbundled(labelled.where(F.col("lang_pred") != language.UNKNOWN), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; of equal rows, one."""
    kept = simhash.near_duplicates(docs, shingle=3, bits=2).where("kept").select(F.col("row_key").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", simhash.row_key()).join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a character that loses a byte goes as a whole."""
    left = suffixes.without_repeats(bundled(docs), length=50, carry=("rest",))
    text = whole = F.col("kept").cast("string")
    # What is left of a cut character becomes U+FFFD and goes; those of the source are written in another way meanwhile.
    for old, new in (("\x01", "\x01a"), ("\ufffd", "\x01b"), (None, None), ("\ufffd", ""), ("\x01b", "\ufffd"), ("\x01a", "\x01")):
        text = F.replace(text, F.lit(old), F.lit(new)) if old else F.make_valid_utf8(text)
    text = F.when(F.col("n_removed") == 0, whole).otherwise(text)
    cut = unbundled(left.withColumn("text", text), docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    found = decontamination.find_passages(bundled(docs), read_table(spark, tables_dir, "benchmark"), carry=("text", "rest"))
    return unbundled(found.where("n_hit = 0"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return tokens.encode_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
