"""Find passages of benchmark items in training documents through a positional inverted index.

Every item is cut into phrases (windows of consecutive words). The index stores postings, (term, document,
position), of the training tokens that are the rarest or second rarest word of a phrase. The posting list of a
phrase's rarest word, shifted by the word's offset in the phrase, gives the places where the phrase may start;
the shifted list of the next rarest word is intersected with it. What remains is compared word by word.

Only built-in column functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, broadcast_if_small, stored

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def phrases_of(items: DataFrame, window: int) -> DataFrame:
    """``terms, item_ids``: each distinct window of the items, with the items that hold it.

    An item with fewer words than a window, but not none, is one phrase.
    """
    cut = items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (cut.select("item_id", "w", F.explode(starts).alias("at"))
            .groupBy(F.slice("w", F.col("at"), F.lit(window)).alias("terms"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def keyed(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents with a row key; equal rows share it, and every match is checked on a row's own words."""
    return documents.select("doc_id", "text", *(c for c in carry if c != "text"), F.xxhash64("doc_id", "text").alias("row_key"))


def tokens_of(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``row_key, at, term``: every token of the documents that is one of ``terms``, with its position from 0."""
    small = broadcast_if_small(terms, F.octet_length("term") + 16)
    return (documents.select("row_key", F.posexplode(words(F.col("text"))).alias("at", "term"))
            .join(small, "term", "left_semi"))


def ranked_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases whose words all occur in the documents, with the offsets of their two rarest words."""
    terms = stored(phrases.select(F.explode("terms").alias("term")).distinct(), "phrase-terms")
    counts = tokens_of(documents, terms).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    by_place = (phrases.select(F.xxhash64("terms").alias("phrase"), "terms", "item_ids", F.posexplode("terms").alias("offset", "term"))
                .join(counts, "term", "left"))
    return (by_place.groupBy("phrase", "terms", "item_ids")
            .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")))
                 .alias("rare"))
            .where(F.col("rare")[0]["n"] > 0)
            .select("phrase", "terms", "item_ids", F.col("rare")[0].alias("first"),
                    F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0]).alias("second")))


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Mark the words of each document that lie inside a phrase of any item.

    Returns one row per input row: ``doc_id``, the columns named in ``carry``, ``n_words``, ``n_hit`` (words inside an
    occurring phrase), ``item_ids`` (sorted strings: the items with an occurring phrase) and ``hits`` (start and length of each
    occurrence, in words from 0). Null and empty texts have no words; items without words match nothing; an
    item without an id still marks words. Repeated documents each keep their row, repeated items count once,
    and other columns are ignored.
    """
    keyed_documents = keyed(documents)
    ranked = stored(ranked_phrases(keyed_documents, stored(phrases_of(items, window), "phrases")), "ranked-phrases")
    leading = ranked.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct()
    # Equal rows share their postings, which are kept once.
    index = stored(tokens_of(keyed_documents, leading).distinct(), "postings")

    first = ranked.select("phrase", "terms", "item_ids", F.col("first.term").alias("term"),
                          F.col("first.offset").alias("offset"), "second")
    starts = (index.join(broadcast_if_small(first, F.size("terms") * 16 + F.size("item_ids") * 16 + 64), "term")
              .select("row_key", (F.col("at") - F.col("offset")).alias("start"), "terms", "item_ids",
                      F.col("second.term").alias("term"),
                      (F.col("at") - F.col("offset") + F.col("second.offset")).alias("at")))
    both = starts.join(index, ["row_key", "at", "term"])
    found = stored(both.groupBy("row_key").agg(F.collect_list(F.struct("start", "terms", "item_ids")).alias("found")),
                   "phrase-candidates")

    same = F.filter("found", lambda c: F.slice(F.col("w"), F.greatest(c["start"], F.lit(0)) + 1, F.size(c["terms"]))
                    == c["terms"])
    # Joined by a shuffle at any size: the candidates grow with the documents, so no broadcast of them would last.
    joined = (keyed(documents, carry).join(found, "row_key", "left")
              .select("doc_id", *carry, words(F.col("text")).alias("w"), "found")
              .select("doc_id", *carry, F.size("w").alias("n_words"), F.when(F.col("found").isNotNull(), same).alias("same")))
    hit = F.array_distinct(F.flatten(F.transform("same", lambda c: F.sequence(
        c["start"], c["start"] + F.size(c["terms"]) - 1))))
    return joined.select(
        "doc_id", *carry, F.col("n_words").cast("long"), F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.col("same.item_ids")))), F.array().cast("array<string>"))
        .alias("item_ids"),
        F.coalesce(F.transform("same", lambda c: F.struct(c["start"].alias("start"), F.size(c["terms"]).alias("length"))),
                   F.array().cast("array<struct<start:int,length:int>>")).alias("hits"))


def find_near(documents: DataFrame, items: DataFrame, span: int, window: int = WINDOW) -> DataFrame:
    """Proximity matches: all words of a phrase, in any order, within ``span`` words of its rarest word.

    Returns ``doc_id``, ``at`` (position of the rarest word, from 0), ``terms`` and ``item_ids``, one row per
    match and document row. Nulls, empty texts and repeated rows are treated as in :func:`find_passages`.
    """
    keyed_documents = keyed(documents)
    ranked = stored(ranked_phrases(keyed_documents, stored(phrases_of(items, window), "phrases")), "ranked-phrases")
    index = tokens_of(keyed_documents, ranked.select(F.col("first.term").alias("term")).distinct()).distinct()
    places = (index.join(ranked.withColumn("term", F.col("first.term")), "term")
              .groupBy("row_key").agg(F.collect_list(F.struct("at", "terms", "item_ids")).alias("found")))
    around = F.filter("found", lambda c: F.size(F.array_except(c["terms"], F.slice(
        F.col("w"), F.greatest(c["at"] - span, F.lit(0)) + 1, F.least(c["at"], F.lit(span)) + span + 1))) == 0)
    return (keyed_documents.join(places, "row_key").select("doc_id", words(F.col("text")).alias("w"), "found")
            .select("doc_id", F.inline(around)))
