"""Allow and block urls by rules on their host and path, found through hashes.

Each url is written out as the shorter expressions that a rule could have: its last one, two ... host labels, each
with the start of its path. Only lengths that some rule has are tried. Expressions and rules meet on the first four
bytes of their SHA-256 digest; the whole digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, broadcast_if_small

#: Hexadecimal digits of a digest on which urls and rules are joined.
PREFIX = 8
#: After the scheme: the host, then the path up to the query or fragment.
LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\0", host, path).cast("binary"), 256)


def n_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def last_labels(host: Column, n: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n)


def expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Digests of the url's host suffixes and path starts, for each (labels, characters) that fits into it."""
    labels, lengths = ([s[i] for s in shapes] for i in (0, 1))
    pairs = F.arrays_zip(F.lit(labels).alias("labels"), F.lit(lengths).alias("chars"))
    fitting = F.filter(pairs, lambda s: (s["labels"] <= n_labels(host)) & (s["chars"] <= F.char_length(path)))
    return F.transform(fitting, lambda s: digest(last_labels(host, s["labels"]), F.substring(path, F.lit(1), s["chars"])))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the rule for each row's ``url``: returns ``page_id, host, path, rule, verdict``, one row per input row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains where the url's path starts with the rule's. The longest fitting rule wins, host and path counted
    together, then the one with the longer host; ``block`` wins between equal ones. ``rule`` is its host and path.
    Where none fits, ``rule`` is null and ``verdict`` is ``default``.

    The host has A-Z lower-cased; a url that is null or has no ``://`` has an empty host and path. Rules with a null
    or empty host or a null verdict are left out; a null path is an empty one. Other columns are ignored.

    Each row keeps a number from its place in the input, which holds for tables read from files. Its expressions are
    put together again before the shuffle, so a frequent url or host makes no task larger.
    """
    rules = (rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .where("rule_host != '' and verdict is not null")
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict")))
    # One pair for each number of labels and path length among the rules, however many rules there are.
    shapes = [tuple(r) for r in rules.select(n_labels(F.col("rule_host")), F.char_length("rule_path")).distinct().collect()]
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        ascii_lower(F.coalesce(F.regexp_extract("url", LOCATION, 1), F.lit(""))).alias("host"),
                        F.coalesce(F.regexp_extract("url", LOCATION, 2), F.lit("")).alias("path"))
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    length = F.char_length("rule_host") + F.char_length("rule_path")
    listed = rules.select(
        digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.struct(length.alias("length"), F.char_length("rule_host").alias("host_length"),
                 F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")).alias("found"))
    listed = listed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX))
    tried = urls.withColumn("digest", F.explode_outer(expressions(F.col("host"), F.col("path"), shapes)))
    met = tried.withColumn("prefix", F.substring("digest", 1, PREFIX)).join(
        broadcast_if_small(listed, F.length("found.rule") + 120), "prefix", "left")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(confirmed).alias("found"))
    return best.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
