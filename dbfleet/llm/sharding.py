"""Deal documents out to shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a row's hash. It starts with one bucket; only a bucket that is too
large is split on another bit, until every bucket fits the limit. Shards so differ in how many bits they use.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, stored

#: Bits that one look at the data can add beyond the average depth of the directory.
SPARE_BITS = 5


def prefix(key: Column, bits: Column | int) -> Column:
    """The leading ``bits`` of a 64-bit hash, as text of zeros and ones."""
    return F.substring(F.lpad(F.bin(key), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def directory(cells: DataFrame, bits: int, limit: int) -> DataFrame:
    """``cell, shard, shard_bytes``: for each cell of the finest level, the shortest prefix whose rows fit the limit.

    Cells that exceed the limit by themselves get a null shard, unless all their rows have one hash.
    """
    levels = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "shard", F.substring("cell", F.lit(1), F.col("depth")))
    sums = levels.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("l"), F.max("high").alias("h"))
    fitting = levels.join(sums, "shard").where((F.col("shard_bytes") <= limit) | (F.col("depth") == bits) & (F.col("l") == F.col("h")))
    best = fitting.groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("best"))
    return cells.join(best, "cell", "left").select("cell", "best.shard", "best.shard_bytes")


def assign_shards(documents: DataFrame, limit: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give every document a shard whose texts have at most ``limit`` bytes together.

    Returns one row per input row: ``doc_id``, the columns named in ``carry`` (none may be a map), ``n_bytes``,
    ``shard`` (the hash bits that its documents share; empty if one shard holds all) and ``shard_bytes``. A text
    that is larger than the limit has a shard to itself. Null texts have no bytes. Equal rows have equal hashes, so
    when they are too many for one shard they are numbered and dealt out evenly, as ``bits-0``, ``bits-1`` and so on.
    """
    names = ["doc_id", *carry]
    rows = documents.select(*names, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                            F.xxhash64("doc_id", "text").alias("key"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits, parts = ceil(log2(total / limit + 1)) + SPARE_BITS, []
    while True:
        bits = min(bits, 64)
        placed = rows.withColumn("cell", prefix(F.col("key"), bits))
        cells = stored(placed.groupBy("cell").agg(
            F.sum("n_bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")), "hash-cells")
        found = stored(directory(cells, bits, limit), "shard-directory")
        placed = placed.join(broadcast_if_small(found, F.lit(2 * bits + 40)), "cell").drop("cell")
        parts.append(placed.where("shard is not null"))
        if found.where("shard is null").isEmpty():
            break
        rows, bits = placed.where("shard is null").drop("shard", "shard_bytes"), bits + SPARE_BITS
    dealt = reduce(DataFrame.unionByName, parts)
    fits = (F.col("shard_bytes") <= limit) | (F.col("n_bytes") == F.col("shard_bytes"))
    # More than a limit's worth of equal rows: count them, and make each row again with its number.
    copies = dealt.where(~fits).groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("n"))
    each = F.greatest(F.floor(F.lit(limit) / F.col("n_bytes")), F.lit(1))
    copies = copies.withColumn("each", each).select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("number"))
    part = F.floor(F.col("number") / F.col("each"))
    copies = copies.withColumn("shard", F.concat_ws("-", "shard", part.cast("string"))).withColumn(
        "shard_bytes", F.least(F.col("each"), F.col("n") - part * F.col("each")) * F.col("n_bytes"))
    return dealt.where(fits).unionByName(copies.select(dealt.columns)).select(*names, "n_bytes", "shard", "shard_bytes")


def write_shards(documents: DataFrame, limit: int, path: str) -> None:
    """Write the documents as one Parquet folder for each shard, ``path/shard=...``; the folder must be new."""
    others = tuple(c for c in documents.columns if c != "doc_id")
    sharded = assign_shards(documents, limit, others).drop("n_bytes", "shard_bytes")
    sharded.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
