"""Near-duplicate documents by SimHash fingerprints, searched in a vantage-point tree.

A tree node holds a vantage fingerprint and a radius; fingerprints within the radius go to one side, the rest
to the other. The leaves are the shards of the search. If two fingerprints differ in at most k bits, some
fingerprint between them differs from either in at most k/2 bits, rounded up. So a fingerprint goes to every
shard whose region comes within that margin of it (by the triangle inequality), and each linked pair meets in
at least one shard. The search is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components

SEED = 42
#: Fingerprints that the tree is fitted on, at most about so many; every fingerprint is routed through it.
FITTED = 20_000
#: Distinct fingerprints that a shard should hold, as far as distances tell them apart.
SHARD_SIZE = 4_000
#: Shards are searched by smaller trees down to blocks of this size, which are compared in full.
BLOCK = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits that are set in over half of the XXH64 hashes of the text's word shingles, repeats included."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def row_key() -> Column:
    """Tells rows of a documents table apart by id and text."""
    return F.xxhash64("doc_id", "text")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (a signed 64-bit number) of every whole text; equal rows share their key."""

    def digest(batches):
        for batch in batches:
            found = [fingerprint(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(found, pa.int64())],
                                             ["doc_id", "row_key", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
            .mapInArrow(digest, "doc_id long, row_key long, fingerprint long"))


def grow(points: np.ndarray, capacity: float, chance: np.random.Generator):
    """A vantage-point tree over ``points``: None for a leaf, else (vantage, radius, inside, outside)."""
    if len(points) <= capacity:
        return None
    best = None
    for vantage in chance.choice(points, 8):
        near = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=66)) / len(points)
        for radius in np.flatnonzero((near[:64] >= 0.2) & (near[:64] <= 0.8)):
            # Few points near the border and even halves mean few copies.
            cost = near[radius + 1] - (near[radius - 1] if radius else 0) + abs(near[radius] - 0.5) / 4
            if best is None or cost < best[0]:
                best = cost, vantage, int(radius)
    if best is None:
        return None  # the points are too much alike to be told apart by distance
    _, vantage, radius = best
    inside = np.bitwise_count(points ^ vantage) <= radius
    return vantage, radius, grow(points[inside], capacity, chance), grow(points[~inside], capacity, chance)


def routed(tree, points: np.ndarray, margin: int, at: int = 1):
    """(leaf number, points) for every leaf whose region comes within ``margin`` of some points."""
    if tree is None or not len(points):
        yield at, points
        return
    vantage, radius, inside, outside = tree
    distance = np.bitwise_count(points ^ vantage).astype(int)
    yield from routed(inside, points[distance <= radius + margin], margin, 2 * at)
    yield from routed(outside, points[distance > radius - margin], margin, 2 * at + 1)


def linked(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point with the first point of its group, for the groups that links form in every block of a shard."""
    tree = grow(points, BLOCK, np.random.default_rng(0))
    pairs = []
    for _, block in routed(tree, points, -(-bits // 2)):
        labels = np.arange(len(block))
        while len(block):
            least = np.concatenate([np.where(np.bitwise_count(rows[:, None] ^ block) <= bits, labels, len(block)).min(axis=1)
                                    for rows in np.array_split(block, -(-len(block) // BLOCK))])
            least = least[least]
            if (least == labels).all():
                break
            labels = least
        pairs.append((block, block[labels]))
    a, b = map(np.concatenate, zip(*pairs))
    return a[a != b], b[a != b]


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ``doc_id`` reachable,
    itself included), ``row_key`` (see :func:`row_key`) and ``kept``, true for the one row that stands for its group
    and for rows equal to it. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows each keep their row. Rows without a ``doc_id`` take part; a group in which no row has
    one has a null ``component_id``. Other columns are ignored.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    distinct = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    count = distinct.count()
    every = max(1, count // FITTED)
    sample = np.array([r[0] for r in distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0)
                      .select("fingerprint").collect()], dtype=np.int64).view(np.uint64)
    tree = grow(np.sort(sample), SHARD_SIZE / every, np.random.default_rng(0))

    def route(batches):
        for batch in batches:
            points = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, part in routed(tree, points, -(-bits // 2)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), leaf), pa.int64()), pa.array(part.view(np.int64))], ["shard", "fingerprint"])

    def search(table):
        a, b = linked(np.sort(table.column("fingerprint").to_numpy().view(np.uint64)), bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = (distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long")
             .groupBy("shard").applyInArrow(search, "a long, b long"))
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = members.groupBy("root").agg(F.min("first").alias("group_first"))
    return (prints.join(members.join(firsts, "root").select("fingerprint", "group_first"), "fingerprint")
            .select("doc_id", "fingerprint", F.col("group_first.doc_id").alias("component_id"), "row_key",
                    (F.col("row_key") == F.col("group_first.row_key")).alias("kept")))
