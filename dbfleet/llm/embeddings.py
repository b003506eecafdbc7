"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (sign flips and Hadamard transforms) is followed by the nearest signed axis, which is
the hash. Several hashes make a table's bucket. Each vector lives in its own bucket and also visits those of its
next nearest axes. Vectors that meet are compared by their cosine, in double precision.

The number of hashes grows with the logarithm of the rows, so that buckets keep their size, and the number of
tables is chosen so that a pair just at the threshold meets with probability RECALL.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, stored
from .components import connected_components

RECALL, SEED = 0.995, 11
#: Average size of a bucket that the number of hashes aims at, and the size beyond which a bucket is cut into parts.
BUCKET, PART = 500, 8_000
#: Vectors compared at a time.
ROWS = 2048


class Rotations:
    """Hashes for vectors of ``size`` components: ``tables`` of ``hashes`` axes each."""

    def __init__(self, size: int, hashes: int, tables: int):
        self.size, self.hashes, self.tables = 1 << max(1, (size - 1).bit_length()), hashes, tables
        self.signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, hashes, 3, self.size))

    def rotated(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for flip in signs:
            vectors, span = vectors * flip, 1
            while span < self.size:
                pairs = vectors.reshape(-1, self.size // (2 * span), 2, span)
                vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
                vectors, span = vectors.reshape(-1, self.size), 2 * span
            vectors = vectors / np.sqrt(self.size)
        return vectors

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and table: its own bucket, then those with one axis replaced by the next nearest."""
        padded = np.pad(vectors, ((0, 0), (0, self.size - vectors.shape[1])))
        result = np.zeros((len(vectors), self.tables, self.hashes + 1), np.int64)
        for table in range(self.tables):
            for hash_ in range(self.hashes):
                turned = self.rotated(padded, self.signs[table, hash_])
                near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
                values = np.take_along_axis(turned, near, axis=1)
                swap = np.abs(values[:, 1]) > np.abs(values[:, 0])
                near[swap], values[swap] = near[swap][:, ::-1], values[swap][:, ::-1]
                axis = 2 * near + (values < 0)
                result[:, table] = result[:, table] * 2 * self.size + axis[:, :1]
                result[:, table, hash_ + 1] += axis[:, 1] - axis[:, 0]
            result[:, table] = result[:, table] * self.tables + table
        return result


def meet(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether, by table, a vector visits the other's own bucket."""
    return (one == other[:, :, :1]).any(axis=2)


def tables_for(size: int, hashes: int, threshold: float) -> int:
    """Tables that let a pair at the threshold meet with probability RECALL, by trying random pairs."""
    chance, trial = np.random.default_rng(SEED), Rotations(size, hashes, 8)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in chance.normal(size=(2, 1000, size)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = threshold * a + np.sqrt(1 - threshold**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    a, b = trial.buckets(a), trial.buckets(b)
    met = (meet(a, b) | meet(b, a)).mean()
    return max(1, ceil(log(1 - RECALL) / log(1 - min(max(met, 0.01), 0.999))))


def links_within(keys, weights, vectors, buckets, own, visits, table, threshold):
    """Links between ``own`` vectors of a bucket and those that visit it, block by block.

    Yields (keys, number of vectors newly linked to each, a linked key each). A pair that also meets in an earlier
    table, or in this table the other way round, is counted there.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for first in range(0, len(own), ROWS):
        for start in range(0, len(visits), ROWS):
            homes, guests = own[first:first + ROWS], visits[start:start + ROWS]
            cosine = unit[homes] @ unit[guests].T
            a, b = np.nonzero(cosine >= threshold - 1e-9)
            value, a, b = cosine[a, b], homes[a], guests[b]
            close = np.abs(value - threshold) <= 1e-9
            x, y = vectors[a[close]], vectors[b[close]]
            value[close] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            linked = (value >= threshold) & (keys[a] != keys[b])
            a, b = a[linked], b[linked]
            label = np.arange(len(keys))
            while True:
                before = label.copy()
                np.minimum.at(label, a, label[b])
                np.minimum.at(label, b, label[a])
                if (label == before).all():
                    break
            fresh = np.ones(len(a), bool)
            for low in range(0, len(a), 1 << 18):
                i, j = a[low:low + (1 << 18)], b[low:low + (1 << 18)]
                seen = (meet(buckets[i, :table], buckets[j, :table]) | meet(buckets[j, :table], buckets[i, :table])).any(axis=1)
                back = meet(buckets[i, table:table + 1], buckets[j, table:table + 1])[:, 0] & (keys[i] < keys[j])
                fresh[low:low + (1 << 18)] = ~seen & ~back
            counts = np.bincount(a[fresh], weights[b[fresh]], len(keys)) + np.bincount(b[fresh], weights[a[fresh]], len(keys))
            some = np.flatnonzero((counts > 0) | (label != np.arange(len(keys))))
            yield keys[some], counts[some].astype(np.int64), keys[label[some]]


def near_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by their links.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable, itself included) and ``kept`` (whether that is its own). Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without an id, link with nothing. Shorter vectors
    count as padded with zeros. Equal vectors are compared once; equal rows count as one vector. Other columns are
    ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = (F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("v", lambda x: x != 0))
    rows = rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & finite, F.col("v")).alias("v")).withColumn("key", F.xxhash64("v"))
    usable = rows.where("v is not null")
    distinct = stored(usable.groupBy("key", "v").agg(
        F.count_distinct("vec_id").alias("weight"), F.min("vec_id").alias("first_id")), "distinct-vectors")
    count, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    size = size or 1
    hashes = max(1, round(log(max(count, 2) / BUCKET, 4 * size)) + 1) if count > BUCKET else 1
    rotations = Rotations(size, hashes, tables_for(size, hashes, threshold))
    width = rotations.hashes + 1

    def route(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                vectors = np.zeros((len(part), size))
                for i, v in enumerate(part.column("v").to_pylist()):
                    vectors[i, :len(v)] = v
                buckets = rotations.buckets(vectors)
                packed = pa.array([v.tobytes() for v in vectors]), pa.array([b.tobytes() for b in buckets])
                for place in range(rotations.tables * width):
                    table, probe = divmod(place, width)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets[:, table, probe]), pa.array([probe == 0] * len(part)), part.column("key"),
                         part.column("weight"), *packed], ["bucket", "own", "key", "weight", "vector", "buckets"])

    def compare(table):
        keys, weights = (table.column(c).to_numpy() for c in ("key", "weight"))
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(-1, size)
        buckets = np.frombuffer(b"".join(table.column("buckets").to_pylist()), np.int64).reshape(-1, rotations.tables, width)
        own, visits = (np.flatnonzero(table.column(c).to_numpy()) for c in ("is_own", "is_visit"))
        number = table.column("bucket")[0].as_py() % rotations.tables
        found = list(links_within(keys, weights, vectors, buckets, own, visits, number, threshold))
        return pa.table(dict(zip(("a", "n", "b"), map(np.concatenate, zip(*found))))) if found else pa.table(
            {c: pa.array([], pa.int64()) for c in ("a", "n", "b")})

    routed = distinct.select("key", "v", "weight").mapInArrow(
        route, "bucket long, own boolean, key long, weight long, vector binary, buckets binary")
    # A bucket with very many vectors is cut into parts, and each part of its own vectors meets each part of the visitors.
    large = stored(routed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")).where("parts > 1"), "large-buckets")
    part, other, own = F.col("part"), F.col("other"), F.col("own")

    def cell(x, y, is_own, is_visit):
        return F.struct(x.alias("x"), y.alias("y"), is_own.alias("is_own"), is_visit.alias("is_visit"))

    met = F.when(other == part, F.array(cell(part, part, own, F.lit(True)))).otherwise(
        F.array(cell(part, other, own, F.lit(False)), cell(other, part, F.lit(False), F.lit(True))))
    cells = (routed.join(broadcast_if_small(large, F.lit(16)), "bucket", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod("key", F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("bucket", "key", "weight", "vector", "buckets", F.explode(met).alias("cell"))
             .select("*", "cell.*").drop("cell").where("is_own or is_visit"))
    links = stored(cells.groupBy("bucket", "x", "y").applyInArrow(compare, "a long, n long, b long"), "vector-links")

    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    roots = connected_components(links).withColumnRenamed("node", "key")
    members = (distinct.select("key", "weight", "first_id").join(counts, "key", "left").join(roots, "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    others = F.coalesce("n", F.lit(0)) + F.col("weight") - 1
    found = members.join(firsts, "root").select("key", others.alias("n_links"), "component_id")
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (usable.select("vec_id", "key").join(found, "key").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
