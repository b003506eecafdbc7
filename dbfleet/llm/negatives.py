"""Mine hard negatives by exact inner-product search through cover trees.

A component is added to each candidate so that all get the same length. The distance from a query then depends on the
inner product alone, and a node that covers its candidates within a radius bounds their scores from both sides.

The candidates are dealt among centres taken from a bounded sample. This is the top of the tree; each centre's
candidates form a shard, and a task builds the levels below it. A query goes to the shards whose bounds meet its
window of wanted scores. There the node with the highest bound comes first, nodes outside the window are skipped, and
the vectors of a leaf are compared exactly. The best scores within the sample narrow each window from the start.
"""

from __future__ import annotations

import heapq
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored

#: Candidates read by the driver to choose centres and first bounds. They only save work: every row is searched.
SAMPLE = 2_048
#: Memory for the vectors of one shard; larger ones are cut into parts.
SHARD_BYTES = 64 << 20
#: Children of a node, vectors compared at once, and queries searched together.
BRANCHES, LEAF, QUERIES = 16, 512, 1_024
PARTS = 1 << 20
FOUND = "query long, place int, vec_id long, score double"


def bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each query with anything within a radius of a centre; all centres are equally long."""
    own, length = (queries**2).sum(axis=1)[:, None], (centres[0]**2).sum()
    scores = queries @ centres[:, :-1].T
    distance = np.sqrt(np.maximum(own + length - 2 * scores, 0))
    slack = 1e-9 * (own + length)
    reach = np.sqrt(own) * radii
    near, far = np.maximum(distance - radii, 0)**2, (distance + radii)**2
    return (np.maximum(scores - reach, (own + length - far) / 2) - slack, np.minimum(scores + reach, (own + length - near) / 2) + slack)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, which makes the square of each length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))])


def spread(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose ``count`` centres; returns their rows, each point's nearest one and its distance.

    Each new centre is the point farthest from those before it, or, every other time, one from the middle of the
    distances, so that a few remote points don't take all centres.
    """
    chosen, nearest = [0], np.zeros(len(points), np.int64)
    distance = ((points - points[0])**2).sum(axis=1)
    while len(chosen) < count and distance.any():
        pick = distance.argmax() if len(chosen) % 2 else np.argpartition(distance, len(distance) // 2)[len(distance) // 2]
        if distance[pick] == 0:
            pick = distance.argmax()
        to_new = ((points - points[pick])**2).sum(axis=1)
        closer = to_new < distance
        nearest[closer], distance[closer] = len(chosen), to_new[closer]
        chosen.append(pick)
    return np.array(chosen), nearest, np.sqrt(distance)


class CoverTree:
    """Nested nodes over the vectors of one shard, each with a centre, a covering radius and the rows it covers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float):
        self.children, self.centres, self.radii, self.spans = [], [], [], []
        points, order = lengthened(vectors, longest), np.arange(len(ids))
        self.add(points[0], np.inf, 0, len(ids))
        todo = [0]
        while todo:
            node = todo.pop()
            start, end = self.spans[node]
            if end - start <= LEAF or self.radii[node] == 0:
                continue
            rows = order[start:end].copy()
            chosen, nearest, distance = spread(points[rows], BRANCHES)
            order[start:end] = rows[np.argsort(nearest, kind="stable")]
            for child, size in enumerate(np.bincount(nearest)):
                self.children[node].append(self.add(points[rows[chosen[child]]], distance[nearest == child].max(), start, start + size))
                start += size
            todo += self.children[node]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def add(self, centre, radius, start, end) -> int:
        self.children.append([])
        self.centres.append(centre)
        self.radii.append(radius)
        self.spans.append((start, end))
        return len(self.spans) - 1

    def search(self, ids, labels, vectors, low, high, same_label: bool, best: int):
        """The ``best`` rows for each query and window: (query number, window number, id, score) arrays.

        ``low`` and ``high`` hold each query's windows of a hundred times the score; NaN marks an unused one.
        """
        low, high = np.where(np.isnan(low), np.inf, low), np.where(np.isnan(high), -np.inf, high)
        windows, last_id = low.shape[1], np.full(low.shape, np.iinfo(np.int64).max)
        held = [np.empty(0, t) for t in (np.int64, np.float64, np.int64)]
        heap = [(-np.inf, 0, np.arange(len(ids)), np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf))]
        while heap:
            _, node, queries, least, most = heapq.heappop(heap)
            # Results found since the node was put on the heap may have narrowed the windows.
            queries = queries[((100 * most >= low[queries]) & (100 * least <= high[queries])).any(axis=1)]
            if not len(queries):
                continue
            below = self.children[node]
            if below:
                least, most = bounds(vectors[queries], self.centres[below], self.radii[below])
                for i, child in enumerate(below):
                    heapq.heappush(heap, (-most[:, i].max(), child, queries, least[:, [i]], most[:, [i]]))
                continue
            start, end = self.spans[node]
            for first in range(start, end, LEAF):
                rows = slice(first, min(first + LEAF, end))
                scores = vectors[queries] @ self.vectors[rows].T
                wanted = ((self.labels[rows] == labels[queries, None]) == same_label) & (self.ids[rows] != ids[queries, None])
                wanted &= (100 * scores >= low[queries].min(axis=1)[:, None]) & (100 * scores <= high[queries].max(axis=1)[:, None])
                i, j = np.nonzero(wanted)
                score, found, i = scores[i, j], self.ids[rows][j], queries[i]
                new = []
                for place in range(windows):
                    inside = (100 * score <= high[i, place]) & ((100 * score > low[i, place])
                                                                | ((100 * score == low[i, place]) & (found < last_id[i, place])))
                    new.append((i[inside] * windows + place, score[inside], found[inside]))
                if not any(len(n[0]) for n in new):
                    continue
                key, score, found = (np.concatenate([h, *n]) for h, n in zip(held, zip(*new)))
                order = np.lexsort((found, -score, key))
                key, score, found = key[order], score[order], found[order]
                rank = np.arange(len(key)) - np.searchsorted(key, key)
                full = rank == best - 1
                low.flat[key[full]], last_id.flat[key[full]] = 100 * score[full], found[full]
                held = [column[rank < best] for column in (key, score, found)]
        return held[0] // windows, held[0] % windows, held[2], held[1]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nested(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.reshape(-1)))


class Shards:
    """The top of the tree: centres, the rows of the sample and, once all rows are dealt, each shard's radius and parts."""

    def __init__(self, sample: list, count: int, size: int, longest: float):
        self.size, self.longest = size, longest
        self.ids, self.labels = (np.array([r[c] for r in sample]) for c in ("vec_id", "label"))
        self.vectors = np.array([r["v"] for r in sample], np.float64)
        self.rows = max(LEAF, min(SHARD_BYTES // (8 * size), max(8 * LEAF, isqrt(1_000 * count))))
        points = lengthened(self.vectors, longest)
        self.centres = points[spread(points, ceil(count / self.rows))[0]]

    def deal(self, batches):
        """Adds each row's shard and its distance from the centre."""
        for batch in batches:
            for start in range(0, batch.num_rows, 4 * LEAF):
                part = batch.slice(start, 4 * LEAF)
                points = lengthened(matrix(part.column("v"), self.size), self.longest)
                shard = (points @ self.centres.T).argmax(axis=1)
                distance = np.sqrt(((points - self.centres[shard])**2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shard), pa.array(distance)], [*part.schema.names, "shard", "distance"])

    def measured(self, shards: list) -> Shards:
        self.radii, self.parts = np.zeros(len(self.centres)), np.zeros(len(self.centres), np.int64)
        for r in shards:
            self.radii[r["shard"]], self.parts[r["shard"]] = r["radius"] * (1 + 1e-9) + 1e-9, ceil(r["n"] / self.rows)
        return self

    def route(self, same_label: bool, best: int):
        """Sends each query, with its narrowed windows, to every part of the shards that can hold a result."""

        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, QUERIES):
                    part = batch.slice(start, QUERIES)
                    ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                    vectors = matrix(part.column("v"), self.size)
                    low, high = (np.array(part.column(c).to_pylist(), np.float64) for c in ("low", "high"))
                    scores = 100 * (vectors @ self.vectors.T)
                    scores[((self.labels == labels[:, None]) != same_label) | (self.ids == ids[:, None])] = -np.inf
                    for place in range(low.shape[1]):
                        inside = np.where((scores >= low[:, [place]]) & (scores <= high[:, [place]]), scores, -np.inf)
                        if inside.shape[1] >= best:
                            low[:, place] = np.maximum(low[:, place], np.partition(inside, -best, axis=1)[:, -best])
                    least, most = bounds(vectors, self.centres, self.radii)
                    meets = ((100 * most[:, :, None] >= low[:, None]) & (100 * least[:, :, None] <= high[:, None])).any(axis=2)
                    query, shard = np.nonzero(meets & (self.parts > 0))
                    parts = self.parts[shard]
                    unit = np.repeat(shard * PARTS - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                    rows = pa.array(np.repeat(query, parts))
                    sent = [part.column(c).take(rows) for c in ("vec_id", "label", "v")] + [nested(x).take(rows) for x in (low, high)]
                    yield pa.RecordBatch.from_arrays([pa.array(unit), *sent], ["unit", "vec_id", "label", "v", "low", "high"])

        return run

    def search(self, same_label: bool, best: int):
        """Searches sorted shards: a shard's candidates come first and make its tree, then its queries pass by."""

        def answers(tree, queries):
            ids, labels = (queries.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            low, high = (np.array(queries.column(c).to_pylist(), np.float64) for c in ("low", "high"))
            query, place, found, score = tree.search(ids, labels, matrix(queries.column("v"), self.size), low, high, same_label, best)
            return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(place.astype(np.int32)), pa.array(found), pa.array(score)],
                                              ["query", "place", "vec_id", "score"])

        def run(batches):
            unit, kept, tree = None, [], None
            for batch in batches:
                units, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "asks"))
                cuts = [0, *(np.flatnonzero((units[1:] != units[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(units)]
                for start, end in zip(cuts, cuts[1:]):
                    if start == end:
                        continue
                    part = batch.slice(start, end - start)
                    if units[start] != unit:
                        unit, kept, tree = units[start], [], None
                    if not asks[start]:
                        kept.append([*(part.column(c).to_numpy(zero_copy_only=False).copy() for c in ("vec_id", "label")),
                                     matrix(part.column("v"), self.size)])
                        continue
                    if kept:
                        columns = [np.concatenate(c) for c in zip(*kept)]
                        kept, tree = [], CoverTree(*columns, self.longest)
                    for first in range(0, part.num_rows if tree else 0, QUERIES):
                        yield answers(tree, part.slice(first, QUERIES))

        return run


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows that take part, as ``vec_id, label, v``."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("v") > 0))


def ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that score a little less.

    A score is the inner product with the anchor, in double precision; higher scores come first, equal ones by
    ``vec_id``. The anchor's first ``positives`` other rows of its label are its positives. A negative scores from
    ``low`` to ``high`` percent of the positive; the first ``negatives`` of them are returned, or all if fewer, as
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. ``is_anchor`` is a condition on
    ``vec_id``, ``label`` and ``v``, the vector.

    Rows with a null ``vec_id`` or ``label``, or a vector that is null, empty or holds a null or non-finite
    component, take no part. Shorter vectors count as padded with zeros. Repeated rows are found once each, but are
    one anchor; an anchor is never its own partner. Other columns are ignored. An empty table gives an empty result.
    """
    rows = usable(embeddings)
    squares = F.aggregate("v", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))
    count, size, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(squares)).first()
    vector = rows.schema["v"].dataType
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast(vector.elementType), F.lit(size or 0) - F.size("v"))))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score double, negative_score double")
    shards = Shards(sample, count, size, longest)
    row = f"vec_id long, label long, v {vector.simpleString()}"
    dealt = stored(rows.mapInArrow(shards.deal, f"{row}, shard long, distance double"), "dealt-vectors")
    shards.measured(dealt.groupBy("shard").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect())
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(shards.parts.tolist()), F.col("shard").cast("int")))
    windows = "low array<double>, high array<double>"
    nothing = F.lit(None).cast("array<double>")
    candidates = dealt.select((F.col("shard") * PARTS + part).alias("unit"), F.lit(False).alias("asks"), "vec_id", "label", "v",
                              nothing.alias("low"), nothing.alias("high"))

    def search(asked: DataFrame, same_label: bool, best: int) -> DataFrame:
        sent = asked.mapInArrow(shards.route(same_label, best), f"unit long, {row}, {windows}").withColumn("asks", F.lit(True))
        units = candidates.unionByName(sent).repartition("unit").sortWithinPartitions("unit", "asks")
        return ranked(units.mapInArrow(shards.search(same_label, best), FOUND), best)

    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.label", "a.v")
    everything = [F.array(F.lit(x)).alias(c) for c, x in (("low", float("-inf")), ("high", float("inf")))]
    near = stored(search(anchors.select("*", *everything), True, positives).select(
        "query", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def window(percent: int) -> Column:
        found = F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"] * percent)
        return F.concat(found, F.array_repeat(F.lit(float("nan")), F.lit(positives) - F.size(found)))

    asked = anchors.join(near.groupBy(F.col("query").alias("vec_id")).agg(window(low).alias("low"), window(high).alias("high")), "vec_id")
    return search(asked, False, negatives).join(near, ["query", "place"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
