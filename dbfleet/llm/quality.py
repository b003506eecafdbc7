"""Quality score of each document, from statistics of its text.

Random Fourier features approximate a Gaussian kernel over the statistics, so that a linear model can follow any
smooth boundary. Each partition sums its part of the normal equations; the summed equations, whose size is fixed,
give the ridge weights. Isotonic calibration then turns the raw predictions into probabilities.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

FEATURES, RIDGE, SEED = 384, 1e-3, 7
#: Raw predictions are counted in bins of this width for the calibration.
BIN = 0.002
#: Classes of bytes: white space, lower case, upper case, digits, sentence marks, other signs, non-ASCII.
CLASSES = np.full(256, 5, np.uint8)
for number, members in enumerate([b" \t\n\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"?-()"]):
    CLASSES[list(members)] = number
CLASSES[128:] = 6


def statistics(text: str | None) -> list[float]:
    """Length, make-up and repetitiveness of a whole text; zeros for an empty one."""
    data = CLASSES[np.frombuffer((text or "").encode("utf-8"), np.uint8)]
    words = (text or "").lower().split()
    lines = [line for line in (text or "").split("\n") if line]
    if not words:
        return [0.0] * 17
    shares = np.bincount(data, minlength=7) / len(data)
    ends = np.bincount(data[:-1][(data[1:] == 0) & (data[:-1] != 0)], minlength=7) / len(words)
    count, distinct = len(words), len(set(words))
    return [np.log1p(count), np.log1p(len(lines)), len(data) * (1 - shares[0]) / count, *shares[1:6], ends[5], ends[2],
            distinct / count, np.log(distinct) / np.log(count + 1), sum(map(eq, words, words[1:])) / count,
            len(set(zip(words, words[1:]))) / count, len(set(lines)) / len(lines),
            np.sqrt(shares[5]), np.sqrt(shares[2])]


class QualityModel:
    """Scales, random frequencies, weights and calibration points of a fitted model."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        chance = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1)
        self.frequencies = chance.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean))
        self.phases = chance.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.raw, self.calibrated = np.array([0.0]), np.array([0.5])

    def expand(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ self.frequencies + self.phases), np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.expand(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing fit: the middle and the value of each level, by pooling neighbours that fall."""
    levels: list[list[float]] = []
    for value, weight, place in zip(values, weights, at):
        levels.append([value, weight, place])
        while len(levels) > 1 and levels[-2][0] >= levels[-1][0]:
            (v, w, p), (v2, w2, p2) = levels.pop(), levels.pop()
            levels.append([(v * w + v2 * w2) / (w + w2), w + w2, (p * w + p2 * w2) / (w + w2)])
    value, _, place = zip(*levels)
    return np.array(place), np.array(value)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, stats`` of each row, stored, so that the texts are read once."""

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [statistics(text) for text in batch.column("text").to_pylist()], pa.list_(pa.float64()))], ["doc_id", "stats"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return stored(texts.mapInArrow(count, "doc_id long, stats array<double>"), "text-statistics")


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all measured documents that have a ``label`` from 0 to 1 in ``labels`` (``doc_id, label``).

    Null labels teach nothing; several labels of one document count as their mean. Without any, every score is 0.5.
    """
    truth = labels.where("label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    rows = stored(stats.join(truth, "doc_id").select("stats", "label"), "labelled-statistics")
    width = len(statistics(""))
    moments = rows.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    if moments[0] is None:
        return QualityModel(np.zeros(width), np.ones(width))
    model = QualityModel(np.array(moments[:width]), np.array(moments[width:]))

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.expand(matrix(batch.column("stats")))
            total += features.T @ np.column_stack([features, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(FEATURES + 1), pa.int32()),
                                          "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def add(table):
        total = matrix(table.column("sums").combine_chunks()).sum(axis=0)
        return pa.table({"i": table.column("i")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    total = np.array([r.sums for r in rows.mapInArrow(equations, "i int, sums array<double>").groupBy("i")
                      .applyInArrow(add, "i int, sums array<double>").orderBy("i").collect()])
    count = total[-1, -2]
    penalty = RIDGE * count / FEATURES * np.eye(FEATURES + 1)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def predict(batches):
        for batch in batches:
            raw = model.expand(matrix(batch.column("stats"))) @ model.weights
            yield pa.RecordBatch.from_pydict({"bin": np.floor(np.clip(raw, -1, 2) / BIN).astype(np.int32), "label": batch.column("label")})

    bins = (rows.mapInArrow(predict, "bin int, label double").groupBy("bin")
            .agg(F.avg("label"), F.count("label")).orderBy("bin").collect())
    at, mean, weight = map(np.array, zip(*bins))
    model.raw, model.calibrated = isotonic(mean, weight, (at + 0.5) * BIN)
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each measured row: the probability of good quality, 0 to 1, also for empty texts."""

    def apply(batches):
        for batch in batches:
            scores = pa.array(model.scores(matrix(batch.column("stats"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return stats.mapInArrow(apply, "doc_id long, score double")
