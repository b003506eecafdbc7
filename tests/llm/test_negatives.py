"""Hard negatives equal those of a brute-force search, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dbfleet.llm import negatives


def brute_force(ids, labels, vectors, is_anchor, n_positives, n_negatives, low, high):
    rows = set()
    for a in np.flatnonzero(is_anchor(ids)):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:n_positives]:
            fitting = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            rows |= {(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fitting[:n_negatives])}
    return rows


@pytest.mark.parametrize("leaf, shard_bytes, sample", [(512, 64 << 20, 2048), (8, 64 << 20, 2048), (4, 12_000, 50), (16, 12_000, 1)])
def test_equals_brute_force(spark, monkeypatch, leaf, shard_bytes, sample):
    for name, value in (("LEAF", leaf), ("SHARD_BYTES", shard_bytes), ("SAMPLE", sample), ("QUERIES", 30)):
        monkeypatch.setattr(negatives, name, value)
    pick = np.random.default_rng(leaf)
    centres = pick.normal(size=(30, 12)) * 20
    vectors = np.floor(np.concatenate([np.repeat(centres, 40, axis=0) + pick.normal(size=(1200, 12)) * 6, np.repeat(centres[:1], 500, axis=0),
                                       pick.normal(size=(300, 12)) * 20, pick.normal(size=(5, 12)) * 900, np.zeros((3, 12))]))
    ids, labels = pick.permutation(len(vectors)), pick.integers(0, 4, len(vectors))
    want = brute_force(ids, labels, vectors, lambda i: i % 9 == 0, 4, 3, 50, 95)
    table = spark.createDataFrame(list(zip(ids.tolist(), labels.tolist(), vectors.tolist(), ["x"] * len(ids))),
                                  "vec_id long, label int, embedding array<float>, score string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 9 == 0, positives=4, negatives=3)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [10.0, 0.0]), (2, 0, [10.0]), (3, 1, [9.0, 5.0]), (3, 1, [9.0, 5.0]), (4, 1, [9.0, nan]), (5, 1, [9.0, None]), (6, None, [9.0]),
            (7, 1, None), (8, 1, []), (9, 1, [inf, 0.0]), (None, 1, [9.0]), (1, 0, [10.0, 0.0])]
    schema = "vec_id long, label int, embedding array<double>"
    table = spark.createDataFrame(rows, schema)
    got = negatives.hard_negatives(table, F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 100.0, 90.0), (1, 2, 2, 3, 100.0, 90.0)]
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
