"""Linked vectors equal those of a brute-force comparison, on made-up vectors."""

import numpy as np
import pytest

from dbfleet.llm import embeddings


def brute_force(ids, vectors, threshold):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in range(len(ids)):
        label = np.minimum(label, np.where(near, label, label.max()).min(axis=1))
    return near, {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}


@pytest.mark.parametrize("part, bucket", [(8000, 500), (40, 20)])
def test_equals_brute_force(spark, monkeypatch, part, bucket):
    monkeypatch.setattr(embeddings, "PART", part)
    monkeypatch.setattr(embeddings, "BUCKET", bucket)
    pick = np.random.default_rng(part)
    centres = pick.normal(size=(60, 24))
    vectors = np.concatenate([centres, *(centres[:40] + pick.normal(size=(40, 24)) * s for s in (0.1, 0.2, 0.3)),
                              centres[0] + pick.normal(size=(150, 24)) * 0.1, np.repeat(centres[1:2], 50, axis=0), pick.normal(size=(300, 24))])
    ids = pick.permutation(len(vectors)).tolist()
    near, want = brute_force(ids, vectors, 0.9)
    table = spark.createDataFrame(list(zip(ids, vectors.tolist(), ["x"] * len(ids))), "vec_id long, embedding array<double>, key string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in ids)
    assert sum(n for n, _ in got.values()) >= 0.97 * near.sum() > 20_000
    assert np.mean([got[i][1] == want[i][1] for i in ids]) > 0.97


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (None, [1.0, 0.0]), (9, [1.0]), (10, [0.0, 1.0])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *((i, 0, i, True) for i in range(3, 9)),
        (9, 2, 1, False), (10, 0, 10, True)]
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
