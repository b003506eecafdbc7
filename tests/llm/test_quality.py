"""Quality scores on made-up texts: held-out accuracy, calibration and odd rows."""

import random

import numpy as np

from dbfleet.llm import quality


def test_isotonic_is_best_monotone_fit():
    at, value = quality.isotonic(np.array([0.0, 1, 0, 1, 1]), np.array([1.0, 1, 3, 1, 1]), np.arange(5.0))
    assert value.tolist() == [0, 0.25, 1] and at.tolist() == [0, 1.75, 3.5]


def test_separates_held_out_texts(spark):
    pick = random.Random(2)
    good = lambda: " ".join("".join(pick.choices("abcdefg", k=pick.randrange(2, 9))) for _ in range(pick.randrange(5, 80)))
    bad = lambda: pick.choice([good().upper() + "!!!", " ".join([good().split()[0]] * 40), good().replace(" ", "### ")])
    texts = [(i, bad() if i % 3 == 0 else good()) for i in range(600)] + [(900, None), (901, ""), (None, "x"), (902, "a" * 100_000)]
    stats = quality.measure(spark.createDataFrame(texts, "doc_id long, text string"))
    labels = [(i, float(i % 3 > 0)) for i in range(400)] + [(5, None), (900, None), (None, 1.0), (7, 1.0)]
    model = quality.fit(stats, spark.createDataFrame(labels, "doc_id long, label double"))
    scores = {r.doc_id: r.score for r in quality.score(stats, model).collect()}
    assert len(scores) == 604 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.95


def test_nothing_to_learn_from(spark, docs):
    stats = quality.measure(docs([(1, "a b")]))
    model = quality.fit(stats, spark.createDataFrame([], "doc_id long, label double"))
    assert [r.score for r in quality.score(stats, model).collect()] == [0.5]
    assert quality.measure(docs([])).count() == 0
