"""Word probabilities equal those of summing over all label paths; languages of made-up texts are found."""

import itertools
import random

import numpy as np

from dbfleet.llm import language


def test_marginals_equal_all_paths():
    pick = np.random.default_rng(2)
    sizes, change = np.array([3, 1, 5, 3]), pick.normal(size=(3, 3))
    evidence = pick.normal(size=(sizes.sum(), 3))
    pairs, want_pairs, want, at = np.zeros((3, 3)), np.zeros((3, 3)), [], 0
    for size in sizes:
        own, total, jumps = np.zeros((size, 3)), 0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(size)):
            weight = np.exp(sum(evidence[at + i, l] for i, l in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
            total += weight
            own[range(size), path] += weight
            for a, b in zip(path, path[1:]):
                jumps[a, b] += weight
        want.append(own / total)
        want_pairs += jumps / total
        at += size
    assert np.allclose(language.marginals(evidence, sizes, change, pairs), np.concatenate(want))
    assert np.allclose(pairs, want_pairs)


def test_finds_languages_and_switches(spark):
    pick = random.Random(1)
    stems = {"aa": ["ka", "ki", "ko", "ku"], "bb": ["lesh", "mosh", "nash"]}
    text = lambda lang, n: " ".join("".join(pick.choices(stems[lang], k=pick.randrange(1, 4))) for _ in range(n))
    rows = [(i, text(lang, 30), lang, "x") for i in range(60) for lang in ("aa", "bb")]
    rows += [(None, None, "aa", "x"), (7, "zz", None, "x"), (8, "12 !", "cc", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.learn_languages(table)
    assert model.languages == ["aa", "bb"]
    new = [(1, text("aa", 50)), (2, text("bb", 5000)), (3, None), (4, "12 ½Ⅷ"), (5, text("aa", 30) + " " + text("bb", 10)), (5, "")]
    got = [(r.doc_id, r.lang_pred) for r in language.identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()]
    assert got == [(1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "aa"), (5, "und")]
    assert abs(model.shares([new[4][1]])[0][1] - 0.25) < 0.05


def test_nothing_to_learn_from(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn_languages(empty) is None
    assert [r.lang_pred for r in language.identify(docs([(1, "word")]), None).collect()] == ["und"]


def test_all_letters_of_a_long_word_count():
    word = "a" * 120 + "xyz" + "b" * 140
    assert {"xyz", "^aa", "bb$", "ax"} <= set(language.features(word))
