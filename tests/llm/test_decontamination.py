"""Passages found through the index equal those of a brute-force search, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from dbfleet.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, n):
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            phrase = w[i:i + n]
            for at in range(len(doc) - len(phrase) + 1):
                if doc[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    ids |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(ids)


def test_equals_brute_force(spark, docs):
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choices(["The", "a", "É", "b!", "c-d", "e1"], k=n))
    items = [(i, text(pick.randrange(1, 9))) for i in range(12)] + [(3, "É É"), (None, "a a"), (50, None), (51, "?!")]
    rows = [(i, text(pick.randrange(0, 60))) for i in range(40)] + [(None, "The a"), (90, None), (91, "a " * 3000), (92, ""), (92, "")]
    rows += rows[:3]
    found = decontamination.find_passages(docs(rows), spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in found.collect())
    assert got == sorted((str(i), *expected(t, items, 4)) for i, t in rows)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_passages(docs([(1, "a b")]), none).collect()] == [0]
    assert decontamination.find_passages(docs([]), none).count() == 0


def test_words_near_each_other(spark, docs):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    near = decontamination.find_near(docs([(1, "blue x green red"), (2, "red x x x x x green blue"), (3, None)]), items, span=3)
    assert [(r.doc_id, r.item_ids) for r in near.collect()] == [(1, ["1"])]


def test_plan_has_no_python(spark, docs):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    plan = decontamination.find_passages(docs([(1, "red")]), items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_many_equal_rows(spark, docs):
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    copies = docs([(7, "x a b c d e y")]).crossJoin(spark.range(2000)).drop("id")
    found = decontamination.find_passages(copies, items, window=3).groupBy("doc_id", "n_hit", F.size("hits").alias("hits")).count().collect()
    assert list(map(tuple, found)) == [(7, 5, 3, 2000)]
    assert decontamination.find_near(copies, items, span=3, window=3).count() == 3 * 2000
