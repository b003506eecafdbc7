"""The corpus pipeline on a small table that the test makes up."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, scratch):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices(["the", "an", "er", "ing", "lo", "sta"], k=pick.randrange(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [text(80) for _ in range(30)]
    item = text(15)
    rows = list(enumerate(clean)) + [(50, clean[3]), (51, clean[4] + " end"), (52, "12 34"), (53, None), (53, None), (54, text(30) + " " + item),
                                     (55, clean[5][:100] + text(70)), (56, text(60)), (56, text(60)), (None, text(50))]
    rows.append(rows[0])
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "mine", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string, `row.key` int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "row.key"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: t for i, t in left.items() if i is not None and i < 50} == dict(enumerate(clean))
    assert not {50, 52, 53, 54} & left.keys() and {None, 56} <= left.keys()
    assert clean[5][:100] not in left[55]
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.collect()} == left.keys()


def test_texts_in_several_languages_stay(spark, scratch):
    pick = random.Random(8)
    letters = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop"}
    text = lambda lang, n: " ".join("".join(pick.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(sorted(letters) * 10)] + [(100, " ".join(text(lang, 40) for lang in letters), None), (101, "1 2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, scratch).collect()} == {*range(40), 100}


def test_replacement_characters_of_the_source_stay(spark, scratch):
    line = "é" + "".join(random.Random(5).choices("abcdefgh", k=60))
    # Made-up texts; è and é differ in their last byte only.
    rows = [(1, f"{line}è"), (2, "a \ufffd b \x01b"), (3, f"\ufffd \x01a\x01b {line}é \ufffd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, scratch).collect()}
    assert left == dict(rows) | {3: "\ufffd \x01a\x01b  \ufffd"}
