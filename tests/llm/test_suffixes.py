"""Removed passages equal those of a brute-force search, on made-up texts."""

import random

import pytest

from dbfleet.llm import suffixes


def expected(rows, length):
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(i for i in data if i is not None):
        for at in range(len(data[i]) - length + 1):
            first.setdefault(data[i][at:at + length], i)
    for i, text in ((i, (t or "").encode()) for i, t in rows):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1 if i is not None else 0):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield i, len(text), sum(gone), len([r for r in bytes(gone).split(b"\x00") if r]), kept


@pytest.mark.parametrize("length, many", [(50, 1000), (37, 1000), (50, 3), (51, 1)])
def test_equals_brute_force(docs, monkeypatch, length, many):
    monkeypatch.setattr(suffixes, "MANY", many)
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 9_000)
    monkeypatch.setattr(suffixes, "STEP", 3_000)
    pick = random.Random(length)
    text = lambda n, letters="abcdé \x00\n": "".join(pick.choices(letters, k=n))
    passages = [text(n) for n in (36, 37, 49, 50, 51, 60, 90, 200, 700)] + ["ab" * 60, "x" * 130, "\x00" * 80]
    rows = [(i, "".join(text(pick.randrange(0, 40)) + pick.choice(passages)[pick.randrange(0, 9):]
                        for _ in range(pick.randrange(0, 7)))) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(20)] + [(300, None), (301, ""), (None, passages[8]), (-5, passages[7])]
    rows += [(400 + i, passages[0][:25] + "short") for i in range(2)]
    pick.shuffle(rows)
    got = suffixes.without_repeats(docs(rows), length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (str(i), *rest) for i, *rest in expected(rows, length))
    assert sum(r.n_removed > 0 for r in got) > 50


def test_repeated_rows_and_empty_tables(docs):
    rows = [(1, "a" * 60), (1, "a" * 60), (1, "b" * 60 + "a" * 60), (2, "a" * 50 + "c")]
    got = suffixes.without_repeats(docs(rows), carry=("score",)).collect()
    assert sorted((r.doc_id, r.n_removed, r.score) for r in got) == [(1, 0, "z"), (1, 0, "z"), (1, 0, "z"), (2, 50, "z")]
    assert suffixes.without_repeats(docs([])).count() == 0


def test_no_bucket_holds_all_anchors_of_a_common_line(docs, monkeypatch):
    whole = suffixes.repeated_starts

    def limited(context, *rest):
        assert len(context) < 2000
        return whole(context, *rest)

    monkeypatch.setattr(suffixes, "repeated_starts", limited)
    pick = random.Random(2)
    text = lambda: "".join(pick.choices("abcdefgh", k=40))
    line = "".join(pick.choices("ijklmnop", k=60))
    got = suffixes.without_repeats(docs([(i, text() + line + text()) for i in range(3000)])).collect()
    assert {(r.doc_id > 0, r.n_removed >= 60) for r in got} == {(False, False), (True, True)}
