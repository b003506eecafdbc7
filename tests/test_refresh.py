"""Copies run in dependency order, on small databases the tests build."""

from __future__ import annotations

import random

import pytest

from dbfleet.operators import refresh
from dbfleet.sources import fs
from dbfleet.sources.database import FolderDatabase


def database(spark, path, **tables):
    for name, rows in tables.items():
        spark.createDataFrame([(r,) for r in rows], "x int").write.parquet(f"{path}/{name}.parquet")
    return FolderDatabase(path)


def contents(spark, db):
    return {t: sorted(r.x for r in db.read(spark, s, t).collect()) for s, t in db.list_tables(spark)}


@pytest.mark.parametrize("copies, cyclic", [
    ([("a", "b"), ("b", "c")], set()),
    ([("a", "a"), ("a", "b")], {("a", "a")}),
    ([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")], {("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")}),
    ([("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "c")], {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}),
])
def test_finds_copies_in_cycles(copies, cyclic):
    assert refresh.copies_in_cycles(copies) == cyclic


@pytest.mark.parametrize("seed", [0, 1])
def test_chain_ends_with_the_first_source_in_any_declared_order(spark, scratch, seed):
    dbs = {"prod": database(spark, f"{scratch}/prod", t=[1, 1, 2], u=[5]), "staging": database(spark, f"{scratch}/staging", t=[9], own=[3]),
           "other": database(spark, f"{scratch}/other", u=[6, 7])} | {n: FolderDatabase(f"{scratch}/{n}") for n in ("view_a", "view_b")}
    copies = [("prod", "staging"), ("staging", "view_a"), ("view_a", "view_b"), ("other", "view_b"), ("gone", "view_b"), ("other", "other")]
    random.Random(seed).shuffle(copies)
    report, not_run = refresh.refresh_copies(spark, dbs, copies * 2)
    assert contents(spark, dbs["view_a"]) == {"t": [1, 1, 2], "u": [5], "own": [3]}
    assert contents(spark, dbs["view_b"]) == {"t": [1, 1, 2], "u": [5], "own": [3]}
    got = {(r.db, r.table_name): (r.row_count, r.copied_from) for r in report.collect()}
    assert got["view_b", "t"] == (3, "view_a") and got["staging", "own"] == (1, None) and got["staging", "t"] == (3, "prod")
    assert {(r.from_db, r.to_db): r.reason for r in not_run.collect()} == {
        ("gone", "view_b"): "unknown database", ("other", "other"): "a cycle feeds it"}

    # A second run writes nothing; a changed source reaches the end of the chain.
    files = {n: fs.fingerprint(spark, db.path) for n, db in dbs.items()}
    again, _ = refresh.refresh_copies(spark, dbs, copies)
    assert {(r.db, r.table_name): (r.row_count, r.copied_from) for r in again.collect()} == got
    assert {n: fs.fingerprint(spark, db.path) for n, db in dbs.items()} == files
    spark.createDataFrame([(8,)], "x int").write.mode("append").parquet(f"{scratch}/prod/t.parquet")
    refresh.refresh_copies(spark, dbs, copies)
    assert contents(spark, dbs["view_b"]) == {"t": [1, 1, 2, 8], "u": [5], "own": [3]}


def test_a_failure_stops_only_what_depends_on_it(spark, scratch):
    dbs = {"good": database(spark, f"{scratch}/good", t=[1]), "bad": FolderDatabase(f"{scratch}/bad"), "a": FolderDatabase(f"{scratch}/a"),
           "b": FolderDatabase(f"{scratch}/b"), "c": database(spark, f"{scratch}/c", t=[4])}
    fs.mkdirs(spark, f"{scratch}/bad")
    fs.write_text(spark, f"{scratch}/bad/t.parquet", "no table, made up for this test")
    report, not_run = refresh.refresh_copies(spark, dbs, [("good", "a"), ("bad", "b"), ("b", "c")])
    assert {(r.from_db, r.to_db) for r in not_run.collect()} == {("bad", "b"), ("b", "c")}
    assert {r.db: r.row_count for r in report.collect()} == {"good": 1, "a": 1, "bad": None, "c": 1}
    assert contents(spark, dbs["c"]) == {"t": [4]}
