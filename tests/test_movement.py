"""Backup, restore, copy, transfer, verify, scan and diff on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import movement as ops
from dbfleet.plans import movement as plans
from dbfleet.sources import backups, fs
from dbfleet.sources.backups import BackupExists, VerificationFailed, backup_dir, data_rel_path
from dbfleet.sources.database import FolderDatabase, JdbcDatabase, UnknownEngine, open_database

AT1 = dt.datetime(2026, 12, 1, 10, 30, tzinfo=dt.timezone.utc)
AT2 = dt.datetime(2026, 12, 2, 10, 30, tzinfo=dt.timezone.utc)


def odd_tables(spark):
    """Rows with NULLs, repeats, newlines, quotes and non-ASCII text, in two schemas."""
    people = spark.createDataFrame(
        [(1, "ann", "line one\nline two"), (1, "ann", "line one\nline two"), (2, None, "it's \\ here"),
         (3, "Zoë", None), (None, "", "")],
        "id bigint, name string, note string")
    tags = spark.createDataFrame([(1, ["a", None]), (2, []), (3, None)], "id int, tags array<string>")
    return {("public", "people"): people, ("public", "tags"): tags,
            ("audit", "people"): people.limit(1)}


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backup_round_trip_and_refuses_overwrite(spark, scratch):
    tables = odd_tables(spark)
    manifest = ops.backup_database(spark, tables, f"{scratch}/loc", "app", AT1)
    rows = {(r.schema_name, r.table_name): r for r in manifest.collect()}
    assert set(rows) == set(tables)
    assert rows[("public", "people")].row_count == 5
    assert rows[("public", "people")].backup_name == "app_202612011030"
    assert manifest.columns == ["backup_name", "db", "schema_name", "table_name", "row_count", "n_columns",
                                "created_at"]
    target = FolderDatabase(f"{scratch}/target")
    report = ops.restore_database(spark, f"{scratch}/loc", target, schemas=None)
    assert {r.status for r in report.collect()} == {"restored"}
    for (s, t), df in tables.items():
        back = target.read(spark, s, t)
        assert back.schema == df.schema
        assert same_multiset(back, df)
    with pytest.raises(BackupExists):
        ops.backup_database(spark, tables, f"{scratch}/loc", "app", AT1)


def test_restore_picks_newest_finished_and_skips_other_schemas(spark, scratch):
    tables = odd_tables(spark)
    loc = f"{scratch}/loc"
    ops.backup_database(spark, tables, loc, "app", AT1)
    newer = dict(tables)
    newer[("public", "people")] = tables[("public", "people")].limit(2)
    ops.backup_database(spark, newer, loc, "app", AT2)
    # an unfinished attempt with a later name has data but no manifest
    tables[("public", "tags")].write.parquet(f"{backup_dir(loc, 'app_209901010000')}/{data_rel_path('public', 'tags')}")
    target = FolderDatabase(f"{scratch}/target")
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{scratch}/target/keep.parquet")
    report = {(r.schema_name, r.table_name): (r.row_count, r.status)
              for r in ops.restore_database(spark, loc, target).collect()}
    assert report == {("public", "people"): (2, "restored"), ("public", "tags"): (3, "restored"),
                      ("audit", "people"): (0, "skipped")}
    assert target.read(spark, "public", "people").count() == 2
    assert ("audit", "people") not in target.table_dirs(spark)
    assert target.read(spark, "public", "keep").count() == 1


def test_failed_restore_leaves_target_unchanged(spark, scratch):
    tables = odd_tables(spark)
    loc = f"{scratch}/loc"
    manifest = ops.backup_database(spark, tables, loc, "app", AT1)
    target = FolderDatabase(f"{scratch}/target")
    ops.restore_database(spark, loc, target)
    before = fs.newest_text(spark, target.path, "_current")
    name = manifest.first().backup_name
    # change the data of the second table behind the manifest's back
    tags_dir = f"{backup_dir(loc, name)}/{data_rel_path('public', 'tags')}"
    spark.createDataFrame([(7, ["x"])], "id int, tags array<string>").write.mode("append").parquet(tags_dir)
    with pytest.raises(VerificationFailed):
        ops.restore_database(spark, loc, target)
    assert fs.newest_text(spark, target.path, "_current") == before


def test_restore_rejects_changed_content_with_the_same_count(spark, scratch):
    tables = odd_tables(spark)
    loc = f"{scratch}/loc"
    manifest = ops.backup_database(spark, tables, loc, "app", AT1)
    name = manifest.first().backup_name
    tags_dir = f"{backup_dir(loc, name)}/{data_rel_path('public', 'tags')}"
    original = spark.read.parquet(tags_dir)
    n = original.count()
    # same number of rows, one value changed: only the checksum can tell
    changed = original.withColumn("id", F.when(F.col("id") == original.agg(F.min("id")).first()[0],
                                               F.col("id") + 1000).otherwise(F.col("id")))
    changed.write.parquet(f"{scratch}/tags-changed")
    fs.delete_own(spark, tags_dir)
    spark.read.parquet(f"{scratch}/tags-changed").write.parquet(tags_dir)
    assert spark.read.parquet(tags_dir).count() == n
    with pytest.raises(VerificationFailed):
        ops.restore_database(spark, loc, FolderDatabase(f"{scratch}/target"))


def test_copy_twice_gives_same_target(spark, scratch, sf0001):
    target = FolderDatabase(f"{scratch}/copy")
    first = ops.copy_database(spark, plans.source_database(sf0001), target)
    second = ops.copy_database(spark, plans.source_database(sf0001), target)
    assert sorted(first.collect()) == sorted(second.collect())
    src = plans.source_database(sf0001)
    for key in src.list_tables(spark):
        assert same_multiset(src.read(spark, *key), target.read(spark, *key))


def test_transfer_and_verify(spark, scratch):
    tables = odd_tables(spark)
    ops.backup_database(spark, tables, f"{scratch}/a", "app", AT1)
    moved = ops.transfer_backup(spark, f"{scratch}/a", f"{scratch}/b")
    assert {(r.schema_name, r.table_name) for r in moved.collect()} == set(tables)
    with pytest.raises(BackupExists):
        ops.transfer_backup(spark, f"{scratch}/a", f"{scratch}/b")
    statuses = {r.table_name: r.status for r in ops.verify_backup(spark, f"{scratch}/b", "app_202612011030")
                .filter("table_name = 'tags'").collect()}
    assert statuses == {"tags": "ok"}


def test_scan_database_matches_sql_and_rejects_unknown_engine(spark, sf0001, same_rows):
    same_rows(plans.scan_database(spark, sf0001, engine="PARQUET"), sf0001, plans.SCAN_DATABASE_SQL,
              ["schema_name", "table_name", "n_columns", "row_count"])
    with pytest.raises(UnknownEngine):
        open_database("oracle", sf0001)


def test_scan_query_matches_sql(spark, sf0001, same_rows):
    same_rows(plans.scan_query(spark, sf0001), sf0001, plans.SCAN_QUERY_SQL)


def test_table_diff_counts_multiset_differences(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d")], "k int, v string")
    assert ops.table_diff(left, right) == (4, 4, 2, 2, True)
    other = spark.createDataFrame([(1, 1)], "k int, v int")
    assert ops.table_diff(left, other) == (4, 1, 4, 1, False)
    assert ops.table_diff(left, None) == (4, 0, 4, 0, False)


def test_backup_name_and_columns_of_job(spark, sf0001, same_rows):
    df = plans.backup_database(spark, sf0001)
    got = {r.table_name: (r.row_count, r.backup_name) for r in df.collect()}
    assert set(got) == set(plans.SOURCE_TABLES)
    assert {b for _, b in got.values()} == {"tpch_202701010000"}
    assert got["orders"][0] == spark.read.parquet(f"{sf0001}/orders.parquet").count()
    assert df.filter(F.col("db") != "tpch").count() == 0


class StubServer(JdbcDatabase):
    """A JDBC database whose queries are answered here; made up for the test, nothing is contacted."""

    def __init__(self, key_rows, fail=False, **kw):
        super().__init__("jdbc:postgresql://stub/app", "postgres", **kw)
        self.key_rows, self.fail, self.seen = key_rows, fail, []

    def query(self, spark, sql, split=None, bounds=None):
        self.seen.append((sql, split))
        if "information_schema.table_constraints" in sql:
            if self.fail:
                raise RuntimeError("no information_schema here")
            return spark.createDataFrame(self.key_rows, "c string, t string")
        return spark.createDataFrame([(1,)], "x int")


@pytest.mark.parametrize("key_rows,fail,configured,want", [
    ([("id", "bigint")], False, None, "id"),
    ([("id", "integer")], False, "other", "other"),
    ([("a", "bigint"), ("b", "bigint")], False, None, None),
    ([("code", "character varying")], False, None, None),
    ([], False, None, None),
    ([("id", "bigint")], True, None, None),
])
def test_jdbc_reads_split_on_an_integer_primary_key(spark, key_rows, fail, configured, want):
    db = StubServer(key_rows, fail=fail, split_columns={("public", "t"): configured} if configured else {})
    db.read(spark, "public", "t")
    reads = [(sql, split) for sql, split in db.seen if sql.startswith("SELECT * FROM")]
    assert reads == [('SELECT * FROM "public"."t"', want)]


def test_restore_of_a_server_without_public_schema(spark, scratch):
    tables = {("shop", "items"): spark.range(3), ("shop", "sales"): spark.range(2)}
    ops.backup_database(spark, tables, f"{scratch}/loc", "shop", AT1)
    target = FolderDatabase(f"{scratch}/target")
    assert {r.status for r in ops.restore_database(spark, f"{scratch}/loc", target).collect()} == {"restored"}
    assert {r.row_count for r in ops.copy_database(spark, target, FolderDatabase(f"{scratch}/copy")).collect()} == {2, 3}


def test_publishing_is_atomic_at_every_step(spark, scratch, monkeypatch):
    """Stop a publish before each file-system step: readers find all old tables or all new ones."""
    target = FolderDatabase(f"{scratch}/target")
    old, new = ({("public", t): spark.range(n) for t in ("a", "b")} for n in (1, 2))
    for at, tables in ((AT1, old), (AT2, new)):
        ops.backup_database(spark, tables, f"{scratch}/loc", "app", at)
    first, second = sorted(r[0] for r in backups.read_manifests(spark, f"{scratch}/loc").select("backup_name").distinct().collect())
    ops.restore_database(spark, f"{scratch}/loc", target, name=first)
    real, steps, seen = fs._fs, [0, 0], set()

    class Stopping:
        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            steps[0] += 1
            if steps[0] == steps[1]:
                raise InterruptedError(name)
            return getattr(self.inner, name)

    for stop in range(1, 60):
        steps[:] = [0, stop]
        monkeypatch.setattr(fs, "_fs", lambda s, p: Stopping(real(s, p)))
        try:
            ops.restore_database(spark, f"{scratch}/loc", target, name=second)
            finished = True
        except InterruptedError:
            finished = False
        monkeypatch.setattr(fs, "_fs", real)
        counts = [target.read(spark, "public", t).count() for t in ("a", "b")]
        assert counts in ([1, 1], [2, 2])
        seen.add(counts[0])
        if finished:
            break
    assert finished and seen == {1, 2}


def test_odd_backups(spark, scratch):
    """Nested maps, a name with pattern characters, emptied tables and one table name in two schemas."""
    nested = spark.sql("SELECT id, array(struct(map('b', id, 'a', 1L) AS m)) AS x FROM range(3)")
    tables = {("public", "t"): nested, ("public", "none"): spark.range(0), ("other", "t"): spark.range(5)}
    ops.backup_database(spark, tables, f"{scratch}/loc", "app[1]", AT1)
    name = ops.choose_backup(spark, f"{scratch}/loc")
    target = FolderDatabase(f"{scratch}/target")
    ops.restore_database(spark, f"{scratch}/loc", target, schemas=None)
    assert target.read(spark, "public", "t").count() == 3
    assert {r.status for r in ops.verify_backup(spark, f"{scratch}/loc", name).collect()} == {"ok"}
    other = FolderDatabase(f"{scratch}/other")
    ops.copy_database(spark, target, other, schemas=("public",))
    diff = {r.table_name: r for r in ops.database_diff(spark, target, other).collect()}
    assert (diff["t"].left_rows, diff["t"].right_rows, diff["t"].only_left) == (8, 3, 5)
    for key in (("public", "t"), ("public", "none")):
        folder = f"{backups.backup_dir(f'{scratch}/loc', name)}/{backups.data_rel_path(*key)}"
        for file in os.listdir(folder):
            os.remove(f"{folder}/{file}")
    status = {r.status for r in ops.verify_backup(spark, f"{scratch}/loc", name).collect() if r.manifest_rows != 5}
    assert status == {"missing"}


class RecordedReader:
    """Stands in for ``spark.read``: notes options and answers bounds; made up for the test."""

    def __init__(self, spark, log):
        self.spark, self.log, self.own = spark, log, {}

    def format(self, name):
        return RecordedReader(self.spark, self.log)

    def options(self, **more):
        self.own |= more
        return self

    def option(self, name, value):
        self.own[name] = value
        return self

    def load(self):
        self.log.append(self.own)
        return self.spark.createDataFrame([(1, 2_500_000)], "lo long, hi long")


@pytest.mark.parametrize("engine,split,user_tables", [("postgres", '"Id"', "NOT IN ('pg_catalog'"), ("mysql", "`Id`", "= database()")])
def test_jdbc_options(spark, engine, split, user_tables):
    log = []
    fake = type("Session", (), {"read": RecordedReader(spark, log)})()
    db = JdbcDatabase("jdbc:stub", engine)
    db.query(fake, "SELECT 1", split="Id")
    bounds, read = log
    assert split in bounds["query"] and read["partitionColumn"] == split
    assert (read["numPartitions"], read["fetchsize"]) == ("3", "10000")
    db.query(fake, "SELECT 1", split="Id", bounds=(1, 20_000_000))
    assert log[-1]["numPartitions"] == "20"
    db.list_tables(fake)
    assert user_tables in log[-1]["query"]


def test_rehearsal_restores_good_tables_of_damaged_backups(spark, scratch):
    tables = {("public", t): spark.range(5).withColumn("x", F.lit(t)) for t in ("a", "b")}
    for place in ("good", "damaged"):
        ops.backup_database(spark, tables, f"{scratch}/{place}", "app", AT1)
    name = ops.choose_backup(spark, f"{scratch}/damaged")
    folder = f"{backup_dir(f'{scratch}/damaged', name)}/{data_rel_path('public', 'b')}"
    for file in os.listdir(folder):
        os.remove(f"{folder}/{file}")
    got = ops.rehearse_restores(spark, {p: f"{scratch}/{p}" for p in ("good", "damaged")}, f"{scratch}/scratch").collect()
    assert sorted((r.location, r.table_name, r.restored_rows, r.status) for r in got) == [
        ("damaged", "a", 5, "ok"), ("damaged", "b", 0, "missing"), ("good", "a", 5, "ok"), ("good", "b", 5, "ok")]
    assert FolderDatabase(f"{scratch}/scratch/damaged").list_tables(spark) == [("public", "a")]
