"""Dumps restore with the types of their own definitions, on dumps made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

from dbfleet.operators import dumptables, movement, sqldump
from dbfleet.sources.database import FolderDatabase, path_segment

ORDERS = r"""-- a dump
CREATE TABLE `odd ``name` (
  `id` int unsigned NOT NULL AUTO_INCREMENT,
  `kind` enum('a,b','it''s') DEFAULT NULL COMMENT 'NOT NULL',
  `price` decimal(6,2) DEFAULT '0.00',
  `code` varchar(3) NOT NULL,
  `small` tinyint DEFAULT NULL,
  `big` bigint unsigned DEFAULT NULL,
  `seen` datetime(3) DEFAULT NULL,
  `day` date DEFAULT NULL,
  `raw` varbinary(4) DEFAULT NULL,
  `more` json DEFAULT NULL,
  PRIMARY KEY (`id`),
  KEY `k` (`code`(2))
) ENGINE=InnoDB;
CREATE TABLE IF NOT EXISTS `empty` (
  `table_no` double
);
INSERT INTO `odd ``name` VALUES (4294967295,'a,b',1.230,'é(é',-128,18446744073709551615,'2026-01-02 03:04:05.678','2026-02-28',0x00FF,'{"a": 1}');
INSERT INTO `odd ``name` VALUES ('1',NULL,NULL,'',NULL,NULL,NULL,NULL,'ab',NULL),('1',NULL,NULL,'',NULL,NULL,NULL,NULL,'ab',NULL);
INSERT INTO `odd ``name` VALUES (-1,NULL,1,'x',1,1,NULL,NULL,NULL,NULL),(1,'b',1,'x',1,1,NULL,NULL,NULL,NULL),(1,NULL,1.234,'x',1,1,NULL,NULL,NULL,NULL);
INSERT INTO `odd ``name` VALUES (1,NULL,10000,'x',1,1,NULL,NULL,NULL,NULL),(1,NULL,1,'long',1,1,NULL,NULL,NULL,NULL),(1,NULL,1,NULL,1,1,NULL,NULL,NULL,NULL);
INSERT INTO `odd ``name` VALUES (1,NULL,1,'x',128,1,NULL,NULL,NULL,NULL),(1,NULL,1,'x',1,1,'2026-02-30 00:00:00',NULL,NULL,NULL),(1,NULL,1,'x',1,1);
INSERT INTO `odd ``name` VALUES (1,NULL,1,'x',1,1,NULL,NULL,'12345',NULL),(1,NULL,1,'x',1,1,NULL,NULL,NULL,'{'),(1.5,NULL,1,'x',1,1,NULL,NULL,NULL,NULL);
INSERT INTO `gone` VALUES (1);
-- Dump completed on 2026-12-01
"""


def dump(spark, **files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.splitlines(), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(3)


def test_restores_any_table_with_its_own_types(spark, scratch):
    cut = ORDERS.replace("-- Dump completed", "")
    report = dumptables.restore_dumps(spark, dump(spark, shop_x_1=ORDERS, shop_x_0=cut, shop_x_2=cut, lost_1=cut), scratch)
    got = {r.table_name: r for r in report.collect()}
    assert {r.file_name for r in got.values()} == {"shop_x_1"} and set(got) == {"odd `name", "empty"}
    odd = got["odd `name"]
    assert odd.columns[:3] == ["id int unsigned", "kind enum('a,b','it''s')", "price decimal(6,2)"] and len(odd.columns) == 10
    assert (odd.row_count, odd.n_rejected, got["empty"].row_count, got["empty"].n_rejected) == (3, 12, 0, 0)

    db = FolderDatabase(f"{scratch}/databases/shop_x")
    rows = Counter(map(tuple, db.read(spark, "public", "odd `name").collect()))
    plain = (1, None, None, "", None, None, None, None, b"ab", None)
    assert rows == Counter({plain: 2, (4294967295, "a,b", Decimal("1.23"), "é(é", -128, Decimal(2**64 - 1), dt.datetime(2026, 1, 2, 3, 4, 5, 678000),
                                       dt.date(2026, 2, 28), b"\x00\xff", '{"a": 1}'): 1})
    assert db.read(spark, "public", "empty").dtypes == [("table_no", "double")]
    reasons = Counter(re.sub(" does not.*", "", r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert reasons == Counter({"id": 2, "kind": 1, "price": 2, "code": 2, "small": 1, "seen": 1, "raw": 1, "more": 1, "expected 10 values": 1,
                               "unknown table": 1})


def test_a_dump_with_any_table_becomes_a_backup(spark, scratch):
    good = "\n".join(line for line in ORDERS.splitlines() if not line.startswith("INSERT") or "4294967295" in line)
    made = sqldump.dumps_to_backups(spark, dump(spark, **{"shop_202612010000.sql": good, "bad_202612010000.sql": ORDERS}),
                                    f"{scratch}/backups", f"{scratch}/staging").collect()
    assert {(r.backup_name, r.table_name, r.row_count) for r in made} == {("shop_202612010000", "odd `name", 1), ("shop_202612010000", "empty", 0)}
    movement.transfer_backup(spark, f"{scratch}/backups", f"{scratch}/elsewhere")
    for place in ("backups", "elsewhere"):
        assert {r.status for r in movement.verify_backup(spark, f"{scratch}/{place}", "shop_202612010000").collect()} == {"ok"}
        db = FolderDatabase(f"{scratch}/from-{place}")
        movement.restore_database(spark, f"{scratch}/{place}", db)
        assert [r.small for r in db.read(spark, "public", "odd `name").collect()] == [-128] and db.read(spark, "public", "empty").count() == 0


def test_small_tables_share_files(spark, scratch):
    """Many made-up databases with the same two tables: the number of files does not grow with them."""
    text = "CREATE TABLE `t` (\n  `a` int\n);\nCREATE TABLE `u` (\n  `a` int\n);\nINSERT INTO `t` VALUES ({0}),({0});\n-- Dump completed"
    names = [f"db{i}" for i in range(40)]
    report = dumptables.restore_dumps(spark, dump(spark, **{f"{n}_1": text.format(i) for i, n in enumerate(names)}), scratch).collect()
    assert Counter((r.table_name, r.row_count) for r in report) == {("t", 2): 40, ("u", 0): 40}
    assert len(list(Path(scratch).rglob("*.parquet"))) < 40 and len(list(Path(scratch).rglob("*.json"))) == 0
    db = FolderDatabase(f"{scratch}/databases/db7")
    assert db.list_tables(spark) == [("public", "t"), ("public", "u")]
    assert [tuple(r) for r in db.read(spark, "public", "t").collect()] == [(7,), (7,)] and db.read(spark, "public", "u").collect() == []
    assert movement.scan_query(spark, db, "SELECT sum(a) FROM t").first()[0] == 14
    db.publish(spark, {("public", "v"): db.table_dirs(spark)["public", "t"]})
    assert {t: db.read(spark, "public", t).count() for _, t in db.list_tables(spark)} == {"t": 2, "u": 0, "v": 2}


def test_backups_of_many_small_dumps_share_files(spark, scratch):
    text = "CREATE TABLE `t` (\n  `a` int\n);\nINSERT INTO `t` VALUES ({0});\n-- Dump completed"
    lines = dump(spark, **{f"db{i}_202612010000.sql": text.format(i) for i in range(30)})
    made = sqldump.dumps_to_backups(spark, lines, f"{scratch}/backups", f"{scratch}/staging").collect()
    assert {r.row_count for r in made} == {1} and len({r.backup_name for r in made}) == 30
    assert len(list(Path(f"{scratch}/backups").rglob("*.parquet"))) < 30
    assert {r.status for r in movement.verify_backup(spark, f"{scratch}/backups", "db7_202612010000").collect()} == {"ok"}
    movement.restore_database(spark, f"{scratch}/backups", FolderDatabase(f"{scratch}/db7"), name="db7_202612010000")
    assert FolderDatabase(f"{scratch}/db7").read(spark, "public", "t").first()[0] == 7
