"""Odd and damaged input costs no more than what is damaged. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from test_golden import servers, users

from dbfleet.operators import audit, grants, movement, specs, sqldump

NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_one_bad_acl_item_leaves_the_others(spark):
    acls = ['{alice=c/o,,bob=C/o}', '{"new\nline"=c/o,=T/o}', '{ann=c/o,b"ad=C/o,carl=c/o}', 'ann=c/o', '{ann=c/o\n}']
    table = spark.createDataFrame([(i, "pg_database", "app", None, None, None, acl) for i, acl in enumerate(acls)],
                                  "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, acl string")
    checked = grants.decode_database_acls(table)
    assert sorted((r.server_id, r.grantee, r.privilege) for r in checked.rows.collect()) == [
        (0, "alice", "CONNECT"), (0, "bob", "CREATE"), (1, "PUBLIC", "TEMPORARY"), (1, "new\nline", "CONNECT"), (2, "ann", "CONNECT"), (4, "ann", "CONNECT")]
    assert sorted((r.server_id, r.reason) for r in checked.rejects.collect()) == [
        (0, "item does not parse: "), (2, 'item does not parse: b"ad=C/o,carl=c/o'), (3, "ACL is not enclosed in braces")]


def test_amounts_are_never_rounded(spark):
    line = "INSERT INTO `payments` VALUES (1,1,1.239,NULL),(2,1,1.230,NULL),(3,1,-7,NULL),(4,1,NULL,NULL);"
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    loaded = sqldump.load_table(lines, "payments", sqldump.PAYMENTS_COLUMNS)
    assert {(r.id, r.amount) for r in loaded.rows.collect()} == {(2, Decimal("1.23")), (3, Decimal("-7.00")), (4, None)}
    assert [r.tuple_no for r in loaded.rejects.collect()] == [0]


def test_a_truncated_file_is_reported_and_the_rest_restored(spark, scratch):
    tables = {("public", name): spark.range(100).repartition(2) for name in ("whole", "torn")}
    movement.backup_database(spark, tables, f"{scratch}/loc", "app", NOW, name="b")
    torn = sorted(glob.glob(f"{scratch}/loc/b/data/public/torn/*.parquet"))[0]
    with open(torn, "r+b") as file:
        file.truncate(20)
    os.remove(os.path.join(os.path.dirname(torn), f".{os.path.basename(torn)}.crc"))
    want = {"whole": (100, "ok"), "torn": (50, "count_mismatch")}
    assert {r.table_name: (r.found_rows, r.status) for r in movement.verify_backup(spark, f"{scratch}/loc", "b").collect()} == want
    rehearsed = movement.rehearse_restores(spark, {"loc": f"{scratch}/loc"}, f"{scratch}/scratch").collect()
    assert {r.table_name: (r.restored_rows, r.status) for r in rehearsed} == want


@pytest.mark.parametrize("action, verb, end", [("revoke", "REVOKE", "FROM"), ("grant", "GRANT", "TO")])
def test_a_privilege_on_the_table_stays_beside_its_columns(spark, action, verb, end):
    drift = spark.createDataFrame([(2, "u@%", "table", "d", "", "t", "", column, "SELECT", action, "mysql") for column in ("", "A", "B")],
                                  "server_id bigint, grantee string, level string, db string, schema_name string, table_name string, owner_role string, "
                                  "column_name string, privilege string, action string, engine string")
    assert [r.statement for r in audit.grant_change_plan(drift).collect()] == [
        f"{verb} SELECT, SELECT (`A`, `B`) ON `d`.`t` {end} 'u'@'%';"]


def test_default_privileges_without_a_grantor_are_rejected(spark):
    declared = users(spark, ("ann", "pg", [{"scope": "app.TABLES", "default_privs": "SELECT"}], ""))
    checked = specs.expand_pg_specs(declared, servers(spark))
    assert checked.rows.count() == 0 and [r.reason for r in checked.rejects.collect()] == ["default privileges need a grantor"]
