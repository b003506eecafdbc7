"""Golden cases: small literal inputs with the exact rows the rules give for them.

All inputs are made up for the test (bucket names, key ids, users and ACL
strings are not real).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from dbfleet.operators import audit, catalog, declared, grants, specs

NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
TABLE_PRIVS = {"SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"}
DECLARED_SCHEMA = ("resource_uid bigint, namespace string, kind string, name string, generation bigint, "
                   "created_at timestamp, deleting_since timestamp, spec string")
SERVERS_SCHEMA = ("server_id bigint, namespace string, server_name string, engine string, address string, "
                  "port int, version string, options map<string,string>, reachable boolean, checked_at timestamp")
ROLES_SCHEMA = ("server_id bigint, user_name string, host string, rolsuper boolean, rolinherit boolean, "
                "rolcreaterole boolean, rolcreatedb boolean, rolcanlogin boolean, rolreplication boolean, "
                "rolbypassrls boolean, exported_at timestamp")


def servers(spark):
    return spark.createDataFrame([
        (1, "ns", "pg", "postgres", "pg.internal", 5432, "16", {}, True, NOW),
        (2, "ns", "my", "mysql", "my.internal", 3306, "8.0", {}, True, NOW)], SERVERS_SCHEMA)


def users(spark, *specs_by_user):
    rows = []
    for i, (name, server, db_privs, server_privs) in enumerate(specs_by_user):
        spec = {"user_name": name, "db_server_name": server, "server_privs": server_privs, "db_privs": db_privs}
        rows.append((i + 1, "ns", "User", f"{name}-0", 1, NOW, None, json.dumps(spec)))
    return spark.createDataFrame(rows, DECLARED_SCHEMA)


def test_role_flags(spark):
    decl = users(spark, ("a", "pg", [], "superuser,LOGIN,"), ("b", "pg", [], "INVALIDPARAM,LOGIN,"),
                 ("c", "pg", [], "CREATEDB"))
    roles = spark.createDataFrame([
        (1, "a", "", True, True, False, False, True, False, False, NOW),
        (1, "b", "", False, True, False, False, True, False, False, NOW),
        (1, "c", "", False, True, False, False, True, False, False, NOW)], ROLES_SCHEMA)
    got = {(r.user_name, r.flag): r.status for r in declared.role_flag_drift(decl, servers(spark), roles).collect()}
    assert got == {("a", "SUPERUSER"): "ok", ("a", "LOGIN"): "ok", ("b", "INVALIDPARAM"): "invalid",
                   ("b", "LOGIN"): "ok", ("c", "CREATEDB"): "drift"}


def test_pg_all_expands_to_the_level_vocabulary(spark):
    decl = users(spark, ("u", "pg", [{"scope": "db1", "privs": "ALL,CONNECT"},
                                     {"scope": "db1.public.t", "privs": "ALL,INSERT", "priv_type": "table"}], ""))
    rows = specs.expand_pg_specs(decl, servers(spark)).rows.collect()
    assert {r.privilege for r in rows if r.level == "database"} == {"CREATE", "CONNECT", "TEMPORARY"}
    assert {r.privilege for r in rows if r.level == "table"} == TABLE_PRIVS


def test_mysql_specs_with_columns_and_implicit_usage(spark):
    decl = users(spark, ("sjuul", "my", [{"scope": "mydb.*", "privs": "INSERT,UPDATE"},
                                         {"scope": "anotherdb.*", "privs": "SELECT(col1,col2),UPDATE"},
                                         {"scope": "yetanother.*", "privs": "ALL"}], ""))
    got = {(r.level, r.db, r.column_name, r.privilege)
           for r in specs.expand_mysql_specs(decl, servers(spark)).rows.collect()}
    assert got == {("database", "mydb", "", "INSERT"), ("database", "mydb", "", "UPDATE"),
                   ("database", "anotherdb", "COL1", "SELECT"), ("database", "anotherdb", "COL2", "SELECT"),
                   ("database", "anotherdb", "", "UPDATE"), ("database", "yetanother", "", "ALL"),
                   ("server", "", "", "USAGE")}


def test_database_all_against_held_ctc_is_all_keep(spark):
    decl = users(spark, ("testuser", "pg", [{"scope": "app", "privs": "ALL"}], ""))
    desired = specs.desired_grants(decl, servers(spark)).rows
    acls = spark.createDataFrame(
        [(1, "pg_database", "app", None, None, None, "{=Tc/postgres,postgres=CTc/postgres,testuser=CTc/postgres}")],
        "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, "
        "acl string")
    decoded = grants.decode_database_acls(acls).rows
    assert {(r.grantee, r.privilege) for r in decoded.collect() if r.grantee == "testuser"} == {
        ("testuser", "CREATE"), ("testuser", "TEMPORARY"), ("testuser", "CONNECT")}
    observed = decoded.select(
        "server_id", "grantee", F.lit("database").alias("level"), "db", F.lit("").alias("schema_name"),
        F.lit("").alias("table_name"), F.lit("").alias("owner_role"), F.lit("").alias("column_name"), "privilege",
        F.lit("postgres").alias("engine"))
    actions = {r.action for r in audit.grant_drift(desired, observed).collect()}
    assert actions == {"keep"}


def test_default_acl_letters(spark):
    acls = spark.createDataFrame(
        [(1, "pg_default_acl", "app", "app1-application-user", None, "r",
          "{app1-application-user=adrw/app1-application-user}")],
        "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, "
        "acl string")
    got = {r.privilege for r in grants.decode_default_acls(acls).rows.collect()}
    assert got == {"INSERT", "SELECT", "UPDATE", "DELETE"}


def test_server_inventory_lists(spark):
    objects = spark.createDataFrame([
        (1, 1, "database", "", None, "postgres", "postgres", False, None, NOW),
        (2, 1, "database", "", None, "source-db", "postgres", False, None, NOW),
        (3, 1, "database", "", None, "destination-db", "postgres", False, None, NOW),
        (4, 1, "database", "", None, "template1", "postgres", True, None, NOW),
        (5, 2, "database", "", None, "example-db", "root", False, None, NOW),
        (6, 2, "database", "", None, "mysql", "root", False, None, NOW),
    ], "object_id bigint, server_id bigint, kind string, db string, schema_name string, name string, owner string, "
       "is_template boolean, columns array<struct<ordinal:int,column_name:string,data_type:string,"
       "is_nullable:boolean>>, exported_at timestamp")
    roles = spark.createDataFrame([
        (1, "postgres", "", True, True, True, True, True, True, True, NOW),
        (1, "sjuul", "", False, True, False, False, True, False, False, NOW),
        (2, "root", "%", True, True, True, True, True, True, True, NOW),
        (2, "sjuul", "%", False, True, False, False, True, False, False, NOW),
        (2, "mysql.sys", "localhost", False, True, False, False, True, False, False, NOW),
    ], ROLES_SCHEMA)
    got = {r.server_id: (list(r.databases), list(r.users))
           for r in catalog.server_inventory(servers(spark), objects, roles).collect()}
    assert got == {1: (["destination-db", "postgres", "source-db"], ["postgres", "sjuul"]),
                   2: (["example-db"], ["root", "sjuul"])}


# ---------------------------------------------------------------- quirks of the spec and grant rules


def test_role_flags_negated_trimmed_and_bypassrls(spark):
    decl = users(spark, ("d", "pg", [], " NOCREATEDB , bypassrls,NOLOGIN"))
    roles = spark.createDataFrame([(1, "d", "", False, True, False, False, True, False, True, NOW)], ROLES_SCHEMA)
    got = {r.flag: (r.desired, r.observed, r.status)
           for r in declared.role_flag_drift(decl, servers(spark), roles).collect()}
    assert got == {"NOCREATEDB": (False, False, "ok"), "BYPASSRLS": (True, True, "ok"),
                   "NOLOGIN": (False, True, "drift")}


def test_slash_form_rejected_and_default_all_uses_table_vocabulary(spark):
    decl = users(spark, ("e", "pg", [{"scope": "app", "privs": "/orders:SELECT"},
                                     {"scope": "app.TABLES", "default_privs": "ALL", "grantor_user_name": "o"},
                                     {"scope": "app.orders", "privs": "SELECT", "priv_type": "table"}], ""))
    checked = specs.expand_pg_specs(decl, servers(spark))
    assert [r.reason for r in checked.rejects.collect()] == ["the /table:privs form is not supported"]
    rows = checked.rows.collect()
    assert {r.privilege for r in rows if r.level == "default_table"} == TABLE_PRIVS
    assert {(r.schema_name, r.table_name) for r in rows if r.level == "table"} == {("public", "orders")}


def test_all_default_acl_letters(spark):
    acls = spark.createDataFrame(
        [(1, "pg_default_acl", "app", "o", None, "r", "{u=arwdDxt/o}")],
        "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, "
        "acl string")
    assert {r.privilege for r in grants.decode_default_acls(acls).rows.collect()} == TABLE_PRIVS


def test_mysql_specs_trimmed_and_routines_rejected(spark):
    decl = users(spark, ("f", "my", [{"scope": " shop.* ", "privs": " select , Insert "},
                                     {"scope": "PROCEDURE shop.p", "privs": "EXECUTE"}], "PROCESS"))
    checked = specs.expand_mysql_specs(decl, servers(spark))
    assert {(r.level, r.db, r.privilege) for r in checked.rows.collect()} == {
        ("database", "shop", "SELECT"), ("database", "shop", "INSERT"), ("server", "", "PROCESS")}
    assert [r.reason for r in checked.rejects.collect()] == ["routine grants are not supported"]


def test_acl_with_an_open_quote_is_rejected(spark):
    acls = spark.createDataFrame([
        (1, "pg_database", "app", None, None, None, '{alice"=c/owner,bob=c/owner}'),
        (1, "pg_database", "db2", None, None, None, '{"a,b"=Cc/owner,=T/owner}'),
        (1, "pg_database", "db3", None, None, None, "{}")],
        "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, acl string")
    checked = grants.decode_database_acls(acls)
    assert sorted((r.db, r.grantee, r.privilege) for r in checked.rows.collect()) == [
        ("db2", "PUBLIC", "TEMPORARY"), ("db2", "a,b", "CONNECT"), ("db2", "a,b", "CREATE")]
    assert [r.db for r in checked.rejects.collect()] == ["app"]


def test_mysql_names_that_hold_keywords_and_commas(spark):
    lines = ["GRANT SELECT (`x,y`, `b`), INSERT ON `plan TO act`.* TO `u`@`%`", "GRANT UPDATE ON `a ON b`.`t)` TO `u`@`%` WITH GRANT OPTION",
             "GRANT `DBA ON call`@`%`,`r TO s`@`%` TO `u`@`%`"]
    table = spark.createDataFrame([(2, "u", "%", i, line) for i, line in enumerate(lines)],
                                  "server_id bigint, user_name string, host string, line_no int, line string")
    checked = grants.decode_mysql_grants(table)
    assert sorted((r.db, r.table_name, r.privilege, r.column_name) for r in checked.rows.collect()) == [
        ("a ON b", "t)", "GRANT", ""), ("a ON b", "t)", "UPDATE", ""), ("plan TO act", "", "INSERT", ""),
        ("plan TO act", "", "SELECT", "B"), ("plan TO act", "", "SELECT", "X,Y")]
    assert [r.reason for r in checked.rejects.collect()] == ["role grant"]
    assert sorted(r.role_name for r in grants.mysql_role_edges(table).collect()) == ["DBA ON call", "r TO s"]


def test_one_bad_spec_of_a_shared_account_revokes_nothing(spark):
    decl = users(spark, ("app", "my", [{"scope": "shop.*", "privs": "SELECT"}], ""), ("app", "my", [{"scope": "shop.*", "privs": "FLY"}], ""))
    decl = decl.withColumn("name", F.concat("name", F.col("resource_uid").cast("string")))
    assert specs.desired_grants(decl, servers(spark)).rows.count() == 0


def test_all_on_every_table_counts_as_each_privilege(spark):
    fleet = servers(spark).withColumn("engine", F.lit("cockroachdb")).filter("server_id = 1")
    objects = spark.createDataFrame([
        (1, 1, "database", "app", None, "app"), (2, 1, "schema", "app", None, "s"), (3, 1, "table", "app", "s", "t1"), (4, 1, "table", "app", "s", "t2")],
        "object_id bigint, server_id bigint, kind string, db string, schema_name string, name string").withColumn("is_template", F.lit(False))
    held = spark.createDataFrame([(1, "table", "app", "s", t, "ann", p, None, False) for t, p in (("t1", "ALL"), ("t2", "SELECT"), ("t2", "INSERT"))],
                                 "server_id bigint, object_type string, db string, schema_name string, table_name string, grantee string, "
                                 "privilege string, grantor string, is_grantable boolean")
    acls = spark.createDataFrame([], "server_id bigint, source string, db string, owner_role string, schema_name string, object_type string, acl string")
    lines = spark.createDataFrame([], "server_id bigint, user_name string, host string, line_no int, line string")
    observed = audit.observed_grants(held, acls, lines, fleet, objects)
    assert sorted(r.privilege for r in observed.filter("level = 'all_tables'").collect()) == ["INSERT", "SELECT"]
