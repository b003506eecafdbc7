"""The access audit end to end on a small fleet built here.

Every table below is made up for the test: three servers (PostgreSQL, MySQL,
CockroachDB), declared users whose specs touch every classification rule,
and observed grants, ACL strings and SHOW GRANTS lines chosen so that each
drift action occurs. The expected rows follow the audit's rules by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dbfleet.plans import grants as g

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 12, 31, tzinfo=UTC)
TABLE_PRIVS = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")


def user(uid, name, server, privs, server_privs="LOGIN", deleting=False, drop=False, options=None):
    spec = {"user_name": name, "db_server_name": server, "secret_name": f"{name}-pw", "server_privs": server_privs,
            "db_privs": privs, "drop_on_deletion": drop}
    if options is not None:
        spec["drop_user_options"] = options
    return {"resource_uid": uid, "namespace": "ns", "kind": "User", "name": f"{name}-0", "generation": 1,
            "created_at": NOW, "deleting_since": NOW if deleting else None, "spec": json.dumps(spec)}


DECLARED = [
    user(1, "alice", "pg1", [
        {"scope": "app", "privs": "connect, temp"},
        {"scope": "app.public", "privs": "USAGE"},
        {"scope": "app.public.orders", "privs": "SELECT", "priv_type": "table"},
        {"scope": "app.public.ALL", "privs": "ALL", "priv_type": "table"},
        {"scope": "app.TABLES", "default_privs": "SELECT", "grantor_user_name": "owner"},
        {"scope": "app", "privs": "CONNECT"},
        {"scope": "app", "privs": "items:SELECT,INSERT"},
    ]),
    user(2, "bob", "pg1", [{"scope": "app", "privs": "CONNECT"}, {"scope": "app.public", "privs": "ALL"}]),
    user(3, "dave", "pg1", [{"scope": "app", "privs": "CONNECT", "default_privs": "SELECT"},
                            {"scope": "app.x.y", "privs": "SELECT"},
                            {"scope": "app", "privs": "CONNECT, FLY"}]),
    user(4, "carol", "my1", [{"scope": "shop.*", "privs": "SELECT, INSERT"},
                             {"scope": "shop.items", "privs": "SELECT (id, name), UPDATE"}],
         server_privs="PROCESS"),
    user(5, "erin", "my1", [{"scope": "shop.*", "privs": "select"}], server_privs=""),
    user(6, "frank", "cr1", [{"scope": "crdb", "privs": "ALL"}]),
    user(7, "gone", "pg1", [{"scope": "app.TABLES", "default_privs": "SELECT", "grantor_user_name": "owner"}],
         deleting=True, drop=True, options={"revoke_privileges": True, "drop_owned": True, "reassign_owned_to": ""}),
]

SERVERS = [
    {"server_id": 1, "namespace": "ns", "server_name": "pg1", "engine": "postgres", "address": "pg1.internal",
     "port": 5432, "version": "16", "options": [], "reachable": True, "checked_at": NOW},
    {"server_id": 2, "namespace": "ns", "server_name": "my1", "engine": "MySQL", "address": "my1.internal",
     "port": None, "version": "8.0", "options": [], "reachable": True, "checked_at": NOW},
    {"server_id": 3, "namespace": "ns", "server_name": "cr1", "engine": " CockroachDB ", "address": "cr1.internal",
     "port": 26257, "version": "23", "options": [], "reachable": True, "checked_at": NOW},
]


def grant(server, otype, db, schema, table, grantee, priv):
    return {"server_id": server, "object_type": otype, "db": db, "schema_name": schema, "table_name": table,
            "grantee": grantee, "privilege": priv, "grantor": "owner", "is_grantable": False}


GRANT_ROWS = [
    grant(1, "table", "app", "public", "orders", "alice", "SELECT"),
    grant(1, "table", "app", "public", "orders", "alice", "INSERT"),
    grant(1, "table", "app", "public", "items", "alice", "SELECT"),
    grant(1, "table", "app", "public", "legacy", "alice", "SELECT"),
    grant(1, "schema", "app", "public", None, "alice", "CREATE"),
    grant(3, "database", "crdb", None, None, "frank", "ALL"),
]

ACLS = [
    {"server_id": 1, "source": "pg_database", "db": "app", "owner_role": None, "schema_name": None,
     "object_type": None, "acl": "{owner=CTc/owner,alice=c/owner,=Tc/owner,gone=c/owner}"},
    {"server_id": 1, "source": "pg_default_acl", "db": "app", "owner_role": "owner", "schema_name": None,
     "object_type": "r", "acl": "{alice=rw/owner}"},
]

MYSQL_LINES = [
    (2, "carol", "%", 1, "GRANT PROCESS ON *.* TO `carol`@`%`"),
    (2, "carol", "%", 2, "GRANT SELECT, DELETE ON `shop`.* TO `carol`@`%`"),
    (2, "carol", "%", 3, "GRANT SELECT (`id`) ON `shop`.`items` TO `carol`@`%`"),
    (2, "carol", "%", 4, "GRANT SELECT ON `other`.* TO `carol`@`%`"),
    (2, "carol", "localhost", 1, "GRANT ALL PRIVILEGES ON *.* TO `carol`@`localhost`"),
    (2, "erin", "%", 1, "GRANT USAGE ON *.* TO `erin`@`%`"),
    (2, "erin", "%", 2, "GRANT SELECT ON `shop`.* TO `erin`@`%`"),
]


def obj(oid, server, kind, db, schema, name):
    return {"object_id": oid, "server_id": server, "kind": kind, "db": db, "schema_name": schema, "name": name,
            "owner": "owner", "is_template": False, "columns": None, "exported_at": NOW}


OBJECTS = [
    obj(1, 1, "database", "", None, "app"),
    obj(2, 1, "schema", "app", None, "public"),
    obj(3, 1, "table", "app", "public", "orders"),
    obj(4, 1, "table", "app", "public", "items"),
    obj(5, 3, "database", "", None, "crdb"),
    obj(6, 2, "database", "", None, "shop"),
]


def role(server, name, host="", superuser=False):
    return {"server_id": server, "user_name": name, "host": host, "rolsuper": superuser, "rolinherit": True,
            "rolcreaterole": False, "rolcreatedb": False, "rolcanlogin": True, "rolreplication": False,
            "rolbypassrls": False, "exported_at": NOW}


ROLES = [role(1, "alice"), role(1, "gone"), role(1, "owner", superuser=True)]


def write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


TS = pa.timestamp("us", tz="UTC")


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fleet"))
    write(folder, "declared_resources", DECLARED, pa.schema([
        ("resource_uid", pa.int64()), ("namespace", pa.string()), ("kind", pa.string()), ("name", pa.string()),
        ("generation", pa.int64()), ("created_at", TS), ("deleting_since", TS), ("spec", pa.string())]))
    write(folder, "fleet_servers", SERVERS, pa.schema([
        ("server_id", pa.int64()), ("namespace", pa.string()), ("server_name", pa.string()),
        ("engine", pa.string()), ("address", pa.string()), ("port", pa.int32()), ("version", pa.string()),
        ("options", pa.map_(pa.string(), pa.string())), ("reachable", pa.bool_()), ("checked_at", TS)]))
    write(folder, "grant_rows", GRANT_ROWS, pa.schema([
        ("server_id", pa.int64()), ("object_type", pa.string()), ("db", pa.string()), ("schema_name", pa.string()),
        ("table_name", pa.string()), ("grantee", pa.string()), ("privilege", pa.string()),
        ("grantor", pa.string()), ("is_grantable", pa.bool_())]))
    write(folder, "acl_strings", ACLS, pa.schema([
        ("server_id", pa.int64()), ("source", pa.string()), ("db", pa.string()), ("owner_role", pa.string()),
        ("schema_name", pa.string()), ("object_type", pa.string()), ("acl", pa.string())]))
    write(folder, "mysql_grant_lines",
          [dict(zip(("server_id", "user_name", "host", "line_no", "line"), r)) for r in MYSQL_LINES],
          pa.schema([("server_id", pa.int64()), ("user_name", pa.string()), ("host", pa.string()),
                     ("line_no", pa.int32()), ("line", pa.string())]))
    col = pa.struct([("ordinal", pa.int32()), ("column_name", pa.string()), ("data_type", pa.string()),
                     ("is_nullable", pa.bool_())])
    write(folder, "catalog_objects", OBJECTS, pa.schema([
        ("object_id", pa.int64()), ("server_id", pa.int64()), ("kind", pa.string()), ("db", pa.string()),
        ("schema_name", pa.string()), ("name", pa.string()), ("owner", pa.string()), ("is_template", pa.bool_()),
        ("columns", pa.list_(col)), ("exported_at", TS)]))
    write(folder, "db_roles", ROLES, pa.schema([
        ("server_id", pa.int64()), ("user_name", pa.string()), ("host", pa.string()), ("rolsuper", pa.bool_()),
        ("rolinherit", pa.bool_()), ("rolcreaterole", pa.bool_()), ("rolcreatedb", pa.bool_()),
        ("rolcanlogin", pa.bool_()), ("rolreplication", pa.bool_()), ("rolbypassrls", pa.bool_()),
        ("exported_at", TS)]))
    assert len(os.listdir(folder)) == 7
    return folder


def test_pg_specs_classified_and_expanded(spark, fleet):
    got = {(r.grantee, r.level, r.db, r.schema_name, r.table_name, r.owner_role, r.privilege)
           for r in g.expand_pg_specs(spark, fleet).collect() if r.grantee == "alice"}
    want = {("alice", "database", "app", "", "", "", "CONNECT"),
            ("alice", "schema", "app", "public", "", "", "USAGE"),
            ("alice", "table", "app", "public", "orders", "", "SELECT"),
            ("alice", "table", "app", "public", "items", "", "SELECT"),
            ("alice", "table", "app", "public", "items", "", "INSERT"),
            ("alice", "default_table", "app", "", "", "owner", "SELECT")}
    want |= {("alice", "all_tables", "app", "public", "", "", p) for p in TABLE_PRIVS}
    assert got == want
    crdb = {r.privilege for r in g.expand_pg_specs(spark, fleet).collect() if r.grantee == "frank"}
    assert crdb == {"CREATE", "CONNECT", "BACKUP", "RESTORE"}


def test_pg_spec_rejects_have_reasons(spark, fleet):
    from dbfleet.operators import specs
    from dbfleet.sources.tables import Tables

    t = Tables(spark, fleet)
    rejects = specs.expand_pg_specs(t.declared_resources, t.fleet_servers).rejects.collect()
    reasons = sorted((r.grantee, r.reason) for r in rejects)
    assert reasons == [("bob", "ALL is not valid on a schema"),
                       ("dave", "both privs and default_privs"),
                       ("dave", "invalid privileges: FLY"),
                       ("dave", "schema scope must have two parts")]


def test_mysql_specs_expanded(spark, fleet):
    got = {(r.grantee, r.level, r.db, r.table_name, r.column_name, r.privilege)
           for r in g.expand_mysql_specs(spark, fleet).collect()}
    assert got == {
        ("carol@%", "server", "", "", "", "PROCESS"),
        ("carol@%", "database", "shop", "", "", "SELECT"),
        ("carol@%", "database", "shop", "", "", "INSERT"),
        ("carol@%", "table", "shop", "items", "ID", "SELECT"),
        ("carol@%", "table", "shop", "items", "NAME", "SELECT"),
        ("carol@%", "table", "shop", "items", "", "UPDATE"),
        ("erin@%", "server", "", "", "", "USAGE"),
        ("erin@%", "database", "shop", "", "", "SELECT"),
    }


def test_drift_actions_follow_each_engines_reach(spark, fleet):
    rows = g.grant_drift(spark, fleet).collect()
    got = {(r.grantee, r.level, r.db, r.schema_name, r.table_name, r.owner_role, r.column_name, r.privilege):
           r.action for r in rows}
    assert not any(k[0] in ("bob", "dave") for k in got)           # users with a rejected spec are left out
    assert ("alice", "table", "app", "public", "legacy", "", "", "SELECT") not in got   # undeclared PG scope
    expect = {
        ("alice", "database", "app", "", "", "", "", "CONNECT"): "keep",
        ("alice", "schema", "app", "public", "", "", "", "USAGE"): "grant",
        ("alice", "schema", "app", "public", "", "", "", "CREATE"): "revoke",
        ("alice", "table", "app", "public", "orders", "", "", "SELECT"): "keep",
        ("alice", "table", "app", "public", "orders", "", "", "INSERT"): "revoke",
        ("alice", "table", "app", "public", "items", "", "", "SELECT"): "keep",
        ("alice", "table", "app", "public", "items", "", "", "INSERT"): "grant",
        ("alice", "default_table", "app", "", "", "owner", "", "SELECT"): "keep",
        ("alice", "default_table", "app", "", "", "owner", "", "UPDATE"): "revoke",
        ("alice", "all_tables", "app", "public", "", "", "", "SELECT"): "keep",
        ("carol@%", "server", "", "", "", "", "", "PROCESS"): "keep",
        ("carol@%", "database", "shop", "", "", "", "", "SELECT"): "keep",
        ("carol@%", "database", "shop", "", "", "", "", "INSERT"): "grant",
        ("carol@%", "database", "shop", "", "", "", "", "DELETE"): "revoke",
        ("carol@%", "database", "other", "", "", "", "", "SELECT"): "revoke",
        ("carol@%", "table", "shop", "", "items", "", "ID", "SELECT"): "keep",
        ("carol@%", "table", "shop", "", "items", "", "NAME", "SELECT"): "grant",
        ("carol@%", "table", "shop", "", "items", "", "", "UPDATE"): "grant",
        ("erin@%", "database", "shop", "", "", "", "", "SELECT"): "keep",
        ("frank", "database", "crdb", "", "", "", "", "CREATE"): "keep",
    }
    for key, action in expect.items():
        assert got.get(key) == action, (key, got.get(key), action)
    for p in TABLE_PRIVS[1:]:
        assert got[("alice", "all_tables", "app", "public", "", "", "", p)] == "grant"
    assert not any(k[1] == "all_tables" and a == "revoke" for k, a in got.items())
    assert not any(k[0].startswith("carol@localhost") for k in got)
    assert not any(k[7] == "USAGE" and k[0] == "erin@%" for k in got)


def test_change_plan_revokes_first_with_statements(spark, fleet):
    plan = g.grant_change_plan(spark, fleet).collect()
    statements = {(r.step, r.statement) for r in plan}
    assert (1, 'REVOKE INSERT ON TABLE "public"."orders" FROM "alice";') in statements
    assert (2, 'GRANT INSERT ON TABLE "public"."items" TO "alice";') in statements
    assert (1, 'ALTER DEFAULT PRIVILEGES FOR ROLE "owner" REVOKE UPDATE ON TABLES FROM "alice";') in statements
    assert (2, "GRANT INSERT ON `shop`.* TO 'carol'@'%';") in statements
    assert (1, "REVOKE DELETE ON `shop`.* FROM 'carol'@'%';") in statements
    assert (2, "GRANT SELECT (`NAME`), UPDATE ON `shop`.`items` TO 'carol'@'%';") in statements
    assert all((r.action == "revoke") == (r.step == 1) for r in plan)
    audit = g.access_audit(spark, fleet)
    assert sorted(tuple(r) for r in audit.collect()) == sorted(tuple(r) for r in plan)


def test_offboarding_lists_steps_in_order(spark, fleet):
    rows = sorted((r.step, r.action, r.db, r.object_name) for r in g.offboarding_impact(spark, fleet).collect()
                  if r.user_name == "gone")
    assert rows[0] == (1, 'DROP OWNED BY "gone";', "app", "")
    assert (3, "REVOKE default_table", "app", "owner") in rows
    assert (3, "REVOKE all_tables", "app", "public") in rows
    assert rows[-1] == (4, 'DROP USER "gone";', "", "")


@pytest.mark.parametrize("which", ["made_up", "sf0001", "odd"])
def test_applying_the_drift_leaves_no_drift(spark, request, fleet, which):
    from pyspark.sql import functions as F

    from dbfleet.operators import audit, specs
    from dbfleet.sources.tables import Tables

    from dbfleet import session

    folder = fleet if which == "made_up" else request.getfixturevalue(which)
    t = Tables(spark, folder)
    session.ensure_checkpoint_dir(spark)
    # each side is stored once, as the audit jobs do, so the plans below stay small
    desired = specs.desired_grants(t.declared_resources, t.fleet_servers).rows.checkpoint()
    observed = audit.observed_grants(t.grant_rows, t.acl_strings, t.mysql_grant_lines, t.fleet_servers,
                                     t.catalog_objects).checkpoint()
    drift = audit.grant_drift(desired, observed).checkpoint()
    key = list(audit.GRANT_KEY)
    revoked = drift.filter(F.col("action") == "revoke").select(*key)
    granted = drift.filter(F.col("action") == "grant").select(*key, "engine")
    after = observed.join(revoked, key, "left_anti").unionByName(granted)
    again = audit.grant_drift(desired, after)
    assert again.filter(F.col("action").isin("grant", "revoke")).count() == 0
    assert again.filter(F.col("action") == "keep").count() == drift.filter(F.col("action") != "revoke").count()
