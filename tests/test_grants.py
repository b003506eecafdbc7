"""Grant decoding and reports: reference SQL on the tables, golden cases on literal rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import grants as ops
from dbfleet.plans import grants as g

CASES = [
    (g.effective_table_access, g.EFFECTIVE_TABLE_ACCESS_SQL,
     ["server_id", "user_name", "db", "schema_name", "table_name", "privileges"]),
    (g.decode_database_acls, g.DECODE_DATABASE_ACLS_SQL, ["server_id", "db", "grantee", "privilege"]),
    (g.decode_default_acls, g.DECODE_DEFAULT_ACLS_SQL, ["server_id", "db", "owner_role", "grantee", "privilege"]),
    (g.schema_wide_coverage, g.SCHEMA_WIDE_COVERAGE_SQL,
     ["server_id", "db", "schema_name", "grantee", "privilege", "n_tables", "n_missing", "held"]),
    (g.accessible_databases, g.ACCESSIBLE_DATABASES_SQL, ["server_id", "user_name", "db"]),
    (g.public_exposure, g.PUBLIC_EXPOSURE_SQL,
     ["server_id", "db", "n_tables", "table_privileges", "database_privileges"]),
    (g.grantee_privilege_matrix, g.GRANTEE_PRIVILEGE_MATRIX_SQL,
     ["server_id", "grantee", "privilege", "n_tables", "n_databases"]),
    (g.fleet_health_report, g.FLEET_HEALTH_REPORT_SQL, list(g.FLEET_HEALTH_REPORT_COLUMNS)),
]

COLLECTED_COLUMNS = ["server_id", "engine", "grantee", "level", "db", "schema_name", "table_name", "column_name",
                     "owner_role", "privilege"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_collected_pg_grants_match_sql(spark, request, same_rows, which):
    folder = request.getfixturevalue(which)
    got = g.collect_grants(spark, folder)
    assert got.columns == COLLECTED_COLUMNS
    same_rows(got.filter(F.col("engine") != "mysql"), folder, g.PG_COLLECTED_GRANTS_SQL, COLLECTED_COLUMNS)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_collected_mysql_grants_are_the_decoded_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    got = g.collect_grants(spark, folder).filter(F.col("engine") == "mysql")
    decoded = g.decode_mysql_grants(spark, folder)
    want = {(r.server_id, f"{r.user_name}@{r.host}", r.level, r.db, r.table_name, r.column_name, r.privilege)
            for r in decoded.collect()}
    have = [(r.server_id, r.grantee, r.level, r.db, r.table_name, r.column_name, r.privilege)
            for r in got.collect()]
    assert len(have) == len(set(have))
    assert set(have) <= want
    assert all(r.schema_name == "" and r.owner_role == "" for r in got.collect())
    assert all(v is not None for r in got.collect() for v in r)


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, same_rows, job, sql, cols, which):
    folder = request.getfixturevalue(which)
    same_rows(job(spark, folder), folder, sql, cols)


def acl_rows(spark, rows):
    return spark.createDataFrame(rows, "server_id bigint, source string, db string, owner_role string, "
                                       "schema_name string, object_type string, acl string")


def test_database_acl_golden_and_exact_grantee(spark):
    acls = acl_rows(spark, [
        (1, "pg_database", "d", None, None, None, "{=Tc/postgres,postgres=CTc/postgres,testuser=CTc/postgres}"),
        (1, "pg_database", "e", None, None, None, '{"my ""odd"" user"=C*c/postgres,xuser=T/postgres}'),
        (1, "pg_database", "f", None, None, None, "not an acl"),
        (1, "pg_database", "g", None, None, None, "{broken-item}"),
    ])
    checked = ops.decode_database_acls(acls)
    got = {(r.db, r.grantee, r.privilege) for r in checked.rows.collect()}
    assert {("d", "testuser", p) for p in ("CREATE", "TEMPORARY", "CONNECT")} <= got
    assert ("d", "PUBLIC", "CONNECT") in got and ("d", "PUBLIC", "TEMPORARY") in got
    assert {("e", 'my "odd" user', "CREATE"), ("e", 'my "odd" user', "CONNECT"), ("e", "xuser", "TEMPORARY")} <= got
    assert not any(gr == "user" for _, gr, _ in got)
    assert {r.db for r in checked.rejects.collect()} == {"f", "g"}


def test_default_acl_golden(spark):
    acls = acl_rows(spark, [
        (1, "pg_default_acl", "d", "o", None, "r", "{app1-application-user=adrw/app1-application-user=adrw}"),
        (1, "pg_default_acl", "d", "o", "app1", "r", "{skip=r/o}"),
        (1, "pg_default_acl", "d", "o", None, "S", "{skip=r/o}"),
    ])
    got = {(r.grantee, r.privilege) for r in ops.decode_default_acls(acls).rows.collect()}
    assert got == {("app1-application-user", p) for p in ("INSERT", "SELECT", "UPDATE", "DELETE")}


def grant_lines(spark, lines):
    return spark.createDataFrame([(3, "u", "%", i + 1, line) for i, line in enumerate(lines)],
                                 "server_id bigint, user_name string, host string, line_no int, line string")


def test_role_closure_matches_brute_force(spark):
    from dbfleet.operators import graph

    # made-up accounts for the test: a -> b -> c -> a (cycle), c -> d, e alone
    lines = spark.createDataFrame([
        (1, "a", "%", 1, "GRANT `b`@`%` TO `a`@`%`"),
        (1, "b", "%", 1, "GRANT `c`@`%`, `x`@`h` TO `b`@`%`"),
        (1, "c", "%", 1, "GRANT 'a'@'%' TO 'c'@'%'"),
        (1, "c", "%", 2, "GRANT `d`@`%` TO `c`@`%` WITH ADMIN OPTION"),
        (2, "a", "%", 1, "GRANT `z`@`%` TO `a`@`%`"),
    ], "server_id bigint, user_name string, host string, line_no int, line string")
    edges = ops.mysql_role_edges(lines)
    closure = graph.transitive_closure(edges, ["server_id"], ["user_name", "host"], ["role_name", "role_host"])
    got = {(r.server_id, r.user_name, r.role_name, r.role_host, r.depth) for r in closure.collect()
           if (r.user_name, r.host) != (r.role_name, r.role_host)}
    adj = {}
    for r in edges.collect():
        adj.setdefault((r.server_id, r.user_name, r.host), set()).add((r.role_name, r.role_host))
    want = set()
    for (sid, u, h), _ in adj.items():
        seen, frontier, depth = {(u, h)}, {(u, h)}, 0
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for role in adj.get((sid, *node), ()):
                    if role not in seen:
                        seen.add(role)
                        nxt.add(role)
                        want.add((sid, u, role[0], role[1], depth))
            frontier = nxt
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_drift_history(spark, request, same_rows, which):
    folder = request.getfixturevalue(which)
    assert same_rows(g.grant_drift_history(spark, folder), folder, g.GRANT_DRIFT_HISTORY_SQL)
