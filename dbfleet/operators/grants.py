"""Observed privileges: decoding exported ACLs and grant lines, and reports over them.

Every decoder returns rows and rejects (the input row plus a ``reason``); a bad
item never fails the job. ``collect_grants`` unions all sources into one
grant table whose key parts that do not apply are ``''`` so plain equi-joins
match them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import acl as A
from ..functions import mysql as M
from ..functions.engines import COCKROACHDB, PG_FAMILY
from .catalog import Checked, list_objects, server_engines

GRANT_COLUMNS = ("server_id", "engine", "grantee", "level", "db", "schema_name", "table_name", "column_name",
                 "owner_role", "privilege")

# What an observed CockroachDB ALL stands for at each level.
CRDB_ALL = {
    "database": ("CREATE", "CONNECT", "BACKUP", "RESTORE"),
    "table": ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER", "BACKUP"),
}
# Privileges PUBLIC holds on a database whose ACL is NULL (the built-in default).
NULL_ACL_PUBLIC = ("CONNECT", "TEMPORARY")


def _decode_acl_items(rows: DataFrame, letters: dict[str, str], keep: list[str]) -> Checked:
    items = rows.select(*keep, "acl", F.posexplode_outer(A.raw_items(F.col("acl"))).alias("pos", "item"))
    bad_braces = rows.filter(A.acl_body(F.col("acl")).isNull()).withColumn(
        "reason", F.lit("ACL is not enclosed in braces"))
    parsed = items.filter(F.col("item").isNotNull())
    good = parsed.filter(F.col("item").rlike(A.ITEM))
    bad_items = parsed.filter(~F.col("item").rlike(A.ITEM)).select(
        *keep, "acl", F.concat(F.lit("item does not parse: "), F.col("item")).alias("reason"))
    mapping = A.letter_map(letters)
    decoded = (good.select(*keep, A.item_grantee(F.col("item")).alias("grantee"),
                           F.explode(A.item_letters(F.col("item"))).alias("letter"))
               .select(*keep, "grantee", mapping[F.col("letter")].alias("privilege"))
               .filter(F.col("privilege").isNotNull()).distinct())
    rejects = bad_braces.select(*keep, "acl", "reason").unionByName(bad_items)
    return Checked(decoded, rejects)


def decode_database_acls(acls: DataFrame) -> Checked:
    """``server_id, db, grantee, privilege`` from ``pg_database`` ACLs."""
    rows = acls.filter((F.col("source") == "pg_database") & F.col("acl").isNotNull())
    return _decode_acl_items(rows, A.DATABASE_LETTERS, ["server_id", "db"])


def decode_default_acls(acls: DataFrame) -> Checked:
    """``server_id, db, owner_role, grantee, privilege`` from default table ACLs of all schemas."""
    rows = acls.filter((F.col("source") == "pg_default_acl") & (F.col("object_type") == "r")
                       & F.col("schema_name").isNull() & F.col("acl").isNotNull())
    return _decode_acl_items(rows, A.TABLE_LETTERS, ["server_id", "db", "owner_role"])


# ---------------------------------------------------------------- MySQL


def _classify_lines(lines: DataFrame) -> DataFrame:
    is_grant = F.col("line").rlike(M.GRANT_LINE)
    is_role = ~is_grant & F.col("line").rlike(M.ROLE_LINE)
    return lines.withColumn("_kind", F.when(is_grant & (F.regexp_extract("line", M.GRANT_LINE, 2) != ""),
                                            F.lit("routine"))
                            .when(is_grant, F.lit("grant")).when(is_role, F.lit("role")).otherwise(F.lit("bad")))


def decode_mysql_grants(lines: DataFrame) -> Checked:
    """One row per account, scope, column and privilege from ``SHOW GRANTS`` lines."""
    keep = ["server_id", "user_name", "host"]
    c = _classify_lines(lines)
    g = c.filter(F.col("_kind") == "grant")
    db_raw, table_raw = M.scope_parts(F.regexp_extract("line", M.GRANT_LINE, 3))
    g = g.select(*keep, "line_no", "line",
                 F.regexp_extract("line", M.GRANT_LINE, 1).alias("privs"),
                 db_raw.alias("_db"), table_raw.alias("_t"),
                 (F.regexp_extract("line", M.GRANT_LINE, 5) != "").alias("grant_option"))
    bad_scope = g.filter(F.col("_db").isNull()).select(*keep, "line_no", "line",
                                                       F.lit("scope does not parse").alias("reason"))
    g = g.filter(F.col("_db").isNotNull()).withColumn("level", M.scope_level(F.col("_db"), F.col("_t")))
    g = g.withColumn("db", M.name_part(F.col("_db"))).withColumn("table_name", M.name_part(F.col("_t")))
    items = g.withColumn("_items", M.split_privileges(F.col("privs")))
    names = F.transform(F.col("_items"), lambda i: M.privilege_name(i))
    static = F.array(*[F.lit(p) for p in M.STATIC_PRIVILEGES])
    collapse = ((F.col("level") == "server") & (F.size("_items") > M.ALL_COLLAPSE_MIN)
                & (F.size(F.array_except(static, names)) == 0))
    items = items.withColumn("_collapse", collapse)
    per_item = items.select(*keep, "level", "db", "table_name", "grant_option", "_collapse",
                            F.explode("_items").alias("item"))
    rows = per_item.filter(~F.col("_collapse")).select(
        *keep, "level", "db", "table_name", M.privilege_name(F.col("item")).alias("privilege"),
        F.explode_outer(M.privilege_columns(F.col("item"))).alias("column_name"))
    collapsed = items.filter(F.col("_collapse")).select(*keep, "level", "db", "table_name",
                                                         F.lit("ALL").alias("privilege"),
                                                         F.lit("").alias("column_name"))
    option = items.filter(F.col("grant_option")).select(*keep, "level", "db", "table_name",
                                                         F.lit("GRANT").alias("privilege"),
                                                         F.lit("").alias("column_name"))
    out = (rows.unionByName(collapsed).unionByName(option)
           .select(*keep, "level", "db", "table_name", F.coalesce("column_name", F.lit("")).alias("column_name"),
                   "privilege")
           .distinct())
    reasons = {"routine": "routine grant", "role": "role grant", "bad": "line does not parse"}
    other = c.filter(F.col("_kind") != "grant").select(
        *keep, "line_no", "line",
        F.create_map(*[x for k, v in reasons.items() for x in (F.lit(k), F.lit(v))])[F.col("_kind")].alias(
            "reason"))
    return Checked(out, other.unionByName(bad_scope))


def mysql_role_edges(lines: DataFrame) -> DataFrame:
    """``server_id, user_name, host, role_name, role_host`` for each role granted to an account."""
    roles = _classify_lines(lines).filter(F.col("_kind") == "role")
    accounts = roles.select("server_id", "user_name", "host", F.explode(F.regexp_extract_all(
        F.regexp_extract("line", M.ROLE_LINE, 1), F.lit(M.ACCOUNT_ANY), 0)).alias("acct"))
    return (accounts.select(
        "server_id", "user_name", "host",
        M.name_part(F.regexp_extract("acct", M.ACCOUNT, 1)).alias("role_name"),
        M.name_part(F.regexp_extract("acct", M.ACCOUNT, 2)).alias("role_host"))
        .filter(~((F.col("role_name") == F.col("user_name")) & (F.col("role_host") == F.col("host"))))
        .distinct())


# ---------------------------------------------------------------- one grant table


def _blank(c):
    return F.coalesce(F.col(c), F.lit(""))


def collect_grants(grant_rows: DataFrame, acls: DataFrame, mysql_lines: DataFrame, servers: DataFrame) -> DataFrame:
    """Every observed privilege in one table with a uniform scope; distinct rows."""
    engines = server_engines(servers)
    crdb_all = F.create_map(*[x for lvl, privs in CRDB_ALL.items()
                              for x in (F.lit(lvl), F.array(*[F.lit(p) for p in privs]))])
    gr = grant_rows.join(engines, "server_id")
    expand = (F.col("engine") == COCKROACHDB) & (F.col("privilege") == "ALL") & crdb_all[F.col("object_type")].isNotNull()
    gr = gr.select(
        "server_id", "engine", "grantee", F.col("object_type").alias("level"), _blank("db").alias("db"),
        _blank("schema_name").alias("schema_name"), _blank("table_name").alias("table_name"),
        F.lit("").alias("column_name"), F.lit("").alias("owner_role"),
        F.explode(F.when(expand, crdb_all[F.col("object_type")]).otherwise(F.array("privilege"))).alias(
            "privilege"))
    dbacl = decode_database_acls(acls).rows.join(engines, "server_id").select(
        "server_id", "engine", "grantee", F.lit("database").alias("level"), "db", F.lit("").alias("schema_name"),
        F.lit("").alias("table_name"), F.lit("").alias("column_name"), F.lit("").alias("owner_role"), "privilege")
    defacl = decode_default_acls(acls).rows.join(engines, "server_id").select(
        "server_id", "engine", "grantee", F.lit("default_table").alias("level"), "db",
        F.lit("").alias("schema_name"), F.lit("").alias("table_name"), F.lit("").alias("column_name"),
        _blank("owner_role").alias("owner_role"), "privilege")
    my = decode_mysql_grants(mysql_lines).rows.join(engines, "server_id").select(
        "server_id", "engine", F.concat("user_name", F.lit("@"), "host").alias("grantee"), "level", "db",
        F.lit("").alias("schema_name"), "table_name", "column_name", F.lit("").alias("owner_role"), "privilege")
    return gr.unionByName(dbacl).unionByName(defacl).unionByName(my).distinct()


# ---------------------------------------------------------------- reports


def schema_wide_coverage(objects: DataFrame, grant_rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Per schema, grantee and privilege: does the grantee hold it on every catalog table?

    Relational division written as two counts: catalog tables per schema, and
    catalog tables the grantee holds the privilege on; both are grouped
    aggregates joined on the schema key.
    """
    engines = server_engines(servers).filter(F.col("engine").isin(*PG_FAMILY))
    schemas = (list_objects(objects, servers).filter(F.col("kind") == "schema")
               .join(engines.select("server_id"), "server_id", "left_semi")
               .select("server_id", "db", F.col("name").alias("schema_name")))
    tables = (objects.filter(F.col("kind") == "table")
              .select("server_id", "db", "schema_name", F.col("name").alias("table_name")).distinct())
    n_tables = tables.groupBy("server_id", "db", "schema_name").agg(F.count(F.lit(1)).alias("n_tables"))
    tg = (grant_rows.filter(F.col("object_type") == "table")
          .select("server_id", "db", "schema_name", "table_name", "grantee", "privilege").distinct())
    pairs = tg.select("server_id", "db", "schema_name", "grantee", "privilege").distinct()
    covered = (tg.join(tables, ["server_id", "db", "schema_name", "table_name"], "left_semi")
               .groupBy("server_id", "db", "schema_name", "grantee", "privilege")
               .agg(F.count(F.lit(1)).alias("n_covered")))
    out = (pairs.join(schemas, ["server_id", "db", "schema_name"], "left_semi")
           .join(n_tables, ["server_id", "db", "schema_name"], "left")
           .join(covered, ["server_id", "db", "schema_name", "grantee", "privilege"], "left")
           .select("server_id", "db", "schema_name", "grantee", "privilege",
                   F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
                   (F.coalesce("n_tables", F.lit(0)) - F.coalesce("n_covered", F.lit(0))).cast("bigint").alias(
                       "n_missing")))
    return out.withColumn("held", F.col("n_missing") == 0)


def connect_grants(acls: DataFrame, grant_rows: DataFrame, servers: DataFrame) -> DataFrame:
    """``server_id, db, grantee`` holding CONNECT: PostgreSQL ACLs and CockroachDB grants."""
    engines = server_engines(servers)
    pg_ids = engines.filter(F.col("engine") == "postgres").select("server_id")
    crdb_ids = engines.filter(F.col("engine") == COCKROACHDB).select("server_id")
    from_acl = (decode_database_acls(acls).rows.filter(F.col("privilege") == "CONNECT")
                .select("server_id", "db", "grantee"))
    null_acl = (acls.filter((F.col("source") == "pg_database") & F.col("acl").isNull())
                .select("server_id", "db", F.lit("PUBLIC").alias("grantee")))
    pg = from_acl.unionByName(null_acl).join(pg_ids, "server_id", "left_semi")
    crdb = (grant_rows.filter((F.col("object_type") == "database") & F.col("privilege").isin("CONNECT", "ALL"))
            .select("server_id", "db", "grantee").join(crdb_ids, "server_id", "left_semi"))
    return pg.unionByName(crdb).distinct()


def accessible_databases(roles: DataFrame, objects: DataFrame, acls: DataFrame, grant_rows: DataFrame,
                         servers: DataFrame) -> DataFrame:
    """Databases each role may connect to: own grant, PUBLIC, or superuser.

    Written as a union of equi-joins within a server; the pairs of users and
    databases that PUBLIC and superusers produce are the result itself.
    """
    engines = server_engines(servers).filter(F.col("engine").isin(*PG_FAMILY)).select("server_id")
    dbs = (list_objects(objects, servers).filter(F.col("kind") == "database")
           .filter(~F.col("name").isin("template0", "template1", "postgres"))
           .join(engines, "server_id", "left_semi").select("server_id", F.col("name").alias("db")).distinct())
    users = roles.select("server_id", "user_name", "rolsuper").join(engines, "server_id", "left_semi")
    grants = connect_grants(acls, grant_rows, servers).join(dbs, ["server_id", "db"], "left_semi")
    own = grants.join(users.select("server_id", F.col("user_name").alias("grantee"), "user_name"),
                      ["server_id", "grantee"]).select("server_id", "user_name", "db")
    public = (grants.filter(F.col("grantee") == "PUBLIC").select("server_id", "db")
              .join(users.select("server_id", "user_name").distinct(), "server_id")
              .select("server_id", "user_name", "db"))
    supers = (users.filter(F.col("rolsuper")).select("server_id", "user_name").distinct()
              .join(dbs, "server_id").select("server_id", "user_name", "db"))
    return own.unionByName(public).unionByName(supers).distinct()


def public_exposure(grant_rows: DataFrame, acls: DataFrame) -> DataFrame:
    """Per server and database: what PUBLIC holds on its tables and on the database itself."""
    pub = grant_rows.filter(F.col("grantee") == "PUBLIC")
    tables = (pub.filter(F.col("object_type") == "table").groupBy("server_id", "db").agg(
        F.count_distinct(F.struct("schema_name", "table_name")).alias("n_tables"),
        F.sort_array(F.collect_set("privilege")).alias("table_privileges")))
    null_acl = (acls.filter((F.col("source") == "pg_database") & F.col("acl").isNull())
                .select("server_id", "db", F.explode(F.array(*[F.lit(p) for p in NULL_ACL_PUBLIC])).alias(
                    "privilege")))
    db_privs = (pub.filter(F.col("object_type") == "database").select("server_id", "db", "privilege")
                .unionByName(decode_database_acls(acls).rows.filter(F.col("grantee") == "PUBLIC")
                             .select("server_id", "db", "privilege"))
                .unionByName(null_acl)
                .groupBy("server_id", "db").agg(F.sort_array(F.collect_set("privilege")).alias(
                    "database_privileges")))
    empty = F.array().cast("array<string>")
    return tables.join(db_privs, ["server_id", "db"], "full_outer").select(
        "server_id", "db", F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
        F.coalesce("table_privileges", empty).alias("table_privileges"),
        F.coalesce("database_privileges", empty).alias("database_privileges"))


def grantee_privilege_matrix(grant_rows: DataFrame) -> DataFrame:
    t = grant_rows.filter(F.col("object_type") == "table").select(
        "server_id", "grantee", "privilege", "db", "schema_name", "table_name").distinct()
    return t.groupBy("server_id", "grantee", "privilege").agg(
        F.count(F.lit(1)).alias("n_tables"), F.count_distinct("db").alias("n_databases"))


def approx_distinct_grantees(grant_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct grantees per server (relative error about ``rsd``)."""
    return grant_rows.groupBy("server_id").agg(
        F.approx_count_distinct("grantee", rsd).cast("double").alias("est_grantees"))


TABLE_RIGHTS = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")


def effective_table_access(objects: DataFrame, roles: DataFrame, grant_rows: DataFrame, servers: DataFrame) -> DataFrame:
    """What each role may do on each table: through its own grants, PUBLIC, ownership and superuser status.

    Privileges are gathered per table and grantee first. The pairs of roles and tables that PUBLIC and superusers
    make are the result itself, found by equi-joins within a server.
    """
    table = ["server_id", "db", "schema_name", "table_name"]
    rights = F.array(*map(F.lit, TABLE_RIGHTS))
    engines = server_engines(servers).filter(F.col("engine").isin(*PG_FAMILY)).select("server_id", F.when(
        F.col("engine") == COCKROACHDB, F.array_append(rights, F.lit("BACKUP"))).otherwise(rights).alias("all_rights"))
    known = objects.filter(F.col("kind") == "table").join(engines, "server_id").select(
        "server_id", "db", _blank("schema_name").alias("schema_name"), F.col("name").alias("table_name"), "owner", "all_rights")
    tables = known.drop("owner").distinct()
    users = roles.groupBy("server_id", "user_name").agg(F.max("rolsuper").alias("is_super"))
    held = (grant_rows.filter(F.col("object_type") == "table").withColumn("schema_name", _blank("schema_name")).join(tables, table)
            .groupBy(*table, F.col("grantee").alias("user_name"))
            .agg(F.flatten(F.collect_set(F.when(F.col("privilege") == "ALL", F.col("all_rights")).otherwise(F.array("privilege")))).alias("rights")))
    parts = [
        held.join(users, ["server_id", "user_name"]),
        held.filter(F.col("user_name") == "PUBLIC").drop("user_name").join(users, "server_id"),
        known.withColumnRenamed("owner", "user_name").withColumnRenamed("all_rights", "rights").join(users, ["server_id", "user_name"]),
        tables.withColumnRenamed("all_rights", "rights").join(users.filter("is_super"), "server_id"),
    ]
    columns = ["server_id", "user_name", *table[1:]]
    every = reduce(DataFrame.unionByName, [part.select(*columns, "rights") for part in parts])
    return every.groupBy(*columns).agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("rights")))).alias("privileges"))
