"""Declared privilege specs of users, expanded into desired grant rows.

A declared user lists specs ``{scope, privs, default_privs, priv_type,
grantor_user_name}``. Each spec is classified by level, validated against the
engine's vocabulary and expanded (``ALL`` becomes the level's privileges).
A spec that breaks a rule goes to rejects with a reason; the audit then leaves
that user out entirely, so a bad spec never causes revokes.

A desired row whose ``privilege`` is NULL declares a scope that should hold
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions import mysql as M
from ..functions.engines import COCKROACHDB, MYSQL, PG_FAMILY, POSTGRES
from .catalog import Checked, server_engines
from .declared import PRIV_SPEC, declared_objects, resolve_server_refs

DESIRED_COLUMNS = ("namespace", "resource_name", "ordinal", "server_id", "engine", "grantee", "level", "db",
                   "schema_name", "table_name", "column_name", "owner_role", "privilege")
SCOPE_KEY = ("server_id", "grantee", "level", "db", "schema_name", "table_name", "owner_role")

TABLE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")
# Privileges each engine accepts per level; ALL stands for the whole list.
PG_VOCABULARY = {
    (POSTGRES, "database"): ("CREATE", "CONNECT", "TEMPORARY"),
    (COCKROACHDB, "database"): ("CREATE", "CONNECT", "BACKUP", "RESTORE"),
    (POSTGRES, "schema"): ("CREATE", "USAGE"),
    (COCKROACHDB, "schema"): ("CREATE", "USAGE"),
    (POSTGRES, "table"): TABLE_PRIVILEGES,
    (COCKROACHDB, "table"): TABLE_PRIVILEGES + ("BACKUP",),
}
TABLE_LEVELS = ("table", "all_tables", "default_table")


def _vocab_key(engine, level):
    return F.concat(engine, F.lit(":"), F.when(F.col("level").isin(*TABLE_LEVELS), F.lit("table")).otherwise(level))


def _vocab_map():
    return F.create_map(*[x for (e, lvl), privs in PG_VOCABULARY.items()
                          for x in (F.lit(f"{e}:{lvl}"), F.array(*[F.lit(p) for p in privs]))])


def _tokens(c):
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.upper(F.trim(x))),
                    lambda x: x != "")


def declared_specs(declared: DataFrame, servers: DataFrame, leaving: bool = True) -> DataFrame:
    """One row per declared spec of a resolved user, with the user's server and engine.

    Without ``leaving``, users that are being deleted are left out: nothing is granted to them any more.
    """
    users = resolve_server_refs(declared_objects(declared).filter(F.col("kind") == "User"), servers)
    users = users.filter(F.col("resolution").isin("local", "global")).join(server_engines(servers), "server_id")
    if not leaving:
        users = users.filter(~F.col("deleting"))
    privs = F.from_json(F.get_json_object("spec", "$.db_privs"), T.ArrayType(PRIV_SPEC))
    return users.select("namespace", F.col("name").alias("resource_name"), "server_id", "engine",
                        F.col("user_name").alias("grantee"), "server_privs",
                        F.posexplode_outer(privs).alias("ordinal", "p"))


def expand_pg_specs(declared: DataFrame, servers: DataFrame, spec_rows: DataFrame | None = None) -> Checked:
    """Desired grant rows of PostgreSQL and CockroachDB users, and rejected specs.

    ``spec_rows`` is :func:`declared_specs` when a caller has already stored it.
    """
    if spec_rows is None:
        spec_rows = declared_specs(declared, servers)
    s = spec_rows.filter(F.col("engine").isin(*PG_FAMILY) & F.col("p").isNotNull())
    scope = F.coalesce(F.col("p.scope"), F.lit(""))
    privs = F.coalesce(F.col("p.privs"), F.lit(""))
    dprivs = F.coalesce(F.col("p.default_privs"), F.lit(""))
    ptype = F.coalesce(F.col("p.priv_type"), F.lit(""))
    parts = F.split(scope, r"\.")
    n = F.size(parts)
    has_p, has_d = F.trim(privs) != "", F.trim(dprivs) != ""
    s = s.select("*", parts.alias("_parts"), n.alias("_n"), has_p.alias("_hp"), has_d.alias("_hd"),
                 ptype.alias("_pt"), privs.alias("_privs"), dprivs.alias("_dprivs"),
                 F.coalesce(F.col("p.grantor_user_name"), F.lit("")).alias("_grantor"))
    P = F.col
    first = F.get(P("_parts"), 0)
    second = F.get(P("_parts"), 1)
    third = F.get(P("_parts"), 2)
    colon = F.contains(P("_privs"), F.lit(":"))
    level = (
        F.when((P("_hp") & P("_hd")) | F.contains(P("_privs"), F.lit("/")), F.lit(None))
        .when((P("_pt") != "") & P("_hd"), F.lit(None))
        .when((P("_pt") == "table") & (P("_n") == 3) & (third == "ALL"), F.lit("all_tables"))
        .when((P("_pt") == "table") & (P("_n") == 2) & (second == "ALL"), F.lit(None))
        .when(P("_pt") == "database", F.lit("database"))
        .when((P("_pt") == "schema") & (P("_n") == 2), F.lit("schema"))
        .when((P("_pt") == "table") & P("_n").isin(2, 3), F.lit("table"))
        .when(P("_pt") == "defaultTable", F.lit("default_table"))
        .when(P("_pt") != "", F.lit(None))
        .when(P("_hp") & colon, F.lit("table"))
        .when(P("_hp") & (P("_n") == 2), F.lit("schema"))
        .when(P("_hp") & (P("_n") == 1), F.lit("database"))
        .when(P("_hd") & (P("_n") == 2) & (second == "TABLES"), F.lit("default_table"))
    )
    reason = (
        F.when(P("_hp") & P("_hd"), F.lit("both privs and default_privs"))
        .when(F.contains(P("_privs"), F.lit("/")), F.lit("the /table:privs form is not supported"))
        .when((P("_pt") != "") & P("_hd"), F.lit("priv_type with default_privs"))
        .when((P("_pt") == "table") & (P("_n") == 2) & (second == "ALL"), F.lit("db.ALL is not a table scope"))
        .when(~P("_pt").isin("", "database", "schema", "table", "defaultTable"), F.lit("unknown priv_type"))
        .when(P("_pt").isin("schema", "table"), F.lit("scope has the wrong number of parts"))
        .when(P("_hp") & ~colon & (P("_n") > 2), F.lit("schema scope must have two parts"))
        .when(P("_hd"), F.lit("default privileges need a db.TABLES scope"))
        .otherwise(F.lit("no privs or default_privs"))
    )
    s = s.withColumn("level", level).withColumn("_reason", F.when(P("level").isNull(), reason))
    colon_table = F.element_at(F.split(P("_privs"), ":"), 1)
    colon_privs = F.element_at(F.split(P("_privs"), ":"), 2)
    s = s.select(
        "*",
        first.alias("db"),
        F.when(P("level") == "schema", second)
        .when(P("level") == "all_tables", second)
        .when((P("level") == "table") & colon, F.lit("public"))
        .when((P("level") == "table") & (P("_n") == 3), second)
        .when(P("level") == "table", F.lit("public"))
        .otherwise(F.lit("")).alias("schema_name"),
        F.when((P("level") == "table") & colon, F.trim(colon_table))
        .when((P("level") == "table") & (P("_n") == 3), third)
        .when(P("level") == "table", second)
        .otherwise(F.lit("")).alias("table_name"),
        F.when(P("level") == "default_table", P("_grantor")).otherwise(F.lit("")).alias("owner_role"),
        F.when((P("level") == "table") & colon, _tokens(colon_privs))
        .when(P("_hd") & (P("level") == "default_table"), _tokens(P("_dprivs")))
        .otherwise(_tokens(P("_privs"))).alias("_raw_tokens"),
    )
    toks = F.transform(P("_raw_tokens"), lambda t: F.when(t == "TEMP", F.lit("TEMPORARY")).otherwise(t))
    vocab = _vocab_map()[_vocab_key(P("engine"), P("level"))]
    all_ok = P("level") != "schema"
    bad = F.array_except(F.array_remove(toks, "ALL"), vocab)
    s = s.withColumn("_toks", toks).withColumn("_bad", bad).withColumn(
        "_reason", F.coalesce(
            P("_reason"),
            F.when((P("level") == "default_table") & (P("owner_role") == ""), F.lit("default privileges need a grantor")),
            F.when(F.array_contains(toks, "ALL") & ~all_ok, F.lit("ALL is not valid on a schema")),
            F.when(F.size(P("_bad")) > 0, F.concat(F.lit("invalid privileges: "), F.array_join(P("_bad"), ", ")))))
    expanded = F.when(F.array_contains(P("_toks"), "ALL"),
                      F.array_union(F.array_remove(P("_toks"), "ALL"), vocab)).otherwise(F.array_distinct(P("_toks")))
    good = s.filter(P("_reason").isNull()).select(
        "namespace", "resource_name", "ordinal", "server_id", "engine", "grantee", "level", "db", "schema_name",
        "table_name", F.lit("").alias("column_name"), "owner_role",
        F.explode_outer(expanded).alias("privilege"))
    rejects = s.filter(P("_reason").isNotNull()).select(
        "namespace", "resource_name", "ordinal", "server_id", "engine", "grantee",
        F.col("p.scope").alias("scope"), F.col("p.privs").alias("privs"),
        F.col("p.default_privs").alias("default_privs"), F.col("p.priv_type").alias("priv_type"),
        F.col("_reason").alias("reason"))
    return Checked(last_spec_wins(good), rejects)


def last_spec_wins(desired: DataFrame) -> DataFrame:
    """When a scope is declared twice the later spec wins; ``all_tables`` specs add up.

    The latest ordinal per scope comes from a window over the scope, so the
    rows are read once instead of being joined back to their own aggregate.
    A scope holds the rows of one user's specs for it, a bounded group.
    """
    last = F.max("ordinal").over(Window.partitionBy(*SCOPE_KEY))
    kept = desired.withColumn("_last", last).filter(
        (F.col("level") == "all_tables") | (F.col("ordinal") == F.col("_last")))
    return kept.drop("_last").select(*DESIRED_COLUMNS).distinct()


def expand_mysql_specs(declared: DataFrame, servers: DataFrame, spec_rows: DataFrame | None = None) -> Checked:
    """Desired grant rows of MySQL users (columns, server privileges, implicit USAGE), and rejects."""
    if spec_rows is None:
        spec_rows = declared_specs(declared, servers)
    s = spec_rows.filter(F.col("engine") == MYSQL)
    server_spec = F.struct(F.lit("*.*").alias("scope"), F.col("server_privs").alias("privs"))
    specs = s.filter(F.col("p").isNotNull()).select(
        "namespace", "resource_name", "server_id", "engine", "grantee", "ordinal",
        F.col("p.scope").alias("scope"), F.col("p.privs").alias("privs"))
    users = s.select("namespace", "resource_name", "server_id", "engine", "grantee", "server_privs").distinct()
    server_rows = users.filter(F.trim(F.coalesce("server_privs", F.lit(""))) != "").select(
        "namespace", "resource_name", "server_id", "engine", "grantee", F.lit(1 << 30).alias("ordinal"),
        server_spec["scope"].alias("scope"), server_spec["privs"].alias("privs"))
    has_server_scope = (specs.filter(F.trim("scope") == "*.*").select("server_id", "grantee").distinct()
                        .unionByName(server_rows.select("server_id", "grantee")).distinct())
    usage_rows = users.join(has_server_scope, ["server_id", "grantee"], "left_anti").select(
        "namespace", "resource_name", "server_id", "engine", "grantee", F.lit(1 << 30).alias("ordinal"),
        F.lit("*.*").alias("scope"), F.lit("USAGE").alias("privs"))
    allspecs = specs.unionByName(server_rows).unionByName(usage_rows)
    routine = F.upper(F.trim("scope")).rlike(r"^(PROCEDURE|FUNCTION)\s")
    db_raw, t_raw = M.scope_parts(F.col("scope"))
    a = allspecs.select("*", db_raw.alias("_db"), t_raw.alias("_t"), M.split_privileges(F.coalesce(
        "privs", F.lit(""))).alias("_items"))
    names = F.transform(F.col("_items"), lambda i: F.when(M.privilege_name(i) == "GRANT OPTION", F.lit("GRANT"))
                        .otherwise(M.privilege_name(i)))
    valid = F.array(*[F.lit(p) for p in M.VALID_PRIVILEGES])
    a = a.withColumn("_names", names).withColumn("_bad", F.array_except(F.col("_names"), valid))
    reason = (F.when(routine, F.lit("routine grants are not supported"))
              .when(F.col("_db").isNull(), F.lit("scope does not parse"))
              .when(F.size("_items") == 0, F.lit("no privileges"))
              .when(F.size("_bad") > 0, F.concat(F.lit("invalid privileges: "), F.array_join("_bad", ", "))))
    a = a.withColumn("_reason", reason)
    ok = a.filter(F.col("_reason").isNull()).withColumn("level", M.scope_level(F.col("_db"), F.col("_t")))
    per_item = ok.select("namespace", "resource_name", "ordinal", "server_id", "engine", "grantee", "level",
                         M.name_part(F.col("_db")).alias("db"), M.name_part(F.col("_t")).alias("table_name"),
                         F.explode("_items").alias("item"))
    name = M.privilege_name(F.col("item"))
    good = per_item.select(
        "namespace", "resource_name", "ordinal", "server_id", "engine",
        F.concat("grantee", F.lit("@%")).alias("grantee"), "level", "db", F.lit("").alias("schema_name"),
        "table_name", F.explode_outer(M.privilege_columns(F.col("item"))).alias("column_name"),
        F.lit("").alias("owner_role"),
        F.when(name == "GRANT OPTION", F.lit("GRANT")).otherwise(name).alias("privilege"))
    good = good.withColumn("column_name", F.coalesce("column_name", F.lit("")))
    rejects = a.filter(F.col("_reason").isNotNull()).select(
        "namespace", "resource_name", "ordinal", "server_id", "engine", "grantee", "scope", "privs",
        F.lit(None).cast("string").alias("default_privs"), F.lit(None).cast("string").alias("priv_type"),
        F.col("_reason").alias("reason"))
    return Checked(last_spec_wins(good), rejects)


def desired_grants(declared: DataFrame, servers: DataFrame, spec_rows: DataFrame | None = None) -> Checked:
    """Desired rows of all engines, with users that have any rejected spec left out.

    Rows and rejects both derive from the declared specs; a caller that
    stores ``spec_rows`` once lets both read the stored table.
    """
    if spec_rows is None:
        spec_rows = declared_specs(declared, servers)
    pg = expand_pg_specs(declared, servers, spec_rows)
    my = expand_mysql_specs(declared, servers, spec_rows)
    rejects = pg.rejects.unionByName(my.rejects)
    # By account, not by resource: another resource may declare the same account, whose grants are as uncertain.
    bad_users = rejects.select("server_id", F.col("grantee").alias("_user")).distinct()
    user = F.when(F.col("engine") == MYSQL, F.regexp_replace("grantee", "@%$", "")).otherwise(F.col("grantee"))
    rows = (pg.rows.unionByName(my.rows).withColumn("_user", user)
            .join(bad_users, ["server_id", "_user"], "left_anti").drop("_user"))
    return Checked(rows, rejects)

