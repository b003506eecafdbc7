"""Access audit: desired against observed grants, the change plan, offboarding and fleet health.

Drift is one full outer join on the complete grant key after each side has
been limited to the reach of its engine:

- PostgreSQL and CockroachDB compare only declared scopes, so grants on
  undeclared scopes survive.
- MySQL compares everything a declared user holds on host ``%``.
- ``all_tables`` never revokes; its observed side is whether the privilege is
  held on every table of the schema.
- USAGE on MySQL and "hold nothing" rows are dropped only after the reach is
  worked out, so a scope declared empty still gets its grants revoked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.engines import MYSQL, PG_FAMILY
from ..functions.text import quote_ident
from .catalog import list_objects, normalize_servers, server_inventory, superuser_inventory
from .grants import accessible_databases, collect_grants, schema_wide_coverage
from .history import latest_backup_polls
from .specs import SCOPE_KEY

GRANT_KEY = SCOPE_KEY + ("column_name", "privilege")


def observed_for_drift(observed: DataFrame, coverage: DataFrame) -> DataFrame:
    """Observed grants in drift shape, with ``all_tables`` rows for privileges held schema-wide."""
    obs = observed.select(*GRANT_KEY, "engine")
    held = coverage.filter(F.col("held")).select(
        "server_id", "grantee", F.lit("all_tables").alias("level"), "db", "schema_name",
        F.lit("").alias("table_name"), F.lit("").alias("owner_role"), F.lit("").alias("column_name"),
        "privilege", F.lit(None).cast("string").alias("engine"))
    return obs.unionByName(held)


def grant_drift(desired: DataFrame, observed: DataFrame) -> DataFrame:
    """``keep``, ``grant`` or ``revoke`` per grant within each engine's reach.

    Both sides are read several times (reach, wanted and held rows), so pass
    stored tables; the audit jobs checkpoint them first.
    """
    d = desired.select(*GRANT_KEY, "engine")
    pg_scopes = d.filter(F.col("engine").isin(*PG_FAMILY)).select(*SCOPE_KEY).distinct()
    my_users = d.filter(F.col("engine") == MYSQL).select("server_id", "grantee").distinct()
    o = observed.select(*GRANT_KEY)
    o_pg = o.filter(F.col("level") != "all_tables").join(pg_scopes, list(SCOPE_KEY), "left_semi")
    o_all = (o.filter(F.col("level") == "all_tables")
             .join(d.filter(F.col("level") == "all_tables").select(*GRANT_KEY), list(GRANT_KEY), "left_semi"))
    o_my = o.join(my_users, ["server_id", "grantee"], "left_semi")
    in_reach = (o_pg.withColumn("_my", F.lit(False)).unionByName(o_all.withColumn("_my", F.lit(False)))
                .unionByName(o_my.withColumn("_my", F.lit(True))).distinct())

    def usable(is_mysql):
        # MySQL USAGE means "no privileges"; elsewhere USAGE is a privilege like any other.
        return F.col("privilege").isNotNull() & ~(is_mysql & (F.col("privilege") == "USAGE"))

    want = (d.filter(usable(F.col("engine") == MYSQL)).select(*GRANT_KEY).distinct()
            .withColumn("_d", F.lit(True)))
    have = in_reach.filter(usable(F.col("_my"))).drop("_my").distinct().withColumn("_o", F.lit(True))
    j = want.join(have, list(GRANT_KEY), "full_outer")
    action = (F.when(F.col("_d") & F.col("_o"), F.lit("keep")).when(F.col("_d"), F.lit("grant"))
              .otherwise(F.lit("revoke")))
    engines = d.select("server_id", "engine").distinct()
    return j.withColumn("action", action).drop("_d", "_o").join(engines, "server_id", "left")


def pg_target(level, db, schema, table) -> F.Column:
    """How a GRANT or REVOKE statement names an object of PostgreSQL and CockroachDB."""
    q = quote_ident
    return (F.when(level == "database", F.concat(F.lit("DATABASE "), q(db)))
            .when(level == "schema", F.concat(F.lit("SCHEMA "), q(schema)))
            .when(level == "table", F.concat(F.lit("TABLE "), q(schema), F.lit("."), q(table)))
            .when(level == "all_tables", F.concat(F.lit("ALL TABLES IN SCHEMA "), q(schema))))


def _bq(c) -> F.Column:
    return quote_ident(c, "`")


def _my_target(level, db, table) -> F.Column:
    bq = _bq
    return (F.when(level == "server", F.lit("*.*"))
            .when(level == "database", F.concat(bq(db), F.lit(".*")))
            .otherwise(F.concat(bq(db), F.lit("."), bq(table))))


def grant_change_plan(drift: DataFrame) -> DataFrame:
    """One reviewed statement per scope and action; revokes come first (step 1)."""
    changes = drift.filter(F.col("action").isin("grant", "revoke"))
    # fold column lists into their privilege: SELECT (`A`, `B`)
    # A privilege on the whole table stays apart from the same one on some columns.
    on_columns = (F.col("column_name") != "").alias("_on_columns")
    per_priv = changes.groupBy(*SCOPE_KEY, "engine", "action", "privilege", on_columns).agg(
        F.sort_array(F.collect_set(F.when(F.col("column_name") != "", F.col("column_name")))).alias("_cols"))
    cols_text = F.array_join(F.transform("_cols", lambda c: quote_ident(c, "`")), ", ")
    p_text = F.when(F.size("_cols") > 0, F.concat("privilege", F.lit(" ("), cols_text, F.lit(")"))).otherwise(
        F.col("privilege"))
    per_priv = per_priv.withColumn("_text", p_text)
    folded = per_priv.groupBy(*SCOPE_KEY, "engine", "action").agg(
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("privilege") != "GRANT", F.col("_text")))), ", ")
        .alias("privileges"),
        F.max(F.col("privilege") == "GRANT").alias("_grant_option"))
    is_grant = F.col("action") == "grant"
    verb = F.when(is_grant, F.lit("GRANT ")).otherwise(F.lit("REVOKE "))
    prep = F.when(is_grant, F.lit(" TO ")).otherwise(F.lit(" FROM "))
    pg_user = F.when(F.col("grantee") == "PUBLIC", F.lit("PUBLIC")).otherwise(quote_ident("grantee"))
    pg_stmt = F.when(
        F.col("level") == "default_table",
        F.concat(F.lit("ALTER DEFAULT PRIVILEGES FOR ROLE "), quote_ident("owner_role"), F.lit(" "), verb,
                 F.col("privileges"), F.lit(" ON TABLES"), prep, pg_user, F.lit(";"))
    ).otherwise(F.concat(verb, F.col("privileges"), F.lit(" ON "),
                         pg_target(F.col("level"), F.col("db"), F.col("schema_name"), F.col("table_name")), prep, pg_user, F.lit(";")))
    user = F.regexp_extract("grantee", r"^(.*)@([^@]*)$", 1)
    host = F.regexp_extract("grantee", r"^(.*)@([^@]*)$", 2)
    my_account = F.concat(quote_ident(user, "'"), F.lit("@"), quote_ident(host, "'"))
    my_privs = F.when(F.col("privileges") != "", F.col("privileges"))
    my_grant = F.concat(
        F.lit("GRANT "), F.coalesce(my_privs, F.lit("USAGE")), F.lit(" ON "),
        _my_target(F.col("level"), F.col("db"), F.col("table_name")), F.lit(" TO "), my_account,
        F.when(F.col("_grant_option"), F.lit(" WITH GRANT OPTION")).otherwise(F.lit("")), F.lit(";"))
    my_revoke = F.concat(
        F.lit("REVOKE "),
        F.concat_ws(", ", my_privs, F.when(F.col("_grant_option"), F.lit("GRANT OPTION"))),
        F.lit(" ON "), _my_target(F.col("level"), F.col("db"), F.col("table_name")), F.lit(" FROM "),
        my_account, F.lit(";"))
    statement = F.when(F.col("engine") == MYSQL, F.when(is_grant, my_grant).otherwise(my_revoke)).otherwise(pg_stmt)
    privileges = F.concat_ws(", ", my_privs, F.when(F.col("_grant_option"), F.lit("GRANT")))
    return folded.select(
        *SCOPE_KEY, "engine", F.when(is_grant, F.lit(2)).otherwise(F.lit(1)).alias("step"), "action",
        privileges.alias("privileges"), statement.alias("statement"))


def offboarding_impact(users: DataFrame, desired: DataFrame, rejects: DataFrame, objects: DataFrame, roles: DataFrame,
                       acls: DataFrame, grant_rows: DataFrame, servers: DataFrame) -> DataFrame:
    """For each departing user, the ordered steps of its removal and what each touches.

    ``users`` holds ``server_id, engine, user_name, drop_on_deletion, deleting,
    revoke_privileges, drop_owned, reassign_owned_to``. Steps: 1 drop owned
    objects per accessible database, 2 reassign them, 3 revoke each declared
    spec (a default-table spec also revokes on all tables of each visible
    schema of its database), 4 drop the user. 1 with 2, any option on MySQL,
    or revoking from a user with a spec in ``rejects`` makes the plan ``invalid``.
    """
    leaving = users.filter(F.col("deleting") & F.col("drop_on_deletion"))
    reassign = F.coalesce(F.col("reassign_owned_to"), F.lit("")) != ""
    drop_owned = F.coalesce(F.col("drop_owned"), F.lit(False))
    revoke = F.coalesce(F.col("revoke_privileges"), F.lit(False))
    invalid = (drop_owned & reassign) | ((F.col("engine") == MYSQL) & (drop_owned | reassign | revoke))
    unclear = rejects.select("server_id", F.col("grantee").alias("user_name")).distinct().withColumn("_unclear", F.lit(True))
    leaving = (leaving.join(unclear, ["server_id", "user_name"], "left")
               .withColumn("_unclear", F.coalesce("_unclear", F.lit(False)) & revoke & ~invalid)
               .withColumn("_invalid", invalid | F.col("_unclear")))
    bad = leaving.filter("_invalid").select(
        "server_id", "user_name", F.lit(0).alias("step"),
        F.when(F.col("_unclear"), F.lit("invalid: a declared privilege spec of the user is rejected"))
        .when(F.col("engine") == MYSQL, F.lit("invalid: drop options are not supported on MySQL"))
        .otherwise(F.lit("invalid: drop_owned and reassign_owned_to together")).alias("action"),
        F.lit("").alias("db"), F.lit("").alias("object_name"))
    ok = leaving.filter(~F.col("_invalid"))
    access = accessible_databases(roles, objects, acls, grant_rows, servers)
    per_db = ok.join(access, ["server_id", "user_name"])
    u = quote_ident("user_name")
    step1 = per_db.filter(drop_owned).select(
        "server_id", "user_name", F.lit(1).alias("step"), F.concat(F.lit("DROP OWNED BY "), u, F.lit(";")).alias(
            "action"), "db", F.lit("").alias("object_name"))
    step2 = per_db.filter(reassign).select(
        "server_id", "user_name", F.lit(2).alias("step"),
        F.concat(F.lit("REASSIGN OWNED BY "), u, F.lit(" TO "), quote_ident("reassign_owned_to"), F.lit(";")).alias(
            "action"), "db", F.lit("").alias("object_name"))
    specs = (desired.filter(F.col("engine").isin(*PG_FAMILY))
             .select("server_id", F.col("grantee").alias("user_name"), "level", "db", "schema_name", "table_name",
                     "owner_role").distinct()
             .join(ok.filter(revoke).select("server_id", "user_name"), ["server_id", "user_name"], "left_semi"))
    schemas = (list_objects(objects, servers).filter(F.col("kind") == "schema")
               .select("server_id", "db", F.col("name").alias("schema_name")))
    default_extra = (specs.filter(F.col("level") == "default_table").drop("schema_name")
                     .join(schemas, ["server_id", "db"])
                     .select("server_id", "user_name", F.lit("all_tables").alias("level"), "db", "schema_name",
                             F.lit("").alias("table_name"), F.lit("").alias("owner_role")))
    revokes = specs.unionByName(default_extra).distinct()
    obj = (F.when(F.col("level") == "table", F.concat_ws(".", "schema_name", "table_name"))
           .when(F.col("level") == "default_table", F.col("owner_role"))
           .otherwise(F.col("schema_name")))
    step3 = revokes.select("server_id", "user_name", F.lit(3).alias("step"),
                           F.concat(F.lit("REVOKE "), F.col("level")).alias("action"), "db", obj.alias("object_name"))
    step4 = ok.select("server_id", "user_name", F.lit(4).alias("step"),
                      F.concat(F.lit("DROP USER "), u, F.lit(";")).alias("action"), F.lit("").alias("db"),
                      F.lit("").alias("object_name"))
    return bad.unionByName(step1).unionByName(step2).unionByName(step3).unionByName(step4)


RECENT_JOBS_FROM = "2026-12-25 00:00:00"


def fleet_health_report(servers: DataFrame, objects: DataFrame, roles: DataFrame, jobs: DataFrame,
                        grant_rows: DataFrame) -> DataFrame:
    """One line per server: reachability, object counts, recent backup outcomes, PUBLIC exposure.

    Every part is aggregated to one row per server before the joins.
    """
    base = normalize_servers(servers).rows.select("server_id", "engine", "reachable")
    inv = server_inventory(servers, objects, roles).select(
        "server_id", F.size("databases").cast("bigint").alias("n_databases"),
        F.size("users").cast("bigint").alias("n_users"))
    sup = superuser_inventory(roles, servers).groupBy("server_id").agg(F.count(F.lit(1)).alias("n_superusers"))
    since = F.to_utc_timestamp(F.lit(RECENT_JOBS_FROM), "UTC")
    recent = latest_backup_polls(jobs).filter(F.col("created") >= since).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("n_backup_jobs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed_jobs"))
    pub = (grant_rows.filter((F.col("grantee") == "PUBLIC") & (F.col("object_type") == "table"))
           .select("server_id", "db", "schema_name", "table_name").distinct()
           .groupBy("server_id").agg(F.count(F.lit(1)).alias("n_public_tables")))
    out = base
    for part in (inv, sup, recent, pub):
        out = out.join(part, "server_id", "left")
    counts = ["n_databases", "n_users", "n_superusers", "n_backup_jobs", "n_failed_jobs", "n_public_tables"]
    return out.select("server_id", "engine", "reachable",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def observed_grants(grant_rows, acls, mysql_lines, servers, objects) -> DataFrame:
    """Observed side of the audit: every collected grant plus schema-wide holdings."""
    collected = collect_grants(grant_rows, acls, mysql_lines, servers)
    # Coverage counts the collected grants, in which an ALL already stands for its privileges.
    on_tables = collected.filter((F.col("level") == "table") & F.col("engine").isin(*PG_FAMILY)).withColumnRenamed("level", "object_type")
    return observed_for_drift(collected, schema_wide_coverage(objects, on_tables, servers))


def grant_drift_history(runs: DataFrame, drift: DataFrame) -> DataFrame:
    """Per audit run and scope: drift items that are new, resolved or persisting since the server's previous run.

    An item is a distinct privilege to grant or revoke. Runs that broke off do not count. Each item is sent to its
    own run and to the next one, where the two sides meet in one grouped count; NULL and ``''`` are the same.
    """
    order = Window.partitionBy("server_id").orderBy("started_at", "run_id")
    finished = runs.filter(F.col("finished_at").isNotNull()).select(
        "run_id", "server_id", F.lead("run_id").over(order).alias("next_run"))
    scope = ["grantee", "level", "db", "schema_name", "table_name", "owner_role"]
    items = (drift.filter(F.col("action").isin("grant", "revoke"))
             .select("run_id", *[F.coalesce(c, F.lit("")).alias(c) for c in (*scope, "column_name", "privilege")], "action")
             .distinct().join(finished, "run_id"))
    sides = F.explode(F.array(F.struct(F.col("run_id").alias("run"), F.lit(1).alias("now")),
                              F.struct(F.col("next_run").alias("run"), F.lit(2).alias("now")))).alias("side")
    met = (items.select("server_id", *scope, "column_name", "privilege", "action", sides).filter("side.run IS NOT NULL")
           .groupBy(F.col("side.run").alias("run_id"), "server_id", *scope, "column_name", "privilege", "action")
           .agg(F.sum("side.now").alias("met")))
    return met.groupBy("run_id", "server_id", *scope).agg(
        *[F.count(F.when(F.col("met") == n, 1)).alias(name) for n, name in ((1, "n_new"), (2, "n_resolved"), (3, "n_persisting"))])
