"""Jobs of the access audit: decoding observed grants, expanding declared ones, drift and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import acl as A
from ..operators import audit, grantexport, grants, graph, specs
from ..operators.declared import declared_objects, resolve_server_refs
from ..operators.catalog import server_engines
from ..sources.tables import Tables
from .catalog import KNOWN_SERVERS_CTE, LIST_OBJECTS_CTE, NORMALIZE_SERVERS_SQL, SERVER_INVENTORY_SQL, SUPERUSER_INVENTORY_SQL
from .common import write_rejects
from .history import JOB_STATUS_SQL


def _acl_decode_sql(source_filter: str, keep: str, letters: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in letters.items())
    return f"""
WITH items AS (
  SELECT {keep}, unnest(regexp_extract_all(regexp_extract(acl, '^\\{{(.*)\\}}$', 1), '{A.RAW_ITEM}')) AS item
  FROM acl_strings WHERE {source_filter} AND acl IS NOT NULL
),
parsed AS (
  SELECT {keep}, regexp_extract(item, '{A.ITEM}', 1) AS g,
         unnest(regexp_extract_all(regexp_extract(item, '{A.ITEM}', 2), '[A-Za-z]')) AS letter
  FROM items WHERE regexp_matches(item, '{A.ITEM}')
)
SELECT DISTINCT {keep},
       CASE WHEN g = '' THEN 'PUBLIC' WHEN starts_with(g, '"') THEN replace(g[2:-2], '""', '"') ELSE g END
         AS grantee,
       CASE letter {cases} END AS privilege
FROM parsed WHERE (CASE letter {cases} END) IS NOT NULL
"""


DECODE_DATABASE_ACLS_SQL = _acl_decode_sql("source = 'pg_database'", "server_id, db", A.DATABASE_LETTERS)

DECODE_DEFAULT_ACLS_SQL = _acl_decode_sql(
    "source = 'pg_default_acl' AND object_type = 'r' AND schema_name IS NULL", "server_id, db, owner_role",
    A.TABLE_LETTERS)

SCHEMA_WIDE_COVERAGE_SQL = "WITH" + LIST_OBJECTS_CTE + """,
schemas AS (
  SELECT o.server_id, o.db, o.name AS schema_name FROM visible_objects o JOIN known k USING (server_id)
  WHERE o.kind = 'schema' AND k.engine IN ('postgres', 'cockroachdb')
),
tabs AS (SELECT DISTINCT server_id, db, schema_name, name AS table_name FROM catalog_objects WHERE kind = 'table'),
tg AS (SELECT DISTINCT server_id, db, schema_name, table_name, grantee, privilege FROM grant_rows
       WHERE object_type = 'table'),
pairs AS (SELECT DISTINCT server_id, db, schema_name, grantee, privilege FROM tg),
counted AS (
SELECT p.server_id, p.db, p.schema_name, p.grantee, p.privilege,
       (SELECT count(*) FROM tabs t WHERE t.server_id = p.server_id AND t.db = p.db
          AND t.schema_name = p.schema_name) AS n_tables,
       (SELECT count(*) FROM tabs t WHERE t.server_id = p.server_id AND t.db = p.db
          AND t.schema_name = p.schema_name AND NOT EXISTS (
            SELECT 1 FROM tg WHERE tg.server_id = t.server_id AND tg.db = t.db AND tg.schema_name = t.schema_name
              AND tg.table_name = t.table_name AND tg.grantee = p.grantee AND tg.privilege = p.privilege))
         AS n_missing
FROM pairs p WHERE EXISTS (SELECT 1 FROM schemas s WHERE s.server_id = p.server_id AND s.db = p.db
                           AND s.schema_name = p.schema_name)
)
SELECT *, n_missing = 0 AS held FROM counted
"""

ACCESSIBLE_DATABASES_SQL = "WITH" + LIST_OBJECTS_CTE + """,
pgish AS (SELECT server_id, engine FROM known WHERE engine IN ('postgres', 'cockroachdb')),
dbs AS (
  SELECT DISTINCT o.server_id, o.name AS db FROM visible_objects o JOIN pgish USING (server_id)
  WHERE o.kind = 'database' AND o.name NOT IN ('template0', 'template1', 'postgres')
),
db_acl AS (SELECT * FROM (""" + DECODE_DATABASE_ACLS_SQL + """)),
connects AS (
  SELECT a.server_id, a.db, a.grantee FROM db_acl a JOIN pgish p USING (server_id)
  WHERE p.engine = 'postgres' AND a.privilege = 'CONNECT'
  UNION SELECT s.server_id, s.db, 'PUBLIC' FROM acl_strings s JOIN pgish p USING (server_id)
  WHERE p.engine = 'postgres' AND s.source = 'pg_database' AND s.acl IS NULL
  UNION SELECT g.server_id, g.db, g.grantee FROM grant_rows g JOIN pgish p USING (server_id)
  WHERE p.engine = 'cockroachdb' AND g.object_type = 'database' AND g.privilege IN ('CONNECT', 'ALL')
),
users AS (SELECT DISTINCT r.server_id, r.user_name, r.rolsuper FROM db_roles r JOIN pgish USING (server_id))
SELECT DISTINCT u.server_id, u.user_name, d.db FROM users u JOIN dbs d USING (server_id)
WHERE u.rolsuper
   OR EXISTS (SELECT 1 FROM connects c WHERE c.server_id = d.server_id AND c.db = d.db
              AND (c.grantee = u.user_name OR c.grantee = 'PUBLIC'))
"""

PUBLIC_EXPOSURE_SQL = """
WITH db_acl AS (SELECT * FROM (""" + DECODE_DATABASE_ACLS_SQL + """)),
tabs AS (
  SELECT server_id, db, count(DISTINCT (schema_name, table_name)) AS n_tables,
         list(DISTINCT privilege ORDER BY privilege) AS table_privileges
  FROM grant_rows WHERE object_type = 'table' AND grantee = 'PUBLIC' GROUP BY ALL
),
dbp AS (
  SELECT server_id, db, list(DISTINCT privilege ORDER BY privilege) AS database_privileges FROM (
    SELECT server_id, db, privilege FROM grant_rows WHERE object_type = 'database' AND grantee = 'PUBLIC'
    UNION ALL SELECT server_id, db, privilege FROM db_acl WHERE grantee = 'PUBLIC'
    UNION ALL SELECT server_id, db, unnest(['CONNECT', 'TEMPORARY']) FROM acl_strings
      WHERE source = 'pg_database' AND acl IS NULL
  ) GROUP BY ALL
)
SELECT coalesce(t.server_id, d.server_id) AS server_id, coalesce(t.db, d.db) AS db,
       coalesce(t.n_tables, 0) AS n_tables, coalesce(t.table_privileges, []) AS table_privileges,
       coalesce(d.database_privileges, []) AS database_privileges
FROM tabs t FULL OUTER JOIN dbp d ON t.server_id = d.server_id AND t.db = d.db
"""

GRANTEE_PRIVILEGE_MATRIX_SQL = """
SELECT server_id, grantee, privilege, count(DISTINCT (db, schema_name, table_name)) AS n_tables,
       count(DISTINCT db) AS n_databases
FROM grant_rows WHERE object_type = 'table' GROUP BY ALL
"""

# The collected grants of PostgreSQL and CockroachDB servers: grant rows (CockroachDB ALL expanded),
# decoded database ACLs and decoded default table ACLs, with '' for parts that do not apply.
PG_COLLECTED_GRANTS_SQL = "WITH" + KNOWN_SERVERS_CTE + f""",
crdb_all(level, privilege) AS (VALUES
  ('database', 'CREATE'), ('database', 'CONNECT'), ('database', 'BACKUP'), ('database', 'RESTORE'),
  ('table', 'SELECT'), ('table', 'INSERT'), ('table', 'UPDATE'), ('table', 'DELETE'), ('table', 'TRUNCATE'),
  ('table', 'REFERENCES'), ('table', 'TRIGGER'), ('table', 'BACKUP')),
gr AS (
  SELECT g.server_id, k.engine, g.grantee, g.object_type AS level, coalesce(g.db, '') AS db,
         coalesce(g.schema_name, '') AS schema_name, coalesce(g.table_name, '') AS table_name,
         '' AS column_name, '' AS owner_role, g.privilege
  FROM grant_rows g JOIN known k USING (server_id)
  WHERE k.engine IN ('postgres', 'cockroachdb')
),
expanded AS (
  SELECT server_id, engine, grantee, level, db, schema_name, table_name, column_name, owner_role, privilege
  FROM gr WHERE NOT (engine = 'cockroachdb' AND privilege = 'ALL' AND level IN ('database', 'table'))
  UNION ALL
  SELECT g.server_id, g.engine, g.grantee, g.level, g.db, g.schema_name, g.table_name, g.column_name,
         g.owner_role, a.privilege
  FROM gr g JOIN crdb_all a ON a.level = g.level
  WHERE g.engine = 'cockroachdb' AND g.privilege = 'ALL'
),
db_acl AS ({DECODE_DATABASE_ACLS_SQL}),
def_acl AS ({DECODE_DEFAULT_ACLS_SQL})
SELECT DISTINCT * FROM (
  SELECT * FROM expanded
  UNION ALL
  SELECT a.server_id, k.engine, a.grantee, 'database', a.db, '', '', '', '', a.privilege
  FROM db_acl a JOIN known k USING (server_id) WHERE k.engine IN ('postgres', 'cockroachdb')
  UNION ALL
  SELECT a.server_id, k.engine, a.grantee, 'default_table', a.db, '', '', '', coalesce(a.owner_role, ''),
         a.privilege
  FROM def_acl a JOIN known k USING (server_id) WHERE k.engine IN ('postgres', 'cockroachdb')
)
"""

# Per normalised server: inventory sizes, superusers, recent backup jobs and tables open to PUBLIC.
FLEET_HEALTH_REPORT_SQL = f"""
WITH servers AS ({NORMALIZE_SERVERS_SQL}),
inventory AS ({SERVER_INVENTORY_SQL}),
supers AS ({SUPERUSER_INVENTORY_SQL}),
jobs AS ({JOB_STATUS_SQL}),
recent AS (SELECT * FROM jobs WHERE created >= TIMESTAMPTZ '{audit.RECENT_JOBS_FROM}+00')
SELECT s.server_id, s.engine, s.reachable,
       coalesce((SELECT len(i.databases) FROM inventory i WHERE i.server_id = s.server_id), 0) AS n_databases,
       coalesce((SELECT len(i.users) FROM inventory i WHERE i.server_id = s.server_id), 0) AS n_users,
       (SELECT count(*) FROM supers u WHERE u.server_id = s.server_id) AS n_superusers,
       (SELECT count(*) FROM recent r WHERE r.server_id = s.server_id) AS n_backup_jobs,
       (SELECT count(*) FROM recent r WHERE r.server_id = s.server_id AND r.status = 'failed') AS n_failed_jobs,
       (SELECT count(*) FROM (SELECT DISTINCT db, schema_name, table_name FROM grant_rows g
                              WHERE g.server_id = s.server_id AND g.grantee = 'PUBLIC'
                                AND g.object_type = 'table')) AS n_public_tables
FROM servers s
"""

FLEET_HEALTH_REPORT_COLUMNS = ("server_id", "engine", "reachable", "n_databases", "n_users", "n_superusers",
                               "n_backup_jobs", "n_failed_jobs", "n_public_tables")


def decode_database_acls(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = grants.decode_database_acls(Tables(spark, tables_dir).acl_strings)
    write_rejects(spark, checked.rejects, "decode_database_acls")
    return checked.rows


def decode_default_acls(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = grants.decode_default_acls(Tables(spark, tables_dir).acl_strings)
    write_rejects(spark, checked.rejects, "decode_default_acls")
    return checked.rows


def decode_mysql_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = grants.decode_mysql_grants(Tables(spark, tables_dir).mysql_grant_lines)
    write_rejects(spark, checked.rejects, "decode_mysql_grants")
    return checked.rows


def collect_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return grants.collect_grants(t.grant_rows, t.acl_strings, t.mysql_grant_lines, t.fleet_servers)


def schema_wide_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return grants.schema_wide_coverage(t.catalog_objects, t.grant_rows, t.fleet_servers)


def accessible_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return grants.accessible_databases(t.db_roles, t.catalog_objects, t.acl_strings, t.grant_rows, t.fleet_servers)


def public_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return grants.public_exposure(t.grant_rows, t.acl_strings)


def grantee_privilege_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants.grantee_privilege_matrix(Tables(spark, tables_dir).grant_rows)


def approx_distinct_grantees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grants.approx_distinct_grantees(Tables(spark, tables_dir).grant_rows)


def mysql_role_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every role an account holds directly or through other roles, with the shortest depth."""
    edges = grants.mysql_role_edges(Tables(spark, tables_dir).mysql_grant_lines)
    closure = graph.transitive_closure(edges, ["server_id"], ["user_name", "host"], ["role_name", "role_host"])
    return closure.filter(~((F.col("user_name") == F.col("role_name")) & (F.col("host") == F.col("role_host")))
                          ).select("server_id", "user_name", "host", "role_name", "role_host",
                                   F.col("depth").cast("int").alias("depth"))


def _stored(df: DataFrame) -> DataFrame:
    """Materialise a side that later steps read several times (checkpoint in the shared folder)."""
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _spec_rows(t: Tables, leaving: bool = True) -> DataFrame:
    """Declared specs of resolved users, stored once for the rows and the rejects that both read them."""
    return _stored(specs.declared_specs(t.declared_resources, t.fleet_servers, leaving))


def expand_pg_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checked = specs.expand_pg_specs(t.declared_resources, t.fleet_servers, _spec_rows(t))
    write_rejects(spark, checked.rejects, "expand_pg_specs")
    return checked.rows


def expand_mysql_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checked = specs.expand_mysql_specs(t.declared_resources, t.fleet_servers, _spec_rows(t))
    write_rejects(spark, checked.rejects, "expand_mysql_specs")
    return checked.rows


def _observed(t: Tables) -> DataFrame:
    return audit.observed_grants(t.grant_rows, t.acl_strings, t.mysql_grant_lines, t.fleet_servers,
                                 t.catalog_objects)


def _desired(t: Tables, leaving: bool = False) -> specs.Checked:
    """Desired grants and rejected specs, both from one stored table of declared specs."""
    return specs.desired_grants(t.declared_resources, t.fleet_servers, _spec_rows(t, leaving))


def grant_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of declared against observed grants; both sides are stored once, then joined."""
    t = Tables(spark, tables_dir)
    return audit.grant_drift(_stored(_desired(t).rows), _stored(_observed(t)))


def grant_change_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.grant_change_plan(_stored(grant_drift(spark, tables_dir)))


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit run: write observed grants, drift, change plan and rejected specs.

    The observed grant table is written once and read back, so the drift and
    the plan start from stored data instead of re-running every decoder.
    Returns the change plan ordered for review: revokes first.
    """
    t = Tables(spark, tables_dir)
    run = session.run_dir(spark, "access_audit")
    _observed(t).write.parquet(f"{run}/observed")
    checked = _desired(t)
    checked.rows.write.parquet(f"{run}/desired")
    checked.rejects.write.parquet(f"{run}/rejects")
    drift = audit.grant_drift(spark.read.parquet(f"{run}/desired"), spark.read.parquet(f"{run}/observed"))
    drift.write.parquet(f"{run}/drift")
    audit.grant_change_plan(spark.read.parquet(f"{run}/drift")).write.parquet(f"{run}/plan")
    return spark.read.parquet(f"{run}/plan")


def offboarding_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    objs = declared_objects(t.declared_resources).filter(F.col("kind") == "User")
    users = resolve_server_refs(objs, t.fleet_servers).filter(F.col("resolution").isin("local", "global"))
    users = users.join(server_engines(t.fleet_servers), "server_id").select(
        "server_id", "engine", "user_name", "drop_on_deletion", "deleting",
        (F.lower(F.get_json_object("spec", "$.drop_user_options.revoke_privileges")) == "true").alias(
            "revoke_privileges"),
        (F.lower(F.get_json_object("spec", "$.drop_user_options.drop_owned")) == "true").alias("drop_owned"),
        F.get_json_object("spec", "$.drop_user_options.reassign_owned_to").alias("reassign_owned_to"))
    desired = _desired(t, leaving=True)
    return audit.offboarding_impact(users, _stored(desired.rows), desired.rejects, t.catalog_objects, t.db_roles, t.acl_strings, t.grant_rows,
                                    t.fleet_servers)


def fleet_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.fleet_health_report(t.fleet_servers, t.catalog_objects, t.db_roles, t.job_records, t.grant_rows)


def grant_drift_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the drift of each server changed from one nightly audit to the next."""
    t = Tables(spark, tables_dir)
    return audit.grant_drift_history(t.audit_runs, t.audit_drift)


GRANT_DRIFT_HISTORY_SQL = """
WITH runs AS (
  SELECT run_id, server_id, lag(run_id) OVER (PARTITION BY server_id ORDER BY started_at, run_id) AS previous
  FROM audit_runs WHERE finished_at IS NOT NULL),
items AS (
  SELECT DISTINCT run_id, grantee, level, coalesce(db, '') AS db, coalesce(schema_name, '') AS schema_name,
         coalesce(table_name, '') AS table_name, coalesce(owner_role, '') AS owner_role,
         coalesce(column_name, '') AS column_name, privilege, action
  FROM audit_drift WHERE action IN ('grant', 'revoke')),
own AS (SELECT r.server_id, i.* FROM items i JOIN runs r USING (run_id)),
earlier AS (SELECT r.server_id, i.* REPLACE (r.run_id AS run_id) FROM items i JOIN runs r ON i.run_id = r.previous)
SELECT run_id, server_id, grantee, level, db, schema_name, table_name, owner_role,
       count(*) FILTER (WHERE o.run_id IS NOT NULL AND e.run_id IS NULL) AS n_new,
       count(*) FILTER (WHERE o.run_id IS NULL) AS n_resolved,
       count(*) FILTER (WHERE o.run_id IS NOT NULL AND e.run_id IS NOT NULL) AS n_persisting
FROM own o FULL JOIN earlier e
USING (run_id, server_id, grantee, level, db, schema_name, table_name, owner_role, column_name, privilege, action)
GROUP BY ALL
"""


def effective_table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return grants.effective_table_access(t.catalog_objects, t.db_roles, t.grant_rows, t.fleet_servers)


EFFECTIVE_TABLE_ACCESS_SQL = """
WITH engines AS (
  SELECT server_id, lower(trim(engine)) AS engine FROM fleet_servers WHERE lower(trim(engine)) IN ('postgres', 'cockroachdb')),
rights AS (
  SELECT server_id, unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER']) AS privilege FROM engines
  UNION ALL SELECT server_id, 'BACKUP' FROM engines WHERE engine = 'cockroachdb'),
tables AS (
  SELECT DISTINCT server_id, db, coalesce(schema_name, '') AS schema_name, name AS table_name, owner
  FROM catalog_objects JOIN engines USING (server_id) WHERE kind = 'table'),
roles AS (SELECT server_id, user_name, bool_or(rolsuper) AS is_super FROM db_roles GROUP BY ALL),
access AS (
  SELECT r.server_id, r.user_name, t.db, t.schema_name, t.table_name, a.privilege
  FROM tables t JOIN roles r USING (server_id) JOIN rights a USING (server_id)
  WHERE r.is_super OR r.user_name = t.owner
     OR EXISTS (SELECT 1 FROM grant_rows g WHERE g.object_type = 'table' AND g.server_id = t.server_id AND g.db = t.db
                AND coalesce(g.schema_name, '') = t.schema_name AND g.table_name = t.table_name
                AND g.grantee IN (r.user_name, 'PUBLIC') AND g.privilege = 'ALL')
  UNION
  SELECT r.server_id, r.user_name, t.db, t.schema_name, t.table_name, g.privilege
  FROM tables t JOIN roles r USING (server_id)
  JOIN grant_rows g ON g.object_type = 'table' AND g.server_id = t.server_id AND g.db = t.db
    AND coalesce(g.schema_name, '') = t.schema_name AND g.table_name = t.table_name AND g.grantee IN (r.user_name, 'PUBLIC')
  WHERE g.privilege <> 'ALL')
SELECT server_id, user_name, db, schema_name, table_name, list_sort(list(DISTINCT privilege)) AS privileges
FROM access GROUP BY ALL
"""


def export_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one file of GRANT statements per database and return the statements."""
    t = Tables(spark, tables_dir)
    run = session.run_dir(spark, "export_grants")
    observed = grants.collect_grants(t.grant_rows, t.acl_strings, t.mysql_grant_lines, t.fleet_servers)
    grantexport.export_grants(_stored(observed), t.catalog_objects).write.parquet(f"{run}/statements")
    statements = spark.read.parquet(f"{run}/statements")
    grantexport.write_grant_files(statements, f"{run}/files")
    return statements


EXPORT_GRANTS_SQL = f"""
WITH collected AS ({PG_COLLECTED_GRANTS_SQL}),
tables AS (
  SELECT DISTINCT server_id, db, schema_name, name AS table_name FROM catalog_objects WHERE kind = 'table' AND schema_name IS NOT NULL),
single AS (SELECT c.* FROM collected c JOIN tables USING (server_id, db, schema_name, table_name) WHERE level = 'table'),
whole AS (
  SELECT DISTINCT server_id, db, schema_name, grantee, privilege FROM single s
  WHERE NOT EXISTS (
    SELECT 1 FROM tables t ANTI JOIN single o
      ON o.server_id = t.server_id AND o.db = t.db AND o.schema_name = t.schema_name AND o.table_name = t.table_name
         AND o.grantee = s.grantee AND o.privilege = s.privilege
    WHERE t.server_id = s.server_id AND t.db = s.db AND t.schema_name = s.schema_name)),
folded AS (
  SELECT server_id, db, 'all_tables' AS level, schema_name, '' AS table_name, '' AS owner_role, grantee, privilege FROM whole
  UNION ALL
  SELECT server_id, db, level, schema_name, table_name, owner_role, grantee, privilege
  FROM single ANTI JOIN whole USING (server_id, db, schema_name, grantee, privilege)
  UNION ALL
  SELECT server_id, db, level, schema_name, table_name, owner_role, grantee, privilege FROM collected
  WHERE level = 'database' OR (level = 'schema' AND schema_name <> '') OR (level = 'default_table' AND owner_role <> '')),
lists AS (SELECT * EXCLUDE (privilege), list_sort(list(DISTINCT privilege)) AS privileges FROM folded GROUP BY ALL),
quoted AS (
  SELECT *, array_to_string(privileges, ', ') AS p, '"' || replace(db, '"', '""') || '"' AS d,
         '"' || replace(schema_name, '"', '""') || '"' AS s, '"' || replace(table_name, '"', '""') || '"' AS t,
         '"' || replace(owner_role, '"', '""') || '"' AS o,
         CASE grantee WHEN 'PUBLIC' THEN grantee ELSE '"' || replace(grantee, '"', '""') || '"' END AS g FROM lists)
SELECT server_id, db, level, schema_name, table_name, owner_role, grantee, privileges,
       CASE level WHEN 'default_table' THEN 'ALTER DEFAULT PRIVILEGES FOR ROLE ' || o || ' GRANT ' || p || ' ON TABLES TO ' || g || ';'
         ELSE 'GRANT ' || p || ' ON ' || CASE level WHEN 'database' THEN 'DATABASE ' || d WHEN 'schema' THEN 'SCHEMA ' || s
           WHEN 'table' THEN 'TABLE ' || s || '.' || t ELSE 'ALL TABLES IN SCHEMA ' || s END || ' TO ' || g || ';' END AS statement
FROM quoted
"""
