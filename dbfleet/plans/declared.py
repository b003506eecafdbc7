"""Jobs over declared resources, bucket listings and backup schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import declared as ops
from ..operators import graph, listings, schedules, structure
from ..sources.tables import Tables
from .catalog import LIST_OBJECTS_CTE, LIST_USERS_CTE
from .common import write_rejects

NEWEST_CTE = """
newest AS (
  SELECT resource_uid, namespace, kind, name, generation, deleting_since IS NOT NULL AS deleting,
         CASE WHEN json_valid(spec) THEN json_type(spec) = 'OBJECT' ELSE false END AS spec_valid, spec
  FROM (SELECT *, row_number() OVER (PARTITION BY resource_uid ORDER BY generation DESC) AS rn
        FROM declared_resources)
  WHERE rn = 1
),
valid AS (SELECT * FROM newest WHERE spec_valid)"""

RESOLVED_CTE = NEWEST_CTE + """,
objs AS (
  SELECT namespace, kind, name, deleting, spec,
         CASE WHEN kind = 'Db' THEN json_extract_string(spec, '$.server')
              ELSE json_extract_string(spec, '$.db_server_name') END AS server_name,
         json_extract_string(spec, '$.db_name') AS db_name, json_extract_string(spec, '$.name') AS schema_name,
         json_extract_string(spec, '$.user_name') AS user_name,
         json_extract_string(spec, '$.server_privs') AS server_privs,
         coalesce(lower(json_extract_string(spec, '$.drop_on_deletion')) = 'true', false) AS drop_on_deletion,
         coalesce(lower(json_extract_string(spec, '$.cascade_on_drop')) = 'true', false) AS cascade_on_drop
  FROM valid WHERE kind IN ('Db', 'Schema', 'User')
),
local_servers AS (SELECT namespace, server_name, min(server_id) AS local_id FROM fleet_servers GROUP BY ALL),
named_servers AS (SELECT server_name, count(*) AS n, min(server_id) AS global_id FROM fleet_servers GROUP BY ALL),
resolved AS (
  SELECT o.*,
         CASE WHEN l.local_id IS NOT NULL THEN l.local_id WHEN b.n = 1 THEN b.global_id END AS server_id,
         CASE WHEN l.local_id IS NOT NULL THEN 'local' WHEN b.n = 1 THEN 'global'
              WHEN b.n > 1 THEN 'ambiguous' ELSE 'not_found' END AS resolution
  FROM objs o LEFT JOIN local_servers l ON l.namespace = o.namespace AND l.server_name = o.server_name
  LEFT JOIN named_servers b ON b.server_name = o.server_name
)"""

PARSE_DECLARED_RESOURCES_SQL = "WITH" + NEWEST_CTE + """
SELECT resource_uid, namespace, kind, name, generation, deleting, spec_valid FROM newest
"""

NAMESPACE_RESOURCE_SUMMARY_SQL = "WITH" + NEWEST_CTE + """
SELECT namespace, kind, count(*) AS n_resources, count(*) FILTER (WHERE deleting) AS n_deleting,
       count(*) FILTER (WHERE NOT spec_valid) AS n_invalid
FROM newest GROUP BY ALL
"""

RESOLVE_SERVERS_SQL = "WITH" + RESOLVED_CTE + """
SELECT namespace, kind, name, server_name, server_id, resolution FROM resolved
"""

OBJECT_DRIFT_SQL = "WITH" + RESOLVED_CTE + "," + LIST_OBJECTS_CTE + "," + LIST_USERS_CTE + """,
existing AS (
  SELECT server_id, kind, db, name FROM visible_objects
  UNION SELECT server_id, 'user', '', user_name FROM visible_users
),
wanted AS (
  SELECT r.*, lower(trim(f.engine)) AS engine,
         CASE kind WHEN 'Db' THEN 'database' WHEN 'Schema' THEN 'schema' ELSE 'user' END AS obj_kind,
         CASE kind WHEN 'Db' THEN db_name WHEN 'Schema' THEN schema_name ELSE user_name END AS obj_name,
         CASE kind WHEN 'Schema' THEN db_name ELSE '' END AS obj_db
  FROM resolved r LEFT JOIN fleet_servers f USING (server_id)
)
SELECT w.namespace, w.name AS resource_name, w.obj_kind AS kind, w.server_id, w.obj_name AS name,
       CASE WHEN w.resolution NOT IN ('local', 'global') THEN 'unresolved'
            WHEN e.server_id IS NULL AND NOT w.deleting THEN 'create'
            WHEN e.server_id IS NOT NULL AND NOT w.deleting THEN 'keep'
            WHEN e.server_id IS NULL THEN 'forget'
            WHEN NOT w.drop_on_deletion THEN 'retain'
            WHEN w.cascade_on_drop AND coalesce(w.engine, '') <> 'cockroachdb' THEN 'invalid'
            ELSE 'drop' END AS action
FROM wanted w LEFT JOIN existing e
  ON e.server_id = w.server_id AND e.kind = w.obj_kind AND e.db = w.obj_db AND e.name = w.obj_name
"""

ROLE_FLAG_DRIFT_SQL = "WITH" + RESOLVED_CTE + """,
flag_columns(flag, col) AS (VALUES ('SUPERUSER', 'rolsuper'), ('CREATEROLE', 'rolcreaterole'),
  ('CREATEDB', 'rolcreatedb'), ('INHERIT', 'rolinherit'), ('LOGIN', 'rolcanlogin'),
  ('REPLICATION', 'rolreplication'), ('BYPASSRLS', 'rolbypassrls')),
users AS (
  SELECT r.server_id, r.user_name, r.server_privs FROM resolved r JOIN fleet_servers f USING (server_id)
  WHERE r.kind = 'User' AND r.resolution IN ('local', 'global')
    AND lower(trim(f.engine)) IN ('postgres', 'cockroachdb')
),
tokens AS (
  SELECT DISTINCT server_id, user_name, upper(trim(t)) AS flag
  FROM users, unnest(string_split(coalesce(server_privs, ''), ',')) AS s(t)
  WHERE upper(trim(t)) <> ''
),
classified AS (
  SELECT t.*, coalesce(a.col, b.col) AS col, CASE WHEN a.col IS NOT NULL THEN true
                                                 WHEN b.col IS NOT NULL THEN false END AS desired
  FROM tokens t LEFT JOIN flag_columns a ON a.flag = t.flag
  LEFT JOIN flag_columns b ON starts_with(t.flag, 'NO') AND b.flag = substr(t.flag, 3)
),
observed AS (
  SELECT server_id, user_name, bool_or(rolsuper) AS rolsuper, bool_or(rolcreaterole) AS rolcreaterole,
         bool_or(rolcreatedb) AS rolcreatedb, bool_or(rolinherit) AS rolinherit,
         bool_or(rolcanlogin) AS rolcanlogin, bool_or(rolreplication) AS rolreplication,
         bool_or(rolbypassrls) AS rolbypassrls
  FROM db_roles GROUP BY ALL
)
SELECT c.server_id, c.user_name, c.flag, c.desired,
       CASE c.col WHEN 'rolsuper' THEN o.rolsuper WHEN 'rolcreaterole' THEN o.rolcreaterole
                  WHEN 'rolcreatedb' THEN o.rolcreatedb WHEN 'rolinherit' THEN o.rolinherit
                  WHEN 'rolcanlogin' THEN o.rolcanlogin WHEN 'rolreplication' THEN o.rolreplication
                  WHEN 'rolbypassrls' THEN o.rolbypassrls END AS observed,
       CASE WHEN c.col IS NULL THEN 'invalid' WHEN o.user_name IS NULL THEN 'missing'
            WHEN c.desired IS NOT DISTINCT FROM (CASE c.col WHEN 'rolsuper' THEN o.rolsuper
                  WHEN 'rolcreaterole' THEN o.rolcreaterole WHEN 'rolcreatedb' THEN o.rolcreatedb
                  WHEN 'rolinherit' THEN o.rolinherit WHEN 'rolcanlogin' THEN o.rolcanlogin
                  WHEN 'rolreplication' THEN o.rolreplication WHEN 'rolbypassrls' THEN o.rolbypassrls END)
            THEN 'ok' ELSE 'drift' END AS status
FROM classified c LEFT JOIN observed o USING (server_id, user_name)
"""


def _query_escape_sql(x: str) -> str:
    return f"replace(replace(url_encode({x}), '%20', '+'), '%7E', '~')"


TARGETS_CTE = RESOLVED_CTE + """,
targets AS (
  SELECT namespace, name AS target, CASE kind WHEN 'BackupTarget' THEN 'backup' ELSE 'restore' END AS direction,
         json_extract_string(spec, '$.db_name') AS db_resource,
         json_extract_string(spec, '$.storage_type') AS storage_type,
         json_extract_string(spec, '$.storage_location') AS storage_name
  FROM valid WHERE kind IN ('BackupTarget', 'RestoreTarget')
),
stores AS (
  SELECT namespace, name AS storage_name,
         json_extract_string(spec, '$.bucket_name') AS bucket, json_extract_string(spec, '$.prefix') AS prefix,
         json_extract_string(spec, '$.access_key_id') AS key_id, json_extract_string(spec, '$.endpoint') AS endpoint
  FROM valid WHERE kind = 'S3Storage'
),
store_uris AS (
  SELECT namespace, storage_name,
         's3://' || bucket
         || CASE WHEN coalesce(prefix, '') = '' THEN ''
                 ELSE (CASE WHEN starts_with(prefix, '/') THEN '' ELSE '/' END)
                      || replace(replace(replace(replace(replace(replace(replace(replace(replace(
                           replace(url_encode(prefix), '%2F', '/'), '%24', '$'), '%26', '&'), '%2B', '+'),
                           '%2C', ','), '%3A', ':'), '%3B', ';'), '%3D', '='), '%40', '@'), '%7E', '~') END
         || '?' || concat_ws('&',
              CASE WHEN coalesce(key_id, '') = '' THEN 'AUTH=implicit' END,
              CASE WHEN coalesce(key_id, '') <> '' THEN 'AWS_ACCESS_KEY_ID=' || """ + _query_escape_sql("key_id") + """ END,
              CASE WHEN coalesce(endpoint, '') <> '' THEN 'AWS_ENDPOINT=' || """ + _query_escape_sql("endpoint") + """ END,
              CASE WHEN coalesce(key_id, '') <> '' THEN 'AWS_SECRET_ACCESS_KEY=redacted' END) AS uri
  FROM stores
),
resolved_targets AS (
  SELECT t.namespace, t.target, t.direction,
         CASE WHEN d.resolution IN ('local', 'global') THEN d.server_id END AS server_id,
         d.db_name AS db,
         CASE WHEN d.resolution IS NULL THEN 'db_missing'
              WHEN d.resolution NOT IN ('local', 'global') THEN 'server_unresolved'
              WHEN s.storage_name IS NULL THEN 'storage_missing'
              WHEN coalesce(lower(t.storage_type), '') <> 's3' THEN 'bad_storage_type' ELSE '' END AS problem,
         s.uri
  FROM targets t
  LEFT JOIN (SELECT * FROM resolved WHERE kind = 'Db') d ON d.namespace = t.namespace AND d.name = t.db_resource
  LEFT JOIN store_uris s ON s.namespace = t.namespace AND s.storage_name = t.storage_name
)"""

# Per declared CockroachDB backup schedule: the observed schedule labelled for its database and the action it
# needs; the first matching rule wins.
SCHEDULE_DRIFT_SQL = "WITH" + TARGETS_CTE + """,
crons AS (
  SELECT namespace, name AS cron_job, json_extract_string(spec, '$.backup_target') AS target,
         coalesce(lower(json_extract_string(spec, '$.suspend')) = 'true', false) AS suspend
  FROM valid WHERE kind = 'CockroachDBBackupCronJob'
),
j AS (
  SELECT c.*, t.server_id, t.db, t.uri, t.problem, 'nightly-' || t.db AS label
  FROM crons c LEFT JOIN (SELECT * FROM resolved_targets WHERE direction = 'backup') t
    ON t.namespace = c.namespace AND t.target = c.target
),
obs AS (
  SELECT server_id, label, schedule_id, schedule_status, state,
         CASE WHEN json_valid(command) AND json_type(command) = 'OBJECT'
              THEN json_extract_string(command, '$.backup_statement') END AS statement
  FROM schedule_records
)
SELECT j.namespace, j.cron_job, j.server_id, j.db, j.label, o.schedule_id,
  CASE WHEN coalesce(j.problem, 'target_missing') <> '' THEN 'unresolved'
       WHEN o.schedule_id IS NULL AND j.suspend THEN 'invalid'
       WHEN o.schedule_id IS NULL THEN 'create'
       WHEN o.statement IS DISTINCT FROM
            'BACKUP DATABASE "' || replace(j.db, '"', '""') || '" INTO ''' || j.uri || ''' WITH detached'
         THEN 'recreate'
       WHEN j.suspend AND upper(o.schedule_status) <> 'PAUSED' THEN 'pause'
       WHEN NOT j.suspend AND upper(o.schedule_status) <> 'ACTIVE' AND o.state IS NULL THEN 'resume'
       ELSE 'ok' END AS action
FROM j LEFT JOIN obs o ON o.server_id = j.server_id AND o.label = j.label
"""

RESOLVE_TARGETS_SQL = "WITH" + TARGETS_CTE + """
SELECT namespace, target, direction, server_id, db, CASE WHEN problem = '' THEN uri END AS uri, problem
FROM resolved_targets
"""

BACKUP_FILES_CTE = """
named_files AS (
  SELECT DISTINCT * FROM backup_files WHERE regexp_matches(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$')
),
parsed_files AS (
  SELECT *, regexp_extract(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$', 1) AS db,
         try_strptime(regexp_extract(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$', 2), '%Y%m%d%H%M')
           AS stamp
  FROM named_files
)"""

PICK_BACKUP_SQL = """
SELECT location, arg_max(object_name, (modified, size, object_name)) AS object_name, max(modified) AS modified,
       arg_max(size, (modified, size, object_name)) AS size
FROM (SELECT DISTINCT location, object_name, modified, size FROM backup_files) GROUP BY location
"""

BACKUP_CATALOG_SQL = "WITH" + BACKUP_FILES_CTE + """,
stamps AS (SELECT DISTINCT location, db, stamp FROM parsed_files WHERE stamp IS NOT NULL),
gaps AS (
  SELECT location, db, max(epoch_us(stamp) - epoch_us(prev)) / 3.6e9 AS max_gap_hours
  FROM (SELECT *, lag(stamp) OVER (PARTITION BY location, db ORDER BY stamp) AS prev FROM stamps)
  GROUP BY ALL
)
SELECT location, db, count(*) AS n_backups, count(*) FILTER (WHERE size = 0) AS n_empty,
       sum(size) AS total_bytes, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       CAST(any_value(g.max_gap_hours) AS DOUBLE) AS max_gap_hours
FROM parsed_files JOIN gaps g USING (location, db) WHERE stamp IS NOT NULL GROUP BY location, db
"""

ORPHAN_BACKUP_FILES_SQL = "WITH" + NEWEST_CTE + "," + BACKUP_FILES_CTE + """,
known AS (
  SELECT name AS db FROM catalog_objects WHERE kind = 'database'
  UNION SELECT json_extract_string(spec, '$.db_name') FROM valid WHERE kind = 'Db'
)
SELECT location, object_name, db, size FROM parsed_files WHERE db NOT IN (SELECT db FROM known WHERE db IS NOT NULL)
"""

LATEST_BACKUP_CTE = TARGETS_CTE + "," + BACKUP_FILES_CTE + """,
backup_targets AS (
  SELECT namespace, target, db, regexp_replace(regexp_replace(uri, '\\?.*$', ''), '([^/])$', '\\1/') AS location
  FROM resolved_targets WHERE direction = 'backup' AND problem = ''
),
newest_files AS (
  SELECT location, db, arg_max(object_name, (modified, object_name)) AS object_name, max(modified) AS modified
  FROM parsed_files WHERE size > 0 GROUP BY ALL
),
latest AS (
  SELECT t.namespace, t.target, t.db, f.object_name, f.modified,
         CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(f.modified)) / 3600000000) AS BIGINT)
           AS age_hours
  FROM backup_targets t LEFT JOIN newest_files f USING (location, db)
)"""

LATEST_BACKUP_PER_TARGET_SQL = "WITH" + LATEST_BACKUP_CTE + "\nSELECT * FROM latest"

# Declared recurring backups against the newest backup of their target: the cron period in hours and the status.
OVERDUE_BACKUPS_SQL = "WITH" + LATEST_BACKUP_CTE + """,
crons AS (
  SELECT namespace, name AS cron_job, json_extract_string(spec, '$.backup_target') AS target,
         json_extract_string(spec, '$.interval') AS interval,
         coalesce(lower(json_extract_string(spec, '$.suspend')) = 'true', false) AS suspend
  FROM valid WHERE kind = 'BackupCronJob'
),
parts AS (
  SELECT *, lower(trim(interval)) AS txt, string_split_regex(lower(trim(interval)), '\\s+') AS p FROM crons
),
periods AS (
  SELECT *,
    CASE
      WHEN starts_with(txt, '@') THEN CASE txt WHEN '@yearly' THEN 8760.0 WHEN '@annually' THEN 8760.0
        WHEN '@monthly' THEN 720.0 WHEN '@weekly' THEN 168.0 WHEN '@daily' THEN 24.0 WHEN '@midnight' THEN 24.0
        WHEN '@hourly' THEN 1.0 END
      WHEN len(p) <> 5 THEN NULL
      WHEN regexp_matches(p[1], '^\\*/[0-9]+$') AND p[2] = '*' AND p[3] = '*' AND p[4] = '*' AND p[5] = '*'
        THEN CAST(p[1][3:] AS DOUBLE) / 60.0
      WHEN p[1] = '*' AND p[2] = '*' AND p[3] = '*' AND p[4] = '*' AND p[5] = '*' THEN 1.0 / 60.0
      WHEN regexp_matches(p[1], '^[0-9]+$') AND p[2] = '*' AND p[3] = '*' AND p[4] = '*' AND p[5] = '*' THEN 1.0
      WHEN regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], '^\\*/[0-9]+$') AND p[3] = '*' AND p[4] = '*'
           AND p[5] = '*' THEN CAST(p[2][3:] AS DOUBLE)
      WHEN regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], '^[0-9]+$') AND p[3] = '*' AND p[4] = '*'
           AND p[5] = '*' THEN 24.0
      WHEN regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], '^[0-9]+$') AND p[3] = '*' AND p[4] = '*'
           AND regexp_matches(p[5], '^[0-9]+$') THEN 168.0
      WHEN regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], '^[0-9]+$')
           AND regexp_matches(p[3], '^[0-9]+$') AND p[4] = '*' AND p[5] = '*' THEN 720.0
    END AS period_hours
  FROM parts
)
SELECT c.namespace, c.cron_job, c.target, l.db, c.interval, c.period_hours, l.object_name,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(l.modified)) / 3600000000.0) AS BIGINT)
         AS age_hours,
       CASE WHEN c.suspend THEN 'suspended'
            WHEN l.target IS NULL THEN 'unresolved'
            WHEN l.object_name IS NULL THEN 'never'
            WHEN c.period_hours IS NULL THEN 'unknown_interval'
            WHEN (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(l.modified)) / 3600000000.0
                 > 2.0 * c.period_hours THEN 'overdue'
            ELSE 'ok' END AS status
FROM periods c LEFT JOIN latest l ON l.namespace = c.namespace AND l.target = c.target
"""

SCHEDULE_COVERAGE_SQL = "WITH" + LIST_OBJECTS_CTE + """,
dbs AS (
  SELECT DISTINCT o.server_id, o.name AS db FROM visible_objects o JOIN known k USING (server_id)
  WHERE o.kind = 'database' AND k.engine = 'cockroachdb' AND o.name NOT IN ('system', 'defaultdb', 'postgres')
),
stmts AS (
  SELECT server_id, json_extract_string(command, '$.backup_statement') AS statement
  FROM schedule_records WHERE json_valid(command) AND json_type(command) = 'OBJECT'
)
SELECT server_id, db FROM dbs d
WHERE NOT EXISTS (SELECT 1 FROM stmts s WHERE s.server_id = d.server_id
                  AND starts_with(s.statement, 'BACKUP DATABASE "' || d.db || '"'))
"""


def parse_declared_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest generation per resource; writes one typed table per kind and the unreadable specs.

    The newest rows are written once, partitioned by kind; each kind's typed
    table is then parsed from its own partition only.
    """
    t = Tables(spark, tables_dir)
    run = session.run_dir(spark, "parse_declared_resources")
    newest = ops.newest_resources(t.declared_resources)
    newest.write.partitionBy("kind").parquet(f"{run}/newest")
    stored = spark.read.parquet(f"{run}/newest")
    for kind in ops.KIND_SPECS:
        ops.typed_specs(stored.filter(F.col("kind") == kind), kind).write.parquet(f"{run}/typed/{kind}")
    write_rejects(spark, stored.filter(~F.col("spec_valid")).withColumn(
        "reason", F.lit("spec is not a JSON object")), "parse_declared_resources")
    return stored.select("resource_uid", "namespace", "kind", "name", "generation", "deleting", "spec_valid")


def namespace_resource_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.namespace_resource_summary(Tables(spark, tables_dir).declared_resources)


def resolve_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.resolve_servers(t.declared_resources, t.fleet_servers)


def object_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.object_drift(t.declared_resources, t.fleet_servers, t.catalog_objects, t.db_roles)


def role_flag_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.role_flag_drift(t.declared_resources, t.fleet_servers, t.db_roles)


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.resolve_targets(t.declared_resources, t.fleet_servers)


def copy_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order of declared database copies: depth of each database in the copy graph, and cycles."""
    edges = ops.copy_edges(Tables(spark, tables_dir).declared_resources)
    d = graph.layered_depths(edges, "namespace")
    return d.select("namespace", F.col("node").alias("db_resource"), "depth", "in_cycle")


def pick_backup(spark: SparkSession, tables_dir: str, name: str | None = None, db: str | None = None) -> DataFrame:
    return listings.pick_backup(Tables(spark, tables_dir).backup_files, name=name, db=db)


def backup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.backup_catalog(Tables(spark, tables_dir).backup_files)


def backup_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.backup_size_quantiles(Tables(spark, tables_dir).backup_files)


def orphan_backup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backup files whose database is neither observed on a server nor declared."""
    t = Tables(spark, tables_dir)
    observed = t.catalog_objects.filter(F.col("kind") == "database").select(F.col("name").alias("db"))
    declared = ops.newest_valid(t.declared_resources, "Db").select(ops.spec_str("db_name").alias("db"))
    known = observed.unionByName(declared).filter(F.col("db").isNotNull())
    return listings.orphan_backup_files(t.backup_files, known)


def latest_backup_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.latest_backup_per_target(ops.resolve_targets(t.declared_resources, t.fleet_servers),
                                             t.backup_files)


def schedule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return schedules.schedule_coverage(t.catalog_objects, t.fleet_servers, t.schedule_records)


def schedule_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return schedules.schedule_drift(t.declared_resources, t.fleet_servers, t.schedule_records)



def overdue_backups(spark: SparkSession, tables_dir: str, as_of: str = listings.AGE_REFERENCE) -> DataFrame:
    """Recurring backups whose target has no backup newer than twice the schedule's period."""
    t = Tables(spark, tables_dir)
    latest = listings.latest_backup_per_target(ops.resolve_targets(t.declared_resources, t.fleet_servers),
                                               t.backup_files)
    return schedules.overdue_backups(t.declared_resources, latest, as_of)


def missed_backups(spark: SparkSession, tables_dir: str, horizon: str = listings.AGE_REFERENCE) -> DataFrame:
    """Scheduled backup runs without a file; jobs whose interval cannot be read are written beside them."""
    t = Tables(spark, tables_dir)
    targets = listings.target_locations(ops.resolve_targets(t.declared_resources, t.fleet_servers))
    files = listings.backup_files(t.backup_files).where("size > 0 and stamp is not null")
    checked = schedules.missed_backups(t.declared_resources, targets, files, horizon)
    write_rejects(spark, checked.rejects, "missed_backups")
    return checked.rows


def backup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 7 daily, 4 weekly and 12 monthly backups keep of each location, and the bytes of the rest."""
    t = Tables(spark, tables_dir)
    return listings.backup_retention(t.backup_files.unionByName(t.backup_archive, allowMissingColumns=True))


_RULES = (("daily", "day", 7), ("weekly", "week", 4), ("monthly", "month", 12))
BACKUP_RETENTION_SQL = """
WITH objects AS (
  SELECT location, object_name, arg_max(size, (modified, size)) AS size
  FROM (SELECT location, object_name, modified, size FROM backup_files UNION ALL SELECT location, object_name, modified, size FROM backup_archive)
  GROUP BY ALL
),
files AS (
  SELECT location, object_name, size, regexp_extract(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$', 1) AS db,
         try_strptime(regexp_extract(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$', 2), '%Y%m%d%H%M') AS stamp
  FROM objects WHERE size > 0 AND regexp_matches(object_name, '^(.*)_([0-9]{12})\\.(dump|sql)$')
),
flagged AS (
  SELECT *, """ + ", ".join(f"""
    row_number() OVER (PARTITION BY location, db, date_trunc('{unit}', stamp) ORDER BY stamp DESC, object_name DESC) = 1
      AND dense_rank() OVER (PARTITION BY location, db ORDER BY date_trunc('{unit}', stamp) DESC) <= {count} AS {name}"""
                            for name, unit, count in _RULES) + """
  FROM files WHERE stamp IS NOT NULL
),
totals AS (SELECT *, CAST(coalesce(sum(size) FILTER (WHERE NOT (daily OR weekly OR monthly)) OVER (PARTITION BY location), 0) AS BIGINT) AS freed_bytes FROM flagged)
SELECT location, db, object_name, size, daily, weekly, monthly, freed_bytes FROM totals WHERE daily OR weekly OR monthly
"""


def copy_structure_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the structure of each declared copy's target differs from its source."""
    t = Tables(spark, tables_dir)
    return structure.copy_structure_diff(t.declared_resources, t.fleet_servers, t.catalog_objects)


COPY_STRUCTURE_DIFF_SQL = "WITH" + RESOLVED_CTE + """,
dbs AS (SELECT DISTINCT namespace, name, server_id, db_name FROM resolved WHERE kind = 'Db' AND server_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT namespace, json_extract_string(spec, '$.from_db_name') AS from_db_name,
         json_extract_string(spec, '$.to_db_name') AS to_db_name
  FROM valid WHERE kind IN ('DbCopyJob', 'DbCopyCronJob')),
copies AS (
  SELECT p.*, f.server_id AS f_server, f.db_name AS f_db, t.server_id AS t_server, t.db_name AS t_db FROM pairs p
  JOIN dbs f ON f.namespace = p.namespace AND f.name = p.from_db_name
  JOIN dbs t ON t.namespace = p.namespace AND t.name = p.to_db_name
  WHERE f.db_name IS NOT NULL AND t.db_name IS NOT NULL),
tables AS (
  SELECT server_id, db, name AS table_name, columns FROM catalog_objects
  WHERE kind = 'table' AND coalesce(schema_name, '') IN ('', 'public')
  QUALIFY row_number() OVER (PARTITION BY server_id, db, name ORDER BY exported_at DESC, object_id DESC) = 1),
items AS (
  SELECT server_id, db, table_name, '' AS column_name, '' AS data_type, NULL AS is_nullable FROM tables
  UNION ALL
  SELECT server_id, db, table_name, c.column_name, lower(c.data_type), c.is_nullable
  FROM (SELECT * EXCLUDE (columns), unnest(columns) AS c FROM tables) WHERE c.column_name IS NOT NULL),
a AS (SELECT c.namespace, c.from_db_name, c.to_db_name, i.* EXCLUDE (server_id, db) FROM copies c JOIN items i ON i.server_id = f_server AND i.db = f_db),
b AS (SELECT c.namespace, c.from_db_name, c.to_db_name, i.* EXCLUDE (server_id, db) FROM copies c JOIN items i ON i.server_id = t_server AND i.db = t_db),
found AS (
  SELECT namespace, from_db_name, to_db_name, table_name, column_name,
         CASE WHEN b.at IS NULL THEN 'missing' WHEN a.at IS NULL THEN 'extra'
              WHEN a.data_type IS DISTINCT FROM b.data_type OR a.is_nullable IS DISTINCT FROM b.is_nullable THEN 'changed' END AS difference
  FROM (SELECT *, 1 AS at FROM a) a FULL JOIN (SELECT *, 1 AS at FROM b) b
  USING (namespace, from_db_name, to_db_name, table_name, column_name))
SELECT * FROM found f WHERE difference IS NOT NULL AND (column_name = '' OR NOT EXISTS (
  SELECT 1 FROM found w WHERE w.column_name = '' AND w.difference IS NOT NULL AND w.namespace = f.namespace
    AND w.from_db_name = f.from_db_name AND w.to_db_name = f.to_db_name AND w.table_name = f.table_name))
"""
