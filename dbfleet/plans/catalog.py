"""Jobs over the server registry, catalog exports and role exports.

Each job takes the folder of exported tables and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import catalog as ops
from ..sources.tables import Tables
from .common import write_rejects

KNOWN_SERVERS_CTE = """
known AS (
  SELECT server_id, namespace, server_name, lower(trim(engine)) AS engine, address, port, reachable
  FROM fleet_servers WHERE lower(trim(engine)) IN ('postgres', 'cockroachdb', 'mysql')
)"""

LIST_OBJECTS_CTE = KNOWN_SERVERS_CTE + """,
visible_objects AS (
  SELECT DISTINCT o.server_id, 'database' AS kind, '' AS db, o.name
  FROM catalog_objects o JOIN known s USING (server_id)
  WHERE o.kind = 'database'
    AND NOT (s.engine IN ('postgres', 'cockroachdb') AND coalesce(o.is_template, false))
    AND NOT (s.engine = 'mysql' AND o.name IN ('information_schema', 'performance_schema', 'mysql', 'sys'))
  UNION
  SELECT DISTINCT o.server_id, 'schema' AS kind, o.db, o.name
  FROM catalog_objects o JOIN known s USING (server_id)
  WHERE o.kind = 'schema' AND s.engine IN ('postgres', 'cockroachdb')
    AND o.name NOT IN ('crdb_internal', 'information_schema', 'pg_catalog', 'pg_extension', 'pg_toast')
)"""

LIST_USERS_CTE = """
visible_users AS (
  SELECT DISTINCT r.server_id, r.user_name, '' AS host,
         CASE WHEN r.rolsuper AND r.rolcreatedb THEN 'superuser, create database'
              WHEN r.rolsuper THEN 'superuser' WHEN r.rolcreatedb THEN 'create database' ELSE '' END AS attributes
  FROM db_roles r JOIN known s USING (server_id)
  WHERE s.engine IN ('postgres', 'cockroachdb') AND r.rolcanlogin
  UNION
  SELECT DISTINCT r.server_id, r.user_name, r.host, r.host AS attributes
  FROM db_roles r JOIN known s USING (server_id)
  WHERE s.engine = 'mysql' AND NOT starts_with(r.user_name, 'mysql.')
)"""

NORMALIZE_SERVERS_SQL = """
SELECT server_id, namespace, server_name, lower(trim(engine)) AS engine, trim(address) AS address,
       CAST(coalesce(port, CASE lower(trim(engine)) WHEN 'postgres' THEN 5432 WHEN 'cockroachdb' THEN 26257
                                ELSE 3306 END) AS INTEGER) AS port,
       reachable
FROM fleet_servers WHERE lower(trim(engine)) IN ('postgres', 'cockroachdb', 'mysql')
"""

LIST_OBJECTS_SQL = "WITH" + LIST_OBJECTS_CTE + "\nSELECT * FROM visible_objects"

LIST_USERS_SQL = "WITH" + KNOWN_SERVERS_CTE + "," + LIST_USERS_CTE + "\nSELECT * FROM visible_users"

SERVER_INVENTORY_SQL = "WITH" + LIST_OBJECTS_CTE + "," + LIST_USERS_CTE + """
SELECT s.server_id, s.reachable AS connection_available,
       CASE WHEN coalesce(s.reachable, false) THEN coalesce(
         (SELECT list(DISTINCT o.name ORDER BY o.name) FROM visible_objects o
          WHERE o.server_id = s.server_id AND o.kind = 'database'), []) ELSE [] END AS databases,
       CASE WHEN coalesce(s.reachable, false) THEN coalesce(
         (SELECT list(DISTINCT u.user_name ORDER BY u.user_name) FROM visible_users u
          WHERE u.server_id = s.server_id), []) ELSE [] END AS users
FROM known s
"""

SUPERUSER_INVENTORY_SQL = "WITH" + KNOWN_SERVERS_CTE + """,
supers AS (
  SELECT DISTINCT r.server_id, r.user_name, r.host, s.engine, r.rolcanlogin AS can_login
  FROM db_roles r JOIN known s USING (server_id) WHERE r.rolsuper
)
SELECT *, count(*) OVER (PARTITION BY server_id) AS n_superusers FROM supers
"""


def normalize_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean server registry; servers of an unknown engine go to a rejects table."""
    checked = ops.normalize_servers(Tables(spark, tables_dir).fleet_servers)
    write_rejects(spark, checked.rejects, "normalize_servers")
    return checked.rows


def list_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.list_objects(t.catalog_objects, t.fleet_servers)


def list_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.list_users(t.db_roles, t.fleet_servers)


def server_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.server_inventory(t.fleet_servers, t.catalog_objects, t.db_roles)


def superuser_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.superuser_inventory(t.db_roles, t.fleet_servers)



def inventory_changes(spark: SparkSession, tables_dir: str, previous: DataFrame) -> DataFrame:
    """What changed since the ``previous`` inventory; the current one is written for the next comparison."""
    path = f"{session.run_dir(spark, 'server_inventory')}/inventory"
    server_inventory(spark, tables_dir).write.parquet(path)
    return ops.inventory_changes(previous, spark.read.parquet(path))
