"""Jobs that move whole databases between folders of tables and backup locations.

The sample source database is the seven order-entry tables of a tables folder
(``region`` to ``lineitem``), read as schema ``public`` of database ``tpch``.
Each job writes under a new run folder inside the shared work folder
(``spark.checkpoint.dir``), so runs never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import movement as ops
from ..operators.subset import Reference, subset_database as copy_subset
from ..sources.database import FolderDatabase, open_database

SOURCE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")
SCAN_TABLES = SOURCE_TABLES + ("events",)
SOURCE_DB = "tpch"
DEFAULT_BACKUP_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# Per-table row counts of a folder, as a plain SQL statement over the same tables.
SCAN_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT 'public' AS schema_name, '{t}' AS table_name, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns, "
    f"count(*) AS row_count FROM {t}"
    for t in SCAN_TABLES)

SCAN_QUERY_SQL = """
SELECT o_orderstatus, count(*) AS n_orders, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderstatus
"""


def source_database(tables_dir: str) -> FolderDatabase:
    return FolderDatabase(tables_dir, only=SOURCE_TABLES)


def backup_database(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_BACKUP_AT,
                    name: str | None = None) -> DataFrame:
    """Back up the sample database to a new location; returns the manifest."""
    session.use_utc(spark)
    location = session.run_dir(spark, "backup_database")
    return ops.backup_folder_database(spark, source_database(tables_dir), location, SOURCE_DB, at, name=name)


def copy_database(spark: SparkSession, tables_dir: str, schemas=("public",)) -> DataFrame:
    """Copy the sample database into a new target folder, all tables published at once."""
    target = FolderDatabase(f"{session.run_dir(spark, 'copy_database')}/target")
    return ops.copy_database(spark, source_database(tables_dir), target, schemas=schemas)


def scan_database(spark: SparkSession, tables_dir: str, engine: str = "Parquet", schemas=None) -> DataFrame:
    """Read every table of a folder database (eight sample tables) and report what was read."""
    db = open_database(engine, tables_dir, only=SCAN_TABLES)
    return ops.scan_database(spark, db, schemas=schemas)


def scan_query(spark: SparkSession, tables_dir: str, sql: str = SCAN_QUERY_SQL) -> DataFrame:
    """Run a SQL statement at a source (here a folder database) and return its rows."""
    return ops.scan_query(spark, FolderDatabase(tables_dir, only=SOURCE_TABLES), sql)


# How the rows of the sample database name each other.
KEYS = {"region": "r_regionkey", "nation": "n_nationkey", "customer": "c_custkey", "supplier": "s_suppkey", "part": "p_partkey",
        "orders": "o_orderkey"}
REFERENCES = [
    Reference("nation", "n_regionkey", "region"), Reference("customer", "c_nationkey", "nation"),
    Reference("supplier", "s_nationkey", "nation"), Reference("orders", "o_custkey", "customer"),
    Reference("lineitem", "l_orderkey", "orders"), Reference("lineitem", "l_partkey", "part"),
    Reference("lineitem", "l_suppkey", "supplier"),
]


def subset_database(spark: SparkSession, tables_dir: str, nation: int = 7, target: FolderDatabase | None = None) -> DataFrame:
    """Fill a preview database with one nation's customers, their orders, and all rows that these name."""
    target = target or FolderDatabase(f"{session.run_dir(spark, 'subset_database')}/preview")
    return copy_subset(spark, source_database(tables_dir), target, "customer", F.col("c_nationkey") == nation, KEYS, REFERENCES)


SUBSET_DATABASE_SQL = """
WITH c AS (SELECT * FROM customer WHERE c_nationkey = 7),
o AS (SELECT * FROM orders WHERE o_custkey IN (SELECT c_custkey FROM c)),
l AS (SELECT * FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM o)),
p AS (SELECT * FROM part WHERE p_partkey IN (SELECT l_partkey FROM l)),
s AS (SELECT * FROM supplier WHERE s_suppkey IN (SELECT l_suppkey FROM l)),
n AS (SELECT * FROM nation WHERE n_nationkey IN (SELECT c_nationkey FROM c UNION SELECT s_nationkey FROM s)),
r AS (SELECT * FROM region WHERE r_regionkey IN (SELECT n_regionkey FROM n))
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, (SELECT count(*) FROM {t[0]}) AS copied_rows"
    for t in SOURCE_TABLES)


def _n_columns_sql(t: str) -> str:
    return f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}')"


# The manifest of a backup of the sample database taken at the default time.
BACKUP_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT 'tpch_202701010000' AS backup_name, 'tpch' AS db, 'public' AS schema_name, '{t}' AS table_name, "
    f"count(*) AS row_count, {_n_columns_sql(t)} AS n_columns, "
    f"TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_at FROM {t}"
    for t in SOURCE_TABLES)

# A copy holds every source row of each table.
COPY_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT 'public' AS schema_name, '{t}' AS table_name, count(*) AS row_count, 'restored' AS status FROM {t}"
    for t in SOURCE_TABLES)
