"""Write the GRANT statements that give a restored database its privileges back.

Backups hold rows, not privileges. The observed grants are folded into few statements: one for each grantee and
object, and a single one for a whole schema where the grantee holds a privilege on all its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.engines import PG_FAMILY
from ..functions.text import quote_ident
from .audit import pg_target

TABLE = ("server_id", "db", "schema_name", "table_name")
HOLDER = ("server_id", "db", "schema_name", "grantee", "privilege")
SCOPE = ("server_id", "db", "level", "schema_name", "table_name", "owner_role", "grantee")
#: Statements come in this order in a file.
LEVELS = ("database", "schema", "all_tables", "table", "default_table")


def whole_schemas(grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Table grants, where those on every one of a schema's ``tables`` become one grant of level ``all_tables``."""
    sizes = tables.groupBy("server_id", "db", "schema_name").agg(F.count(F.lit(1)).alias("_tables"))
    full = (grants.groupBy(*HOLDER).agg(F.count(F.lit(1)).alias("_held")).join(sizes, ["server_id", "db", "schema_name"])
            .where("_held = _tables").select(*HOLDER))
    folded = full.withColumns({"level": F.lit("all_tables"), "table_name": F.lit(""), "owner_role": F.lit("")})
    return grants.join(full, list(HOLDER), "left_anti").unionByName(folded)


def export_grants(observed: DataFrame, objects: DataFrame) -> DataFrame:
    """One GRANT statement per object and grantee of PostgreSQL and CockroachDB servers.

    ``observed`` are collected grants. Those that no statement can name are left out: grants on tables that the catalog
    ``objects`` do not list under exactly that name, on schemas without a name, and default privileges without an owner.
    Returns ``server_id, db, level, schema_name, table_name, owner_role, grantee, privileges, statement``.
    """
    grants = observed.where(F.col("engine").isin(*PG_FAMILY)).select(*SCOPE, "privilege").distinct()
    tables = (objects.where("kind = 'table' and schema_name is not null")
              .select("server_id", "db", "schema_name", F.col("name").alias("table_name")).distinct())
    on_tables = grants.where("level = 'table'").join(tables, list(TABLE), "left_semi")
    others = grants.where("level = 'database' or level = 'schema' and schema_name != '' or level = 'default_table' and owner_role != ''")
    folded = (whole_schemas(on_tables, tables).unionByName(others).groupBy(*SCOPE)
              .agg(F.sort_array(F.collect_set("privilege")).alias("privileges")))
    names = F.array_join("privileges", ", ")
    grantee = F.when(F.col("grantee") == "PUBLIC", "PUBLIC").otherwise(quote_ident("grantee"))
    target = pg_target(F.col("level"), F.col("db"), F.col("schema_name"), F.col("table_name"))
    statement = F.when(F.col("level") == "default_table", F.concat(
        F.lit("ALTER DEFAULT PRIVILEGES FOR ROLE "), quote_ident("owner_role"), F.lit(" GRANT "), names, F.lit(" ON TABLES TO "), grantee, F.lit(";"),
    )).otherwise(F.concat(F.lit("GRANT "), names, F.lit(" ON "), target, F.lit(" TO "), grantee, F.lit(";")))
    return folded.withColumn("statement", statement)


def write_grant_files(statements: DataFrame, out: str) -> None:
    """Write the statements of each database as one text file in ``out/server=.../database=.../``."""
    place = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level")).alias("place")
    files = ["server", "database"]
    (statements.select(F.coalesce("server_id", F.lit(0)).alias("server"), F.coalesce("db", F.lit("")).alias("database"), place, "statement")
     .repartition(*files).sortWithinPartitions(*files, "place", "statement").select(*files, "statement").write.partitionBy(*files).text(out))
