"""Compare the table structures of declared database copies with those of their sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .declared import copy_edges, declared_objects, resolve_server_refs

COPY = ("namespace", "from_db_name", "to_db_name")


def declared_copies(declared: DataFrame, servers: DataFrame) -> DataFrame:
    """Each declared copy twice, as ``source`` and as target, with that side's ``server_id`` and ``db``.

    Copies with a side that leads to no server or names no database are left out.
    """
    copies = copy_edges(declared).withColumnsRenamed({"src": "from_db_name", "dst": "to_db_name"})
    dbs = (resolve_server_refs(declared_objects(declared).where("kind = 'Db'"), servers)
           .where("server_id is not null and db_name is not null").select("namespace", "name", F.struct("server_id", F.col("db_name").alias("db")).alias("side")))
    for end in ("from", "to"):
        copies = copies.join(dbs.select("namespace", F.col("name").alias(f"{end}_db_name"), F.col("side").alias(end)), ["namespace", f"{end}_db_name"])
    sides = F.array(F.struct(F.lit(True).alias("source"), "from.*"), F.struct(F.lit(False).alias("source"), "to.*"))
    return copies.select(*COPY, F.inline(sides))


def copied_tables(objects: DataFrame) -> DataFrame:
    """The newest listing of each table that a copy takes: those in schema ``public`` or without a schema.

    ``columns`` keeps what counts in a comparison: name, type in lower case, and whether nulls are allowed.
    """
    newest = (objects.where("kind = 'table' and coalesce(schema_name, 'public') in ('public', '')")
              .groupBy("server_id", "db", F.col("name").alias("table_name"))
              .agg(F.max_by(F.struct("columns"), F.struct("exported_at", "object_id")).alias("newest")))
    named = F.filter("newest.columns", lambda c: c["column_name"].isNotNull())
    compared = F.transform(named, lambda c: F.struct(c["column_name"].alias("name"), F.lower(c["data_type"]).alias("type"), c["is_nullable"].alias("nullable")))
    return newest.select("server_id", "db", "table_name", F.coalesce(compared, F.array()).alias("columns"))


def differences(source: Column, target: Column) -> Column:
    """Array of ``(column_name, difference)`` for two arrays of columns."""
    def names(columns: Column) -> Column:
        return F.transform(columns, lambda c: c["name"])

    def labelled(columns: Column, label: str) -> Column:
        return F.transform(columns, lambda name: F.struct(name.alias("column_name"), F.lit(label).alias("difference")))

    changed = F.array_intersect(names(F.array_except(source, target)), names(target))
    return F.concat(labelled(F.array_except(names(source), names(target)), "missing"), labelled(F.array_except(names(target), names(source)), "extra"),
                    labelled(changed, "changed"))


def copy_structure_diff(declared: DataFrame, servers: DataFrame, objects: DataFrame) -> DataFrame:
    """Tables and columns in which the target of a declared copy differs from its source.

    Returns ``namespace, from_db_name, to_db_name, table_name, column_name, difference``. A whole table has an empty
    ``column_name``. ``missing`` is only in the source, ``extra`` only in the target, and a ``changed`` column has
    another type or allows nulls on one side alone. The order of columns does not matter.
    """
    sides = declared_copies(declared, servers).join(copied_tables(objects), ["server_id", "db"])
    tables = sides.groupBy(*COPY, "table_name").agg(F.max(F.when(F.col("source"), F.col("columns"))).alias("source"),
                                                    F.max(F.when(~F.col("source"), F.col("columns"))).alias("target"))

    def whole(label: str) -> Column:
        return F.array(F.struct(F.lit("").alias("column_name"), F.lit(label).alias("difference")))

    found = F.when(F.col("target").isNull(), whole("missing")).when(F.col("source").isNull(), whole("extra")).otherwise(differences(F.col("source"), F.col("target")))
    return tables.select(*COPY, "table_name", F.inline(found))
