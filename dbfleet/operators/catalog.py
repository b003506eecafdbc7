"""Fleet catalog: the server registry, user-visible objects and accounts.

Every report that groups by server starts from ``normalize_servers`` so that
engine names, addresses and ports are clean join keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.engines import (
    MYSQL, MYSQL_SYSTEM_DATABASES, PG_FAMILY, PG_SYSTEM_SCHEMAS, default_port, normalized_engine,
)


class Checked(NamedTuple):
    """Rows that passed validation, and the others with a ``reason`` column."""

    rows: DataFrame
    rejects: DataFrame


def normalize_servers(servers: DataFrame) -> Checked:
    """Clean engine, address and port; quarantine servers of an unknown engine."""
    engine = normalized_engine("engine")
    with_engine = servers.withColumn("_engine", engine)
    rows = with_engine.filter(F.col("_engine").isNotNull()).select(
        "server_id", "namespace", "server_name",
        F.col("_engine").alias("engine"),
        F.trim("address").alias("address"),
        F.coalesce(F.col("port"), default_port(F.col("_engine"))).cast("int").alias("port"),
        "reachable",
    )
    rejects = with_engine.filter(F.col("_engine").isNull()).drop("_engine").withColumn(
        "reason",
        F.when(F.coalesce(F.trim("engine"), F.lit("")) == "", F.lit("empty engine"))
        .otherwise(F.concat(F.lit("unknown engine: "), F.col("engine"))),
    )
    return Checked(rows, rejects)


def server_engines(servers: DataFrame) -> DataFrame:
    """``server_id, engine`` for servers of a known engine."""
    return servers.select("server_id", normalized_engine("engine").alias("engine")).filter(
        F.col("engine").isNotNull())


def list_objects(objects: DataFrame, servers: DataFrame) -> DataFrame:
    """Distinct user-visible databases and schemas, without each engine's system objects."""
    objs = objects.filter(F.col("kind").isin("database", "schema")).join(server_engines(servers), "server_id")
    pg = F.col("engine").isin(*PG_FAMILY)
    databases = objs.filter(
        (F.col("kind") == "database")
        & ~(pg & F.coalesce(F.col("is_template"), F.lit(False)))
        & ~((F.col("engine") == MYSQL) & F.col("name").isin(*MYSQL_SYSTEM_DATABASES))
    ).select("server_id", F.lit("database").alias("kind"), F.lit("").alias("db"), "name")
    schemas = objs.filter(
        (F.col("kind") == "schema") & pg & ~F.col("name").isin(*PG_SYSTEM_SCHEMAS)
    ).select("server_id", F.lit("schema").alias("kind"), "db", "name")
    return databases.unionByName(schemas).distinct()


def list_users(roles: DataFrame, servers: DataFrame) -> DataFrame:
    """Accounts with a short attribute label; one row per user and host."""
    r = roles.join(server_engines(servers), "server_id")
    pg = F.col("engine").isin(*PG_FAMILY)
    label = (
        F.when(F.col("rolsuper") & F.col("rolcreatedb"), F.lit("superuser, create database"))
        .when(F.col("rolsuper"), F.lit("superuser"))
        .when(F.col("rolcreatedb"), F.lit("create database"))
        .otherwise(F.lit(""))
    )
    pg_users = r.filter(pg & F.col("rolcanlogin")).select(
        "server_id", "user_name", F.lit("").alias("host"), label.alias("attributes"))
    my_users = r.filter((F.col("engine") == MYSQL) & ~F.startswith(F.col("user_name"), F.lit("mysql."))).select(
        "server_id", "user_name", "host", F.col("host").alias("attributes"))
    return pg_users.unionByName(my_users).dropDuplicates(["server_id", "user_name", "host"])


def server_inventory(servers: DataFrame, objects: DataFrame, roles: DataFrame) -> DataFrame:
    """Per server: reachable, and the sorted lists of its databases and users.

    Each side is aggregated per server before the join, so the join sees one
    row per server on both sides.
    """
    known = servers.select("server_id", "reachable", normalized_engine("engine").alias("engine")).filter(
        F.col("engine").isNotNull())
    dbs = (list_objects(objects, servers).filter(F.col("kind") == "database")
           .groupBy("server_id").agg(F.sort_array(F.collect_set("name")).alias("_dbs")))
    users = (list_users(roles, servers)
             .groupBy("server_id").agg(F.sort_array(F.collect_set("user_name")).alias("_users")))
    empty = F.array().cast("array<string>")
    reachable = F.coalesce(F.col("reachable"), F.lit(False))
    return (
        known.join(dbs, "server_id", "left").join(users, "server_id", "left")
        .select(
            "server_id",
            F.col("reachable").alias("connection_available"),
            F.when(reachable, F.coalesce("_dbs", empty)).otherwise(empty).alias("databases"),
            F.when(reachable, F.coalesce("_users", empty)).otherwise(empty).alias("users"),
        )
    )


def superuser_inventory(roles: DataFrame, servers: DataFrame) -> DataFrame:
    """Every superuser account of a known-engine server, with the count per server."""
    supers = (roles.filter(F.col("rolsuper"))
              .join(server_engines(servers), "server_id")
              .dropDuplicates(["server_id", "user_name", "host"])
              .select("server_id", "user_name", "host", "engine", F.col("rolcanlogin").alias("can_login")))
    counts = supers.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_superusers"))
    return supers.join(counts, "server_id")


def inventory_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two results of :func:`server_inventory`: what came, what went, and whether anything changed."""
    lists = ("databases", "users")
    sides = [df.select("server_id", F.struct("connection_available", *lists).alias(side))
             for df, side in ((previous, "old"), (current, "new"))]
    both = sides[0].join(sides[1], "server_id", "full_outer")
    names = lambda side, kind: F.coalesce(F.col(f"{side}.{kind}"), F.array().cast("array<string>"))
    more = lambda one, other, kind: F.sort_array(F.array_except(names(one, kind), names(other, kind)))
    return both.select("server_id", (~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
                       *[c for kind in lists for c in (more("new", "old", kind).alias(f"{kind}_added"),
                                                       more("old", "new", kind).alias(f"{kind}_removed"))])
