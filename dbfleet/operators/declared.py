"""Declared resources: the desired state of databases, schemas, users, storage and jobs.

Resources arrive as exported documents with a JSON ``spec``. Every report uses
the newest generation of each resource, chosen with a grouped ``max_by`` so
that partial results combine before the shuffle on ``resource_uid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.engines import COCKROACHDB, PG_FAMILY, normalized_engine
from ..functions.uris import redacted_s3_uri
from .catalog import Checked, list_objects, list_users

S = T.StringType()
B = T.BooleanType()

PRIV_SPEC = T.StructType([T.StructField(n, S) for n in
                          ("scope", "privs", "default_privs", "priv_type", "grantor_user_name")])

# The spec fields of each resource kind.
KIND_SPECS = {
    "DbServer": [("address", S), ("port", T.LongType()), ("user_name", S), ("secret_name", S),
                 ("server_type", S)],
    "Db": [("server", S), ("db_name", S), ("drop_on_deletion", B), ("cascade_on_drop", B),
           ("after_create_sql", S)],
    "Schema": [("db_server_name", S), ("db_name", S), ("name", S), ("creator", S), ("drop_on_deletion", B),
               ("cascade_on_drop", B)],
    "User": [("user_name", S), ("db_server_name", S), ("secret_name", S), ("server_privs", S),
             ("db_privs", T.ArrayType(PRIV_SPEC)), ("drop_on_deletion", B),
             ("drop_user_options", T.StructType([T.StructField("revoke_privileges", B),
                                                 T.StructField("drop_owned", B),
                                                 T.StructField("reassign_owned_to", S)]))],
    "S3Storage": [("bucket_name", S), ("region", S), ("prefix", S), ("endpoint", S), ("access_key_id", S)],
    "BackupTarget": [("db_name", S), ("storage_type", S), ("storage_location", S)],
    "RestoreTarget": [("db_name", S), ("storage_type", S), ("storage_location", S)],
    "BackupJob": [("backup_target", S), ("fixed_file_name", S)],
    "RestoreJob": [("restore_target", S), ("fixed_file_name", S), ("interval", S), ("suspend", B)],
    "BackupCronJob": [("backup_target", S), ("interval", S), ("suspend", B)],
    "RestoreCronJob": [("restore_target", S), ("interval", S), ("suspend", B)],
    "DbCopyJob": [("from_db_name", S), ("to_db_name", S), ("interval", S), ("suspend", B)],
    "DbCopyCronJob": [("from_db_name", S), ("to_db_name", S), ("interval", S), ("suspend", B)],
    "CockroachDBBackupCronJob": [("backup_target", S), ("interval", S), ("suspend", B),
                                 ("ignore_existing_backups", B), ("drop_on_deletion", B)],
}

DECLARED_KINDS = {"Db": "database", "Schema": "schema", "User": "user"}


def spec_schema(kind: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in KIND_SPECS[kind]])


def spec_str(field: str):
    return F.get_json_object(F.col("spec"), f"$.{field}")


def spec_flag(field: str):
    """A boolean spec field; absent or null means false."""
    return F.coalesce(F.lower(spec_str(field)) == "true", F.lit(False))


def newest_resources(declared: DataFrame) -> DataFrame:
    """One row per ``resource_uid`` from its newest generation, with validity of its spec.

    A spec is valid when it parses as a JSON object.
    """
    latest = declared.groupBy("resource_uid").agg(
        F.max_by(F.struct("namespace", "kind", "name", "generation", "created_at", "deleting_since", "spec"),
                 F.col("generation")).alias("r"))
    return latest.select(
        "resource_uid", "r.namespace", "r.kind", "r.name", "r.generation", "r.created_at",
        F.col("r.deleting_since").isNotNull().alias("deleting"),
        F.json_object_keys(F.col("r.spec")).isNotNull().alias("spec_valid"),
        "r.spec",
    )


def newest_valid(declared: DataFrame, *kinds: str) -> DataFrame:
    r = newest_resources(declared).filter(F.col("spec_valid"))
    return r.filter(F.col("kind").isin(*kinds)) if kinds else r


def parse_declared_resources(declared: DataFrame) -> Checked:
    """The newest generation per resource; unreadable specs as rejects with a reason."""
    newest = newest_resources(declared)
    rows = newest.select("resource_uid", "namespace", "kind", "name", "generation", "deleting", "spec_valid")
    rejects = newest.filter(~F.col("spec_valid")).withColumn("reason", F.lit("spec is not a JSON object"))
    return Checked(rows, rejects)


def typed_specs(newest: DataFrame, kind: str) -> DataFrame:
    """The valid resources of one kind with their spec parsed into typed columns."""
    return (newest.filter((F.col("kind") == kind) & F.col("spec_valid"))
            .withColumn("s", F.from_json("spec", spec_schema(kind)))
            .select("resource_uid", "namespace", "kind", F.col("name").alias("resource_name"), "generation",
                    "deleting", "s.*"))


def namespace_resource_summary(declared: DataFrame) -> DataFrame:
    return newest_resources(declared).groupBy("namespace", "kind").agg(
        F.count(F.lit(1)).alias("n_resources"),
        F.count(F.when(F.col("deleting"), 1)).alias("n_deleting"),
        F.count(F.when(~F.col("spec_valid"), 1)).alias("n_invalid"),
    )


# ---------------------------------------------------------------- server resolution


def resolve_server_refs(refs: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``server_id`` and ``resolution`` to rows with ``namespace`` and ``server_name``.

    A server with the same namespace and name is ``local``; else a single
    server of that name anywhere is ``global``; else ``not_found`` or
    ``ambiguous``. Both lookups are equi-joins against per-name aggregates.
    """
    local = servers.groupBy("namespace", "server_name").agg(F.min("server_id").alias("_local_id"))
    by_name = servers.groupBy("server_name").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("server_id").alias("_global_id"))
    j = refs.join(local, ["namespace", "server_name"], "left").join(by_name, ["server_name"], "left")
    resolution = (F.when(F.col("_local_id").isNotNull(), F.lit("local"))
                  .when(F.col("_n") == 1, F.lit("global"))
                  .when(F.col("_n") > 1, F.lit("ambiguous"))
                  .otherwise(F.lit("not_found")))
    server_id = (F.when(F.col("_local_id").isNotNull(), F.col("_local_id"))
                 .when(F.col("_n") == 1, F.col("_global_id")))
    return j.withColumn("server_id", server_id).withColumn("resolution", resolution).drop(
        "_local_id", "_n", "_global_id")


def declared_objects(declared: DataFrame) -> DataFrame:
    """Newest valid Db, Schema and User resources with their server reference and fields."""
    r = newest_valid(declared, "Db", "Schema", "User")
    return r.select(
        "namespace", "kind", "name", "deleting",
        F.when(F.col("kind") == "Db", spec_str("server")).otherwise(spec_str("db_server_name")).alias(
            "server_name"),
        spec_str("db_name").alias("db_name"),
        spec_str("name").alias("schema_name"),
        spec_str("user_name").alias("user_name"),
        spec_str("server_privs").alias("server_privs"),
        spec_flag("drop_on_deletion").alias("drop_on_deletion"),
        spec_flag("cascade_on_drop").alias("cascade_on_drop"),
        "spec",
    )


def resolve_servers(declared: DataFrame, servers: DataFrame) -> DataFrame:
    refs = declared_objects(declared)
    return resolve_server_refs(refs, servers).select(
        "namespace", "kind", "name", "server_name", "server_id", "resolution")


# ---------------------------------------------------------------- drift of objects


def object_drift(declared: DataFrame, servers: DataFrame, objects: DataFrame, roles: DataFrame) -> DataFrame:
    """What each declared database, schema and user needs: create, keep, forget, retain, drop."""
    resolved = resolve_server_refs(declared_objects(declared), servers)
    engines = servers.select("server_id", normalized_engine("engine").alias("engine"))
    r = resolved.join(engines, "server_id", "left").withColumn("obj_kind", F.when(
        F.col("kind") == "Db", F.lit("database")).when(F.col("kind") == "Schema", F.lit("schema")).otherwise(
        F.lit("user")))
    r = r.withColumn("obj_name", F.when(F.col("kind") == "Db", F.col("db_name"))
                     .when(F.col("kind") == "Schema", F.col("schema_name")).otherwise(F.col("user_name")))
    r = r.withColumn("obj_db", F.when(F.col("kind") == "Schema", F.col("db_name")).otherwise(F.lit("")))
    existing = (list_objects(objects, servers).select(
        "server_id", F.col("kind").alias("obj_kind"), F.col("db").alias("obj_db"), F.col("name").alias("obj_name"))
        .unionByName(list_users(roles, servers).select(
            "server_id", F.lit("user").alias("obj_kind"), F.lit("").alias("obj_db"),
            F.col("user_name").alias("obj_name")))
        .distinct().withColumn("_exists", F.lit(True)))
    j = r.join(existing, ["server_id", "obj_kind", "obj_db", "obj_name"], "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    action = (
        F.when(~F.col("resolution").isin("local", "global"), F.lit("unresolved"))
        .when(~exists & ~F.col("deleting"), F.lit("create"))
        .when(exists & ~F.col("deleting"), F.lit("keep"))
        .when(~exists, F.lit("forget"))
        .when(~F.col("drop_on_deletion"), F.lit("retain"))
        .when(F.col("cascade_on_drop") & (F.coalesce(F.col("engine"), F.lit("")) != COCKROACHDB), F.lit("invalid"))
        .otherwise(F.lit("drop"))
    )
    return j.select("namespace", F.col("name").alias("resource_name"), F.col("obj_kind").alias("kind"),
                    "server_id", F.col("obj_name").alias("name"), action.alias("action"))


# ---------------------------------------------------------------- role flags

# Declared role flags and the role-table column each one sets.
ROLE_FLAGS = {
    "SUPERUSER": "rolsuper", "CREATEROLE": "rolcreaterole", "CREATEDB": "rolcreatedb", "INHERIT": "rolinherit",
    "LOGIN": "rolcanlogin", "REPLICATION": "rolreplication", "BYPASSRLS": "rolbypassrls",
}


def role_flag_drift(declared: DataFrame, servers: DataFrame, roles: DataFrame) -> DataFrame:
    """Declared PostgreSQL/CockroachDB role flags against the observed role table."""
    users = resolve_server_refs(declared_objects(declared).filter(F.col("kind") == "User"), servers)
    engines = servers.select("server_id", normalized_engine("engine").alias("engine"))
    users = (users.filter(F.col("resolution").isin("local", "global")).join(engines, "server_id")
             .filter(F.col("engine").isin(*PG_FAMILY)))
    tokens = (users.select("server_id", "user_name",
                           F.explode(F.split(F.coalesce("server_privs", F.lit("")), ",")).alias("t"))
              .select("server_id", "user_name", F.upper(F.trim("t")).alias("flag"))
              .filter(F.col("flag") != "").distinct())
    base = F.when(F.startswith("flag", F.lit("NO")), F.regexp_replace("flag", "^NO", "")).otherwise(F.col("flag"))
    flags = F.create_map(*[x for k, v in ROLE_FLAGS.items() for x in (F.lit(k), F.lit(v))])
    tokens = tokens.withColumn("_base", base).withColumn("_col", flags[F.col("_base")])
    tokens = tokens.withColumn("_col", F.when(F.col("_col").isNull(), flags[F.col("flag")]).otherwise(
        F.col("_col")))
    is_negated = F.startswith("flag", F.lit("NO")) & flags[F.col("flag")].isNull()
    tokens = tokens.withColumn("desired", F.when(F.col("_col").isNotNull(), ~is_negated))
    observed_cols = (roles.groupBy("server_id", "user_name")
                     .agg(*[F.max(F.col(c).cast("int")).alias(c) for c in ROLE_FLAGS.values()])
                     .select("server_id", "user_name", F.lit(True).alias("_present"),
                             F.create_map(*[x for c in ROLE_FLAGS.values()
                                            for x in (F.lit(c), F.col(c).cast("boolean"))]).alias("_obs")))
    j = tokens.join(observed_cols, ["server_id", "user_name"], "left")
    observed = F.when(F.col("_col").isNotNull(), F.col("_obs")[F.col("_col")])
    status = (F.when(F.col("_col").isNull(), F.lit("invalid"))
              .when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("desired").eqNullSafe(F.col("observed")), F.lit("ok"))
              .otherwise(F.lit("drift")))
    return (j.withColumn("observed", observed).withColumn("status", status)
            .select("server_id", "user_name", "flag", "desired", "observed", "status"))


# ---------------------------------------------------------------- backup lineage


def resolve_targets(declared: DataFrame, servers: DataFrame) -> DataFrame:
    """Each backup or restore target with its server, database and redacted storage URI."""
    newest = newest_valid(declared)
    targets = newest.filter(F.col("kind").isin("BackupTarget", "RestoreTarget")).select(
        "namespace", F.col("name").alias("target"),
        F.when(F.col("kind") == "BackupTarget", F.lit("backup")).otherwise(F.lit("restore")).alias("direction"),
        spec_str("db_name").alias("db_resource"), spec_str("storage_type").alias("storage_type"),
        spec_str("storage_location").alias("storage_name"))
    dbs = resolve_server_refs(declared_objects(declared).filter(F.col("kind") == "Db"), servers).select(
        "namespace", F.col("name").alias("db_resource"), F.col("db_name").alias("_db"),
        F.col("server_id").alias("_server_id"), F.col("resolution").alias("_resolution"))
    stores = newest.filter(F.col("kind") == "S3Storage").select(
        "namespace", F.col("name").alias("storage_name"),
        redacted_s3_uri(spec_str("bucket_name"), spec_str("prefix"), spec_str("access_key_id"),
                        spec_str("endpoint")).alias("_uri"),
        F.lit(True).alias("_store"))
    j = targets.join(dbs, ["namespace", "db_resource"], "left").join(stores, ["namespace", "storage_name"], "left")
    resolved = F.col("_resolution").isin("local", "global")
    problem = (F.when(F.col("_resolution").isNull(), F.lit("db_missing"))
               .when(~resolved, F.lit("server_unresolved"))
               .when(F.col("_store").isNull(), F.lit("storage_missing"))
               .when(F.coalesce(F.lower("storage_type"), F.lit("")) != "s3", F.lit("bad_storage_type"))
               .otherwise(F.lit("")))
    return j.select(
        "namespace", "target", "direction",
        F.when(resolved, F.col("_server_id")).alias("server_id"),
        F.col("_db").alias("db"),
        F.when(problem == "", F.col("_uri")).alias("uri"),
        problem.alias("problem"))


def copy_edges(declared: DataFrame) -> DataFrame:
    """``namespace, src, dst`` for each declared one-off or recurring database copy."""
    return newest_valid(declared, "DbCopyJob", "DbCopyCronJob").select(
        "namespace", spec_str("from_db_name").alias("src"), spec_str("to_db_name").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
