"""Plain SQL dump files: typed rows from INSERT statements, file checks, structure-only DDL.

Dump files are stored one row per line, so a file splits across tasks and
every INSERT line is parsed where it lies. Nothing is executed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sqltext as Q
from ..functions.engines import MYSQL, normalized_engine
from ..functions.text import quote_ident
from ..sources import backups, fs
from . import dumptables
from .catalog import Checked

PEOPLE_COLUMNS = (("id", "bigint"), ("name", "string"), ("note", "string"))
PAYMENTS_COLUMNS = (("id", "bigint"), ("person_id", "bigint"), ("amount", "decimal(12,2)"),
                    ("paid_at", "timestamp"))


def _typed(v, sql_type: str):
    """(value, fits) of one raw token for a column type; unquoted NULL is NULL."""
    is_null = (~Q.is_quoted(v)) & (F.upper(v) == "NULL")
    if sql_type == "string":
        value = F.when(Q.is_quoted(v), Q.unquote_string(v))
        fits = is_null | Q.is_quoted(v)
    elif sql_type == "timestamp":
        value = F.when(Q.is_quoted(v), F.try_to_timestamp(Q.unquote_string(v), F.lit("yyyy-MM-dd HH:mm:ss")))
        fits = is_null | value.isNotNull()
    else:
        value = F.when(~Q.is_quoted(v) & ~is_null, v.try_cast(sql_type))
        fits = is_null | value.isNotNull()
        if sql_type.startswith("decimal"):  # a cast would round further decimals away
            decimals = re.search(r",\s*(\d+)", sql_type)
            fits &= is_null | v.rlike(rf"^[+-]?[0-9]*(\.[0-9]{{0,{decimals[1] if decimals else 0}}}0*)?$")
    return value, fits


def insert_values(lines: DataFrame, table: str) -> DataFrame:
    """``file_name, line_no, line, tuple_no, vals``: one row per value tuple of a table's INSERT lines."""
    prefix = Q.insert_prefix(table)
    ins = lines.filter(F.startswith("line", F.lit(prefix)))
    body = F.substring("line", len(prefix) + 1, 1 << 30)
    return ins.select("file_name", "line_no", "line",
                      F.posexplode(Q.tuples(body)).alias("tuple_no", "tuple")).withColumn(
        "vals", Q.tuple_values(F.col("tuple")))


def load_table(lines: DataFrame, table: str, columns) -> Checked:
    """Typed rows of one table's INSERT tuples; tuples that do not fit go to rejects."""
    return split_parsed(parse_table(lines, table, columns), table, columns)


def parse_once(lines: DataFrame, table: str, columns, path: str) -> Checked:
    """Like :func:`load_table`, with the parsed table written to ``path``, so that rows and rejects read it from there."""
    parsed = parse_table(lines, table, columns)
    parsed.write.parquet(path)
    return split_parsed(lines.sparkSession.read.schema(parsed.schema).parquet(path), table, columns)


def split_parsed(parsed: DataFrame, table: str, columns) -> Checked:
    return Checked(parsed.filter("reason IS NULL").select("file_name", *[c for c, _ in columns]),
                   parsed.filter("reason IS NOT NULL").select("file_name", "line_no", "tuple_no", "line",
                                                              F.lit(table).alias("table_name"), "reason"))


def parse_table(lines: DataFrame, table: str, columns) -> DataFrame:
    """Typed values of each INSERT tuple of a table, with a ``reason`` and the line where they do not fit."""
    t = insert_values(lines, table)
    n = len(columns)
    exprs, fits = [], []
    for i, (name, sql_type) in enumerate(columns):
        value, ok = _typed(F.get(F.col("vals"), i), sql_type)
        exprs.append(value.alias(name))
        fits.append(ok)
    count_ok = F.size("vals") == n
    typed = t.select("file_name", "line_no", "line", "tuple_no", count_ok.alias("_count_ok"),
                     *exprs, *[f.alias(f"_fit{i}") for i, f in enumerate(fits)])
    all_fit = F.col("_count_ok")
    for i in range(n):
        all_fit = all_fit & F.coalesce(F.col(f"_fit{i}"), F.lit(False))
    bad_col = F.coalesce(*[F.when(~F.coalesce(F.col(f"_fit{i}"), F.lit(False)), F.lit(f"{c} does not fit {ty}"))
                           for i, (c, ty) in enumerate(columns)])
    reason = F.when(~F.col("_count_ok"), F.lit(f"expected {n} values")).otherwise(bad_col)
    return typed.select("file_name", "line_no", "tuple_no", F.when(~all_fit, F.col("line")).alias("line"),
                        F.when(~all_fit, reason).alias("reason"), *[c for c, _ in columns])


def dump_file_inventory(lines: DataFrame) -> DataFrame:
    """Per dump file: database, time, size, completeness and what it holds."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    n_tuples = F.when(F.startswith("line", F.lit("INSERT INTO")),
                      F.size(Q.tuples(F.col("line")))).otherwise(F.lit(0))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by(F.startswith("line", F.lit("-- Dump completed")), F.col("line_no")).alias("complete"),
        F.count(F.when(F.startswith("line", F.lit("CREATE TABLE")), 1)).alias("n_tables"),
        F.count(F.when(F.startswith("line", F.lit("INSERT INTO")), 1)).alias("n_insert_lines"),
        F.sum(n_tuples).cast("bigint").alias("n_tuples"))
    stamp = F.regexp_extract(base, r"_([0-9]{12})[^_]*$", 1)
    return per_file.select(
        "file_name",
        F.regexp_extract(base, r"^(.*)_[^_]*$", 1).alias("db"),
        F.to_utc_timestamp(F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmm")), "UTC").alias("dumped_at"),
        "n_lines", "complete", "n_tables", "n_insert_lines", "n_tuples",
        ((F.col("n_tables") > 0) & (F.col("n_insert_lines") == 0)).alias("structure_only"))


def backup_schema_ddl(objects: DataFrame, servers: DataFrame) -> DataFrame:
    """One ``CREATE TABLE`` per observed table, columns in ordinal order, quoted per engine."""
    engines = servers.select("server_id", normalized_engine("engine").alias("engine")).filter(
        F.col("engine").isNotNull())
    t = objects.filter(F.col("kind") == "table").join(engines, "server_id")
    my = F.col("engine") == MYSQL

    def q(c):
        return F.when(my, quote_ident(c, "`")).otherwise(quote_ident(c, '"'))

    cols = F.sort_array(F.coalesce(F.col("columns"), F.array().cast(t.schema["columns"].dataType)))
    col_text = F.transform(cols, lambda c: F.concat(
        F.when(my, quote_ident(c["column_name"], "`")).otherwise(quote_ident(c["column_name"], '"')),
        F.lit(" "), c["data_type"],
        F.when(c["is_nullable"] == F.lit(False), F.lit(" NOT NULL")).otherwise(F.lit(""))))
    schema_name = F.coalesce(F.col("schema_name"), F.lit(""))
    qualified = F.when(my, F.concat(q(F.col("db")), F.lit("."), q(F.col("name")))).otherwise(
        F.concat(q(schema_name), F.lit("."), q(F.col("name"))))
    ddl = F.concat(F.lit("CREATE TABLE "), qualified, F.lit(" ("), F.array_join(col_text, ", "), F.lit(");"))
    return t.select("server_id", "db", schema_name.alias("schema_name"), F.col("name").alias("table_name"),
                    F.when(F.col("columns").isNull(), F.lit(0)).otherwise(F.size("columns")).cast("int").alias("n_columns"), ddl.alias("ddl"))


# ---------------------------------------------------------------- dumps as backups

DUMP_TABLES = {"people": PEOPLE_COLUMNS, "payments": PAYMENTS_COLUMNS}
#: MySQL types of the known tables, for dumps that hold data without definitions.
MYSQL_TYPES = {"string": "longtext", "timestamp": "datetime"}


def dump_backup_names(lines: DataFrame) -> DataFrame:
    """``file_name, db, created_at, backup_name`` of every complete dump file that holds data.

    The backup is named like the file (``<db>_<yyyyMMddHHmm>``); when two files
    share that name (the same database dumped into two buckets in one minute),
    each name gets a short hash of its path so neither overwrites the other.
    """
    inv = dump_file_inventory(lines).filter(
        F.col("complete") & ~F.col("structure_only") & F.col("dumped_at").isNotNull() & (F.col("db") != ""))
    base = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.[^.]*$", "")
    named = inv.select("file_name", "db", F.col("dumped_at").alias("created_at"), base.alias("backup_name"))
    shared = named.groupBy("backup_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(shared, "backup_name").select(
        "file_name", "db", "created_at",
        F.when(F.col("_n") > 1, F.concat("backup_name", F.lit("_"), F.substring(F.sha2("file_name", 256), 1, 8)))
        .otherwise(F.col("backup_name")).alias("backup_name"))


def dumps_to_backups(spark, lines: DataFrame, location: str, staging: str, tables: dict | None = None) -> DataFrame:
    """Write each complete data dump as a finished backup at ``location``; returns the manifests.

    Tables are typed by the dumps' own definitions; those of ``tables`` stand in where a dump has none. The rows of
    all dumps are written together into a shared folder of the location, where tables of equal columns lie together,
    and the manifests say where. So no data is moved. A backup exists once its manifest is in place. Dumps
    whose backup already exists are skipped, so a rerun only adds new ones. ``staging`` is a new folder for this run
    on the same file system as ``location``.

    A dump that holds tuples which do not fit, or rows of a table without a definition, would lose them, so it gives
    no backup; what kept it out is written to ``staging/rejects``.
    """
    known = {table: [{"name": name, "type": MYSQL_TYPES.get(kind, kind), "not_null": False} for name, kind in columns]
             for table, columns in (tables or DUMP_TABLES).items()}
    present = set(fs.list_names(spark, location, dirs_only=True))
    todo = {r["file_name"]: r.asDict() for r in dump_backup_names(lines).collect() if backups.path_segment(r["backup_name"]) not in present
            or not backups.is_finished(spark, location, r["backup_name"])}
    report_schema = T.StructType([backups.MANIFEST_SCHEMA[c] for c in backups.REPORT_COLUMNS])
    if not todo:
        return spark.createDataFrame([], report_schema)
    shared = f"{backups.SHARED_FOLDER}/{uuid.uuid4().hex}"
    files = spark.createDataFrame([(name,) for name in todo], "file_name string")
    written = dumptables.type_tables(spark, lines, files, staging, f"{location.rstrip('/')}/{shared}", known)
    lossy = {r[0] for r in spark.read.option("recursiveFileLookup", "true").schema("file_name string").parquet(f"{staging}/rejects").distinct().collect()}
    entries = [todo[t["file_name"]] | {
        "schema_name": dumptables.SCHEMA_NAME, "table_name": t["table_name"], "data_path": f"{backups.PARENT}{shared}/{t['path']}",
        "schema_json": t["schema"].json(), "row_count": t["row_count"], "n_columns": len(t["columns"]), "checksum": t["checksum"]}
        for t in written if t["file_name"] not in lossy]
    backups.write_manifests(spark, location, f"{staging}/manifests", entries)
    return spark.createDataFrame([tuple(e[c] for c in backups.REPORT_COLUMNS) for e in entries], report_schema)
