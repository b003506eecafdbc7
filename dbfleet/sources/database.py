"""Databases as Spark sees them: a folder of Parquet tables, or a server over JDBC.

A database is a set of tables keyed by ``(schema, table)``. Two kinds exist:

- ``FolderDatabase``: tables on a shared file system. A plain folder holds one
  Parquet table per entry (``orders.parquet`` or ``orders/``), all in schema
  ``public``. A folder written by a restore or copy also holds
  small pointer files, ``_current.<number>.json``, that name the directory of
  each table. The newest one counts, so adding one publishes all restored
  tables at once. Databases that are restored together are listed in one table
  beside them, ``_databases``, until they get a pointer file of their own.
- ``JdbcDatabase``: a PostgreSQL, CockroachDB, MySQL or Derby server. Tables
  are read in parallel ranges of a numeric column, each range by its own task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from . import fs, parts

POINTER = "_current"
LISTING, LISTING_SCHEMA = "_databases", "database string, schema string, table string, path string"
PARQUET_SUFFIX = ".parquet"

# Engines a database can be opened with, compared without regard to case.
JDBC_ENGINES = {
    "postgres": ("jdbc:postgresql:", "org.postgresql.Driver"),
    "cockroachdb": ("jdbc:postgresql:", "org.postgresql.Driver"),
    "mysql": ("jdbc:mysql:", "com.mysql.cj.jdbc.Driver"),
    "derby": ("jdbc:derby:", "org.apache.derby.jdbc.EmbeddedDriver"),
}
FOLDER_ENGINES = ("parquet",)
# Column types a JDBC read can be split on by value ranges.
INTEGER_TYPES = ("smallint", "integer", "int", "bigint", "tinyint", "mediumint", "int2", "int4", "int8")


class UnknownEngine(ValueError):
    pass


def path_segment(name: str) -> str:
    """A schema or table name as one safe path segment (names may hold any character)."""
    return quote(name, safe="")


def publish_databases(spark: SparkSession, folder: str, tables: list[tuple[str, str, str, str]]) -> None:
    """Publish many new databases below ``folder`` by one write: ``(database, schema, table, path)`` of their tables."""
    rows = [(path_segment(database), *rest) for database, *rest in tables]
    spark.createDataFrame(rows, LISTING_SCHEMA).repartitionByRange(1, "database").sortWithinPartitions("database").write.parquet(f"{folder}/{LISTING}")


def is_absolute(path: str) -> bool:
    return path.startswith("/") or "://" in path or path.startswith("file:")


@dataclass
class FolderDatabase:
    """Tables stored as Parquet under one folder; ``only`` limits a plain folder to some tables."""

    path: str
    default_schema: str = "public"
    only: tuple | None = None

    def _pointer_doc(self, spark: SparkSession) -> dict | None:
        text = fs.newest_text(spark, self.path, POINTER)
        return self._listed(spark) if text is None else json.loads(text)

    def _listed(self, spark: SparkSession) -> dict | None:
        """The tables that were published for this database together with others."""
        folder, _, name = self.path.rstrip("/").rpartition("/")
        if not fs.exists(spark, f"{folder}/{LISTING}/_SUCCESS"):
            return None
        rows = spark.read.schema(LISTING_SCHEMA).parquet(f"{folder}/{LISTING}").where(F.col("database") == name).drop("database").collect()
        return {"tables": [r.asDict() for r in rows]} if rows else None

    def _pointer(self, spark: SparkSession) -> list[dict] | None:
        doc = self._pointer_doc(spark)
        return None if doc is None else doc["tables"]

    def origin(self, spark: SparkSession) -> dict | None:
        """What the last publish recorded as the source of its tables (such as a backup name)."""
        doc = self._pointer_doc(spark)
        return None if doc is None else doc.get("origin")

    def table_dirs(self, spark: SparkSession) -> dict[tuple[str, str], str]:
        """``(schema, table) -> absolute path`` of every table: a directory, or a part of one (see :mod:`.parts`)."""
        pointer = self._pointer(spark)
        if pointer is not None:
            return {(t["schema"], t["table"]): t["path"] if is_absolute(t["path"]) else f"{self.path}/{t['path']}" for t in pointer}
        out = {}
        for name in fs.list_names(spark, self.path):
            if name.startswith(("_", ".")):
                continue
            table = name[: -len(PARQUET_SUFFIX)] if name.endswith(PARQUET_SUFFIX) else name
            if self.only is None or table in self.only:
                out[(self.default_schema, table)] = f"{self.path}/{name}"
        return out

    def list_tables(self, spark: SparkSession) -> list[tuple[str, str]]:
        return sorted(self.table_dirs(spark))

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return parts.read_table_at(spark, self.table_dirs(spark)[(schema, table)])

    def copied_from(self, spark: SparkSession) -> dict[tuple[str, str], dict]:
        """``(schema, table) -> what was recorded`` when a copy delivered the table; others are left out."""
        return {(t["schema"], t["table"]): t["copied"] for t in self._pointer(spark) or [] if "copied" in t}

    def version(self, spark: SparkSession, schema: str, table: str) -> str | None:
        """A digest of the table's file names, sizes and times, which changes whenever its files do."""
        return fs.fingerprint(spark, parts.folder_of(self.table_dirs(spark)[(schema, table)]))

    def publish(self, spark: SparkSession, new_dirs: dict[tuple[str, str], str],
                origin: dict | None = None, copied: dict[tuple[str, str], dict] | None = None) -> None:
        """Point the given tables at new directories in one atomic pointer write.

        ``new_dirs`` maps ``(schema, table)`` to a directory, absolute or
        relative to the folder. Tables not named keep their current directory. ``origin`` is
        stored with the pointer, so readers learn what was published with it;
        ``copied`` may record for a table which copy delivered it.
        """
        current = {k: v for k, v in self.table_dirs(spark).items()}
        rel = {k: (v[len(self.path) + 1:] if v.startswith(self.path + "/") else v) for k, v in current.items()}
        rel.update(new_dirs)
        notes = {k: v for k, v in self.copied_from(spark).items() if k not in new_dirs} | (copied or {})
        doc = {"tables": [{"schema": s, "table": t, "path": p} | ({"copied": notes[s, t]} if (s, t) in notes else {})
                          for (s, t), p in sorted(rel.items())]}
        if origin is not None:
            doc["origin"] = origin
        fs.mkdirs(spark, self.path)
        fs.publish_text(spark, self.path, POINTER, json.dumps(doc, ensure_ascii=False))


@dataclass
class JdbcDatabase:
    """A database server reached over JDBC; reads split into ranges of a numeric column.

    Each range covers about ``rows_per_range`` key values, and ``fetch_size`` rows are held at a time.
    """

    url: str
    engine: str
    properties: dict = field(default_factory=dict)
    rows_per_range: int = 1_000_000
    fetch_size: int = 10_000
    split_columns: dict = field(default_factory=dict)

    def _options(self) -> dict:
        opts = {"url": self.url, **self.properties}
        opts.setdefault("driver", JDBC_ENGINES[self.engine][1])
        opts.setdefault("fetchsize", str(self.fetch_size))
        if self.engine == "mysql":  # this driver streams rows only through a server-side cursor
            opts.setdefault("useCursorFetch", "true")
        return opts

    def query(self, spark: SparkSession, sql: str, split: str | None = None,
              bounds: tuple | None = None) -> DataFrame:
        """Run ``sql`` at the server; with ``split``, read it in parallel ranges of that column."""
        reader = spark.read.format("jdbc").options(**self._options())
        if split is None:
            return reader.option("query", sql).load()
        split = self.quoted(split)
        if bounds is None:
            b = (spark.read.format("jdbc").options(**self._options())
                 .option("query", f"SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM ({sql}) b").load().first())
            bounds = (b[0], b[1])
        lo, hi = bounds
        if lo is None:
            return reader.option("query", sql).load()
        return (reader.option("dbtable", f"({sql}) q").option("partitionColumn", split)
                .option("lowerBound", str(lo)).option("upperBound", str(hi))
                .option("numPartitions", str(max(1, -(-(int(hi) - int(lo) + 1) // self.rows_per_range)))).load())

    def version(self, spark: SparkSession, schema: str, table: str) -> None:
        """A server does not tell whether a table has changed."""
        return None

    def copied_from(self, spark: SparkSession) -> dict:
        """Copies into a server are not recorded."""
        return {}

    def quoted(self, name: str) -> str:
        quote = "`" if self.engine == "mysql" else '"'
        return quote + name.replace(quote, quote * 2) + quote

    def list_tables(self, spark: SparkSession) -> list[tuple[str, str]]:
        sql = ("SELECT table_schema AS s, table_name AS t FROM information_schema.tables "
               "WHERE table_type = 'BASE TABLE' AND "
               + ("table_schema = database()" if self.engine == "mysql" else
                  "table_schema NOT IN ('pg_catalog', 'information_schema', 'crdb_internal', 'pg_extension')"))
        if self.engine == "derby":
            sql = ("SELECT s.schemaname AS s, t.tablename AS t FROM sys.systables t "
                   "JOIN sys.sysschemas s ON t.schemaid = s.schemaid WHERE t.tabletype = 'T'")
        return sorted((r[0], r[1]) for r in self.query(spark, sql).collect())

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        """All rows of a table, read in parallel ranges of its split column.

        The split column is the configured one, else the table's primary key
        when that is a single integer column; only without either is the table
        read by one task.
        """
        qualified = f"{self.quoted(schema)}.{self.quoted(table)}"
        split = self.split_columns.get((schema, table)) or self.integer_primary_key(spark, schema, table)
        return self.query(spark, f"SELECT * FROM {qualified}", split=split)

    def integer_primary_key(self, spark: SparkSession, schema: str, table: str) -> str | None:
        """The table's primary key column when it is one integer column, from information_schema."""
        if self.engine == "derby":
            return None

        def lit(x: str) -> str:
            return "'" + x.replace("'", "''") + "'"

        sql = ("SELECT kcu.column_name AS c, lower(col.data_type) AS t "
               "FROM information_schema.table_constraints tc "
               "JOIN information_schema.key_column_usage kcu ON kcu.constraint_name = tc.constraint_name "
               "AND kcu.table_schema = tc.table_schema AND kcu.table_name = tc.table_name "
               "JOIN information_schema.columns col ON col.table_schema = kcu.table_schema "
               "AND col.table_name = kcu.table_name AND col.column_name = kcu.column_name "
               f"WHERE tc.constraint_type = 'PRIMARY KEY' AND tc.table_schema = {lit(schema)} "
               f"AND tc.table_name = {lit(table)}")
        try:
            rows = self.query(spark, sql).collect()
        except Exception:  # a server without these views keeps the single-task read
            return None
        if len(rows) == 1 and rows[0]["t"] in INTEGER_TYPES:
            return rows[0]["c"]
        return None


def open_database(engine: str, location: str, **options) -> FolderDatabase | JdbcDatabase:
    """Open a database by engine name (any case); an unknown engine is an error."""
    name = (engine or "").strip().lower()
    if name in FOLDER_ENGINES:
        return FolderDatabase(location, **options)
    if name in JDBC_ENGINES:
        return JdbcDatabase(location, name, **options)
    raise UnknownEngine(f"unknown database engine: {engine!r}")


def in_schemas(schema: str, schemas) -> bool:
    return schemas is None or schema in schemas


#: Default choice of schemas: ``public``, or all on servers without one, such as MySQL.
PUBLIC_OR_ALL = "public or all"


def chosen_schemas(schemas, tables) -> tuple[str, ...] | None:
    """The schemas to work on, given ``(schema, table)`` pairs; None stands for all of them."""
    if schemas != PUBLIC_OR_ALL:
        return schemas
    return ("public",) if any(schema == "public" for schema, _ in tables) else None
