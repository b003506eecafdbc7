"""Restore SQL dumps whose tables are typed by the dumps' own definitions.

The definitions are read first; there is one small row for each table of a dump, and these rows pass through the
driver. The tuples of all dumps are then cut from their lines in one pass. Tables of equal columns, as most copies of
one application have, are typed and written together, by one job for each distinct definition and into one folder, so
the number of files grows with the data and not with the number of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions import mysqltypes, sqltext
from ..functions.checksum import checksum
from ..sources.database import publish_databases
from ..sources.parts import part_path
from .movement import run_parallel

NAME = r"`((?:[^`]|``)+)`"
CREATE, INSERT = rf"^CREATE TABLE (?:IF NOT EXISTS )?{NAME}", rf"^INSERT INTO {NAME} VALUES"
#: A column's type as written: a word, what stands in parentheses (a list may quote any character), and the sign.
TYPE = r"\w+(?:\((?:'(?:[^'\\]|\\.|'')*'|[^'()])*\))?(?:\s+(?:unsigned|signed|zerofill))*"
COLUMN = rf"(?i)^\s*{NAME}\s+({TYPE})(.*)$"
REPORT = "file_name string, table_name string, columns array<string>, row_count long, n_rejected long"
SCHEMA_NAME = "public"


def unquoted_name(name: Column) -> Column:
    return F.replace(name, F.lit("``"), F.lit("`"))


def created_tables(lines: DataFrame) -> DataFrame:
    """``file_name, table_name, columns`` of every CREATE TABLE; a column has ``name, type, not_null``.

    Each column stands on a line of its own, as dump tools write them. Of several definitions of a table in one file
    the last counts. Only the lines of definitions are sorted, not the data.
    """
    creates = F.col("line").rlike(CREATE)
    rest = F.regexp_replace(F.regexp_extract("line", COLUMN, 3), sqltext.QUOTED_POSSESSIVE, "''")
    column = F.struct("line_no", unquoted_name(F.regexp_extract("line", COLUMN, 1)).alias("name"), F.regexp_extract("line", COLUMN, 2).alias("type"),
                      rest.rlike(r"(?i)\bNOT\s+NULL\b").alias("not_null"))
    so_far = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    parts = lines.where(creates | F.col("line").rlike(COLUMN)).select(
        "file_name", F.max(F.when(creates, F.col("line_no"))).over(so_far).alias("start"),
        F.when(creates, unquoted_name(F.regexp_extract("line", CREATE, 1))).alias("table_name"), F.when(~creates, column).alias("column"))
    tables = parts.where("start is not null").groupBy("file_name", "start").agg(
        F.max("table_name").alias("table_name"), F.sort_array(F.collect_list("column")).alias("columns"))
    return tables.groupBy("file_name", "table_name").agg(F.max_by("columns", "start").alias("columns"))


def newest_complete_dumps(lines: DataFrame) -> DataFrame:
    """``db, file_name``: for each database, its last complete file by name. Its name goes up to the last ``_``."""
    complete = lines.groupBy("file_name").agg(F.max_by(F.startswith("line", F.lit("-- Dump completed")), "line_no").alias("complete"))
    return (complete.where("complete").groupBy(F.regexp_replace("file_name", r"_[^_]*$", "").alias("db"))
            .agg(F.max("file_name").alias("file_name")))


def spare_name(columns: list[dict]) -> str:
    """A column name that none of the columns has."""
    name = "table_no"
    while name in {c["name"].lower() for c in columns}:
        name += "_"
    return name


def quoted(names: list[str]) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`").alias(name) for name in names]


def restored_rows(parsed: DataFrame, columns: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of tables that have these columns, and the tuples that do not fit with a reason."""
    values, reason = [], F.when(F.size("vals") != len(columns), f"expected {len(columns)} values")
    for i, column in enumerate(columns):
        value, fits = mysqltypes.typed(F.get("vals", F.lit(i)), column["type"], column["not_null"])
        values.append(value.alias(column["name"]))
        reason = reason.when(~fits, f"{column['name']} does not fit {column['type']}{' NOT NULL' if column['not_null'] else ''}")
    checked = parsed.withColumn("reason", reason)
    rows = checked.where("reason is null").select(*values, F.col("table_no").alias(spare_name(columns)))
    return rows, checked.where("reason is not null").select("table_no", "file_name", "table_name", "line_no", "tuple_no", "tuple", "reason")


def type_tables(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str, data: str, known: dict[str, list] | None = None,
                parallel: int = 4) -> list[dict]:
    """Write the tables of the given dump files with their own types under ``data``; those of equal columns share a folder.

    Returns one dict for each table: ``file_name``, ``table_name``, ``columns``, ``row_count``, ``checksum``,
    ``n_rejected``, ``path`` and ``schema``. Tuples that do not fit, or whose table has no definition, go to
    ``out/rejects``. ``known`` gives the columns of tables whose definition a dump may lack, as dumps of data alone do.
    """
    names = [r[0] for r in files.select("file_name").collect()]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    lines = lines.join(files, "file_name", "left_semi")
    tables = {(r["file_name"], r["table_name"]): r.asDict(recursive=True) for r in created_tables(lines).where(F.size("columns") > 0).collect()}
    for file_name in names:
        for table, columns in (known or {}).items():
            tables.setdefault((file_name, table), {"file_name": file_name, "table_name": table, "columns": columns, "assumed": True})
    kinds: dict[tuple, int] = {}
    for number, (_, table) in enumerate(sorted(tables.items())):
        columns = tuple((c["name"], c["type"], c["not_null"]) for c in table["columns"])
        table |= {"table_no": number, "kind": kinds.setdefault(columns, len(kinds))}
    plan = spark.createDataFrame([(t["file_name"], t["table_name"], t["table_no"], t["kind"]) for t in tables.values()],
                                 "file_name string, table_name string, table_no int, kind int")

    inserts = (lines.where(F.startswith("line", F.lit("INSERT INTO")))
               .withColumn("table_name", unquoted_name(F.regexp_extract("line", INSERT, 1))).join(plan, ["file_name", "table_name"], "left"))
    parsed = inserts.select("file_name", "table_name", "line_no", "table_no", F.coalesce("kind", F.lit(-1)).alias("kind"), F.posexplode(
        sqltext.tuples(F.regexp_replace("line", INSERT, ""))).alias("tuple_no", "tuple")).withColumn("vals", sqltext.tuple_values(F.col("tuple")))
    parsed.write.partitionBy("kind").option("compression", "zstd").parquet(f"{out}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")

    def write(item: tuple[tuple, int]) -> None:
        columns, kind = item
        rows, rejects = restored_rows(parsed.where(F.col("kind") == kind), [dict(zip(("name", "type", "not_null"), c)) for c in columns])
        *names, table_no = rows.columns
        rows.sortWithinPartitions(table_no).write.option("compression", "zstd").parquet(f"{data}/kind={kind}")
        rejects.write.parquet(f"{out}/rejects/kind={kind}")
        schema = T.StructType(rows.schema.fields[:-1])
        written = spark.read.schema(rows.schema).parquet(f"{data}/kind={kind}")
        filled = {r[0]: r for r in written.groupBy(table_no).agg(F.count(F.lit(1)).alias("n"), checksum(written.select(*quoted(names))).alias("c")).collect()}
        refused = {r[0]: r[1] for r in spark.read.schema(rejects.schema).parquet(f"{out}/rejects/kind={kind}").groupBy("table_no").count().collect()}
        for t in tables.values():
            if t["kind"] != kind:
                continue
            _, n, total = filled.get(t["table_no"], (None, 0, 0))
            t |= {"row_count": n, "checksum": int(total), "n_rejected": refused.get(t["table_no"], 0), "schema": schema,
                  "path": part_path(f"kind={kind}", table_no, t["table_no"])}

    run_parallel(write, kinds.items(), parallel)
    unknown = parsed.where("kind = -1").select("table_no", "file_name", "table_name", "line_no", "tuple_no", "tuple", F.lit("unknown table").alias("reason"))
    unknown.write.parquet(f"{out}/rejects/kind=-1")
    return [t for _, t in sorted(tables.items()) if t["row_count"] or t["n_rejected"] or not t.get("assumed")]


def restore_dumps(spark: SparkSession, lines: DataFrame, out: str, parallel: int = 4) -> DataFrame:
    """Restore each database from its newest complete dump into ``out/databases/<db>``.

    Returns one row for each table that such a dump creates: ``file_name, table_name, columns`` (name and type as
    written), ``row_count`` and ``n_rejected``. Tuples that do not fit are written to ``out/rejects`` with their file,
    line and reason; repeated tuples stay repeated. All databases appear together once all are written. Rows
    of tables that the dump does not create are rejected too, but belong to no table of the report.
    """
    chosen = newest_complete_dumps(lines).collect()
    db_of = {r["file_name"]: r["db"] for r in chosen}
    files = spark.createDataFrame([(name,) for name in db_of], "file_name string")
    tables = type_tables(spark, lines, files, out, f"{out}/tables", parallel=parallel)
    publish_databases(spark, f"{out}/databases", [(db_of[t["file_name"]], SCHEMA_NAME, t["table_name"], f"{out}/tables/{t['path']}") for t in tables])
    return spark.createDataFrame([(t["file_name"], t["table_name"], [f"{c['name']} {c['type']}" for c in t["columns"]], t["row_count"],
                                   t["n_rejected"]) for t in tables], REPORT)
