"""Moving whole databases: scan, back up, restore, copy, transfer, verify and diff.

Every operation works table by table. Table data is only ever read and written
by Spark tasks; the driver handles table names, manifests (one small row per
table) and pointer files. Independent tables are submitted as concurrent Spark
jobs so that a database of many small tables still fills the cluster.

Consistency rules:

- A backup's manifest is written last; without it the backup does not exist.
- A restore or copy stages every table, checks each staged table, and only
  then publishes all tables with one pointer write. If any table fails, the
  target is unchanged. The check compares the count and checksum observed on
  the rows in the same pass that writes them with the expected ones, and the
  committed row count (read from Parquet footers, without scanning data) with
  the written one. ``verify_backup`` re-reads whole tables when stored data
  itself must be re-checked.
- A finished backup is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.checksum import checksum, count_and_checksum, row_hash, without_maps
from ..sources import fs
from ..sources.backups import (
    REPORT_COLUMNS, BackupExists, BackupNotFound, VerificationFailed, backup_dir, data_dir, data_rel_path, default_name,
    is_finished, manifest_rows, read_backup_table, read_manifests, table_schema, write_manifest,
)
from ..sources.database import PUBLIC_OR_ALL, FolderDatabase, chosen_schemas, in_schemas, path_segment
from ..sources.parts import read_table_at

RESTORE_REPORT = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])

SCAN_REPORT = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
])

VERIFY_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("manifest_rows", T.LongType()),
    T.StructField("found_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

REHEARSAL_REPORT = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("backup_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("manifest_rows", T.LongType()),
    T.StructField("restored_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

DIFF_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("left_rows", T.LongType()),
    T.StructField("right_rows", T.LongType()),
    T.StructField("only_left", T.LongType()),
    T.StructField("only_right", T.LongType()),
    T.StructField("schema_match", T.BooleanType()),
])


def run_parallel(fn, items, parallel: int):
    """Run ``fn`` over ``items`` as concurrent Spark jobs; results keep item order."""
    items = list(items)
    if parallel <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fn, items))


def _utc(at: dt.datetime) -> dt.datetime:
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at.astimezone(dt.timezone.utc)


def write_observed(df: DataFrame, path: str, mode: str = "overwrite") -> tuple[int, int]:
    """Write a table as zstd Parquet, returning the count and checksum of what was written.

    The metrics are gathered by ``observe`` in the same pass as the write.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n"), checksum(df).alias("c")).write.mode(mode).option(
        "compression", "zstd").parquet(path)
    m = obs.get
    return int(m["n"]), int(m["c"])


def _committed_rows(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Rows in the committed files of a written table; Parquet answers from its footers."""
    return spark.read.schema(schema).parquet(path).count()


# ---------------------------------------------------------------- scan


def scan_database(spark: SparkSession, db, schemas=None, parallel: int = 4) -> DataFrame:
    """Read every table of a database and report its column and row counts."""
    tables = [t for t in db.list_tables(spark) if in_schemas(t[0], schemas)]

    def one(key):
        s, t = key
        df = db.read(spark, s, t)
        n = df.agg(F.count(F.lit(1))).first()[0]
        return (s, t, len(df.columns), int(n))

    return spark.createDataFrame(run_parallel(one, tables, parallel), SCAN_REPORT)


def scan_query(spark: SparkSession, db, sql: str, split: str | None = None) -> DataFrame:
    """Run SQL at the source and return its rows with the result's own columns.

    JDBC sources run it at the server (in parallel ranges of ``split`` when
    given). A folder of tables runs it in Spark over the folder's tables.
    """
    if isinstance(db, FolderDatabase):
        for (_, t), path in db.table_dirs(spark).items():
            read_table_at(spark, path).createOrReplaceTempView(t)
        return spark.sql(sql)
    return db.query(spark, sql, split=split)


# ---------------------------------------------------------------- backup


def backup_database(spark: SparkSession, tables: dict[tuple[str, str], DataFrame], location: str, db: str,
                    at: dt.datetime, name: str | None = None, parallel: int = 4) -> DataFrame:
    """Write one compressed backup of the given tables; the manifest goes last.

    ``tables`` maps ``(schema, table)`` to its rows. Returns the manifest:
    ``backup_name, db, schema_name, table_name, row_count, n_columns, created_at``.
    """
    at = _utc(at)
    name = name or default_name(db, at)
    if is_finished(spark, location, name):
        raise BackupExists(f"backup {name!r} already finished at {location}")
    base = backup_dir(location, name)

    def one(item):
        (schema, table), df = item
        rel = data_rel_path(schema, table)
        n, c = write_observed(df, f"{base}/{rel}")
        return {"backup_name": name, "db": db, "schema_name": schema, "table_name": table, "data_path": rel,
                "schema_json": df.schema.json(), "row_count": n, "n_columns": len(df.columns),
                "checksum": c, "created_at": at}

    rows = run_parallel(one, sorted(tables.items(), key=lambda kv: kv[0]), parallel)
    if is_finished(spark, location, name):
        raise BackupExists(f"backup {name!r} was finished by another writer")
    write_manifest(spark, location, name, rows)
    return _manifest_report(spark, rows)


def backup_folder_database(spark: SparkSession, source, location: str, db: str, at: dt.datetime,
                           name: str | None = None, schemas=None, parallel: int = 4) -> DataFrame:
    """Back up every table of a database object (folder or JDBC)."""
    tables = {k: source.read(spark, *k) for k in source.list_tables(spark) if in_schemas(k[0], schemas)}
    return backup_database(spark, tables, location, db, at, name=name, parallel=parallel)


def _manifest_report(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = T.StructType([
        T.StructField("backup_name", T.StringType()), T.StructField("db", T.StringType()),
        T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()), T.StructField("n_columns", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ])
    return spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in rows], schema)


def choose_backup(spark: SparkSession, location: str, name: str | None = None) -> str:
    """The named finished backup, else the finished one with the greatest ``created_at``."""
    if name is not None:
        if not is_finished(spark, location, name):
            raise BackupNotFound(f"no finished backup {name!r} at {location}")
        return name
    best = (read_manifests(spark, location)
            .groupBy("backup_name").agg(F.max("created_at").alias("created_at"))
            .orderBy(F.col("created_at").desc(), F.col("backup_name").desc()).first())
    if best is None:
        raise BackupNotFound(f"no finished backup at {location}")
    return best["backup_name"]


# ---------------------------------------------------------------- restore and copy


def stage_tables(spark: SparkSession, target: FolderDatabase, run: str, items: list[tuple],
                 parallel: int) -> dict[tuple[str, str], tuple[str, int]]:
    """Write tables below folder ``run`` of the target and check them, without publishing them yet.

    ``items`` are ``(schema, table, dataframe, expected)`` where ``expected`` is
    ``(count, checksum)`` or None to use what the staging write observed.
    Returns the path of each table within the target and its row count.
    """
    def stage(item):
        schema, table, df, expected = item
        rel = f"{run}/{data_rel_path(schema, table)}"
        path = f"{target.path}/{rel}"
        written = write_observed(df, path)
        want = expected if expected is not None else written
        found = (_committed_rows(spark, path, df.schema), written[1])
        return (schema, table, rel, want, written, found)

    staged = run_parallel(stage, items, parallel)
    bad = [(s, t) for s, t, _, want, written, found in staged if not want == written == found]
    if bad:
        fs.delete_own(spark, f"{target.path}/{run}")
        raise VerificationFailed(f"staged tables do not match their source: {bad}")
    return {(s, t): (rel, found[0]) for s, t, rel, _, _, found in staged}


def stage_and_publish(spark: SparkSession, target: FolderDatabase, items: list[tuple],
                      parallel: int, origin: dict | None = None, copied: dict | None = None) -> dict[tuple[str, str], int]:
    """Stage every table, check it, then publish them all with one pointer write; returns their row counts."""
    staged = stage_tables(spark, target, f"_versions/{uuid.uuid4().hex}", items, parallel)
    target.publish(spark, {key: path for key, (path, _) in staged.items()}, origin=origin, copied=copied)
    return {key: rows for key, (_, rows) in staged.items()}


def restore_database(spark: SparkSession, location: str, target: FolderDatabase, name: str | None = None,
                     schemas=PUBLIC_OR_ALL, parallel: int = 4) -> DataFrame:
    """Replace the target's tables with those of a backup, all or nothing.

    By default, tables of schema ``public`` are restored, or all tables if the backup has no such schema.
    """
    chosen = choose_backup(spark, location, name)
    rows = sorted(manifest_rows(spark, location, chosen), key=lambda r: (r["schema_name"], r["table_name"]))
    schemas = chosen_schemas(schemas, [(r["schema_name"], r["table_name"]) for r in rows])
    items = [(r["schema_name"], r["table_name"], read_backup_table(spark, location, r),
              (r["row_count"], int(r["checksum"])))
             for r in rows if in_schemas(r["schema_name"], schemas)]
    stage_and_publish(spark, target, items, parallel, origin={"backup_name": chosen, "location": location})
    report = [(r["schema_name"], r["table_name"], r["row_count"] if in_schemas(r["schema_name"], schemas) else 0,
               "restored" if in_schemas(r["schema_name"], schemas) else "skipped") for r in rows]
    return spark.createDataFrame(report, RESTORE_REPORT)


def copy_database(spark: SparkSession, source, target: FolderDatabase, schemas=PUBLIC_OR_ALL,
                  parallel: int = 4) -> DataFrame:
    """Copy every table of ``source`` into ``target`` without a backup location in between.

    By default, tables of schema ``public`` are copied, or all tables if the source has no such schema.
    """
    tables = source.list_tables(spark)
    schemas = chosen_schemas(schemas, tables)
    items = [(s, t, source.read(spark, s, t), None) for s, t in tables if in_schemas(s, schemas)]
    counts = stage_and_publish(spark, target, items, parallel)
    report = [(s, t, counts.get((s, t), 0), "restored" if in_schemas(s, schemas) else "skipped")
              for s, t in tables]
    return spark.createDataFrame(report, RESTORE_REPORT)


# ---------------------------------------------------------------- transfer and verify


def transfer_backup(spark: SparkSession, src: str, dst: str, name: str | None = None,
                    parallel: int = 4) -> DataFrame:
    """Copy a finished backup to another location under the same name, verified table by table."""
    chosen = choose_backup(spark, src, name)
    if is_finished(spark, dst, chosen):
        raise BackupExists(f"backup {chosen!r} already finished at {dst}")
    rows = manifest_rows(spark, src, chosen)

    def one(r):
        df = read_backup_table(spark, src, r)
        r = r | {"data_path": data_rel_path(r["schema_name"], r["table_name"])}
        path = data_dir(dst, r)
        written = write_observed(df, path)
        return r, written, _committed_rows(spark, path, df.schema)

    results = run_parallel(one, rows, parallel)
    bad = [r["table_name"] for r, written, committed in results
           if not written == (r["row_count"], int(r["checksum"])) or committed != written[0]]
    if bad:
        raise VerificationFailed(f"tables differ after transfer: {bad}")
    write_manifest(spark, dst, chosen, [r for r, _, _ in results])
    return _manifest_report(spark, manifest_rows(spark, dst, chosen))


def table_status(row: dict, count: int, found: int) -> str:
    """How rows with this count and checksum compare with a manifest row."""
    return ("count_mismatch" if count != row["row_count"]
            else "content_mismatch" if found != int(row["checksum"]) else "ok")


def verify_backup(spark: SparkSession, location: str, name: str, parallel: int = 4) -> DataFrame:
    """Check each table of a stored backup against its manifest count and checksum."""
    rows = manifest_rows(spark, location, name)

    def one(r):
        if not fs.has_data(spark, data_dir(location, r)):
            return (r["table_name"], r["row_count"], 0, "missing")
        n, c = count_and_checksum(read_backup_table(spark, location, r, damaged=True))
        return (r["table_name"], r["row_count"], n, table_status(r, n, c))

    return spark.createDataFrame(run_parallel(one, rows, parallel), VERIFY_REPORT)


def rehearse_restores(spark: SparkSession, locations: dict[str, str], scratch: str, parallel: int = 4) -> DataFrame:
    """Restore the newest finished backup of each location into its own scratch database and verify every table.

    ``locations`` maps a name to a backup location; the databases are new folders under ``scratch``. Each restored
    table is read back and compared with the manifest. A damaged table does not keep the others from being restored.
    """
    todo = []
    for label, location in sorted(locations.items()):
        todo += [(label, location, row) for row in manifest_rows(spark, location, choose_backup(spark, location))]

    def one(item):
        label, location, row = item
        rel = f"_versions/rehearsal/{data_rel_path(row['schema_name'], row['table_name'])}"
        report = (label, row["backup_name"], row["table_name"], row["row_count"])
        if not fs.has_data(spark, data_dir(location, row)):
            return label, None, (*report, 0, "missing")
        path = f"{scratch}/{path_segment(label)}/{rel}"
        write_observed(read_backup_table(spark, location, row, damaged=True), path, mode="errorifexists")
        count, found = count_and_checksum(spark.read.schema(table_schema(row)).parquet(path))
        return label, ((row["schema_name"], row["table_name"]), rel), (*report, count, table_status(row, count, found))

    done = run_parallel(one, todo, parallel)
    for label in locations:
        FolderDatabase(f"{scratch}/{path_segment(label)}").publish(spark, dict(d for name, d, _ in done if name == label and d))
    return spark.createDataFrame([row for _, _, row in done], REHEARSAL_REPORT)


# ---------------------------------------------------------------- diff


def _hashable(df: DataFrame) -> DataFrame:
    return df.select(*[without_maps(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


#: Bits of a row's hash that one level of the hash tree adds, levels, and rows few enough to be compared at once.
LEVEL_BITS, LEVELS, FEW_ROWS = 10, 4, 100_000


def bucket(rows: DataFrame, level: int) -> F.Column:
    """The node of the hash tree that a row belongs to: the leading bits of its hash."""
    return F.shiftrightunsigned(row_hash(rows), 64 - LEVEL_BITS * level)


def differing_buckets(left: DataFrame, right: DataFrame, level: int) -> list[tuple[int, int, int]]:
    """``bucket, left rows, right rows`` of the nodes whose count or checksum differs; at most 2^LEVEL_BITS for each one above."""
    def sums(rows, side):
        return rows.groupBy(bucket(rows, level).alias("bucket")).agg(F.count(F.lit(1)).alias(f"n_{side}"), checksum(rows).alias(f"c_{side}"))

    both = sums(left, "left").join(sums(right, "right"), "bucket", "full_outer")
    differ = ~(F.col("n_left").eqNullSafe(F.col("n_right")) & F.col("c_left").eqNullSafe(F.col("c_right")))
    return [tuple(r) for r in both.where(differ).select("bucket", F.coalesce("n_left", F.lit(0)), F.coalesce("n_right", F.lit(0))).collect()]


def only_differing(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides without the rows that a hash tree shows to be the same in both.

    Each level sums up the rows by more bits of their hash, without shuffling them. It goes on below the nodes that
    differ while these are few and still hold many rows.
    """
    for level in range(1, LEVELS + 1):
        found = differing_buckets(left, right, level)
        buckets = [b for b, _, _ in found]
        left, right = (side.where(bucket(side, level).isin(buckets)) for side in (left, right))
        if sum(n + m for _, n, m in found) <= FEW_ROWS or len(found) > 1 << LEVEL_BITS - 2:
            break
    return left, right


def table_diff(left: DataFrame | None, right: DataFrame | None) -> tuple[int, int, int, int, bool]:
    """Row counts and multiset differences of two versions of a table.

    Tables with equal counts and checksums are equal, which takes no shuffle to find out. Otherwise the rows that a
    hash tree does not show to be the same are grouped by their full value (NULLs equal NULLs); each group's two
    counts give how many copies one side has beyond the other.
    """
    if left is None or right is None:
        present = left if left is not None else right
        n = int(present.count())
        return (n, 0, n, 0, False) if left is not None else (0, n, 0, n, False)
    same = [(f.name, f.dataType) for f in left.schema.fields] == [(f.name, f.dataType) for f in right.schema.fields]
    if not same:
        nl, nr = int(left.count()), int(right.count())
        return nl, nr, nl, nr, False
    found = count_and_checksum(left)
    other = count_and_checksum(right)
    if found == other:
        return found[0], found[0], 0, 0, True
    left, right = only_differing(left, right)
    tagged = (_hashable(left).withColumn("_side", F.lit(1))
              .unionByName(_hashable(right).withColumn("_side", F.lit(-1))))
    keys = [F.col(f"`{c}`") for c in left.columns]
    per_row = tagged.groupBy(*keys).agg(F.count(F.when(F.col("_side") == 1, 1)).alias("nl"),
                                        F.count(F.when(F.col("_side") == -1, 1)).alias("nr"))
    r = per_row.agg(F.sum(F.greatest(F.col("nl") - F.col("nr"), F.lit(0))),
                    F.sum(F.greatest(F.col("nr") - F.col("nl"), F.lit(0)))).first()
    return found[0], other[0], int(r[0] or 0), int(r[1] or 0), True


def database_diff(spark: SparkSession, left, right, parallel: int = 4) -> DataFrame:
    """Per table name in either database: counts and rows each side has that the other lacks."""
    lt, rt = set(left.list_tables(spark)), set(right.list_tables(spark))

    def one(key):
        ldf = left.read(spark, *key) if key in lt else None
        rdf = right.read(spark, *key) if key in rt else None
        return (key[1], *table_diff(ldf, rdf))

    total: dict[str, tuple] = {}
    for name, *found in run_parallel(one, sorted(lt | rt), parallel):  # a name can occur in several schemas
        held = total.get(name, (0, 0, 0, 0, True))
        total[name] = (*(a + b for a, b in zip(held[:4], found[:4])), held[4] and found[4])
    return spark.createDataFrame([(name, *found) for name, found in sorted(total.items())], DIFF_REPORT)
