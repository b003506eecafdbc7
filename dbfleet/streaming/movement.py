"""Recurring restores and copies that follow a location as new files arrive.

- :func:`follow_backups` watches a backup location. A manifest is written only
  after all of a backup's data, so a new manifest file is the signal that a
  backup is finished; folders that never get one are never seen. Each batch
  restores the newest arrival (or the pinned backup) when it is newer than
  what the target holds, all or nothing, through the restore job.
- :func:`copy_new_files` keeps a copy of an append-only table current. The
  file source remembers in its checkpoint which files it has read and the file
  sink commits each batch in its own log, so every source file is copied once,
  even when the job stops and restarts between or during batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import movement
from ..sources import backups, fs
from ..sources.database import PUBLIC_OR_ALL, FolderDatabase, chosen_schemas, in_schemas

RESTORED_SCHEMA = T.StructType([
    T.StructField("backup_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
COPY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def _created_at(spark: SparkSession, location: str, name: str):
    return backups.read_manifest(spark, location, name).agg(F.max("created_at")).first()[0]


def follow_backups(spark: SparkSession, location: str, target: FolderDatabase, checkpoint: str,
                   pinned: str | None = None, schemas=PUBLIC_OR_ALL, trigger: dict | None = None) -> StreamingQuery:
    """Restore into ``target`` each time a newer backup (or the pinned one) arrives at ``location``."""
    location = location.rstrip("/")
    fs.mkdirs(spark, location)
    manifests = spark.readStream.schema(backups.MANIFEST_SCHEMA).option("maxFileAge", fs.ANY_AGE).json(f"{location}/*/manifest")

    def on_arrivals(batch: DataFrame, batch_id: int) -> None:
        # One small row per newly finished backup.
        arrived = batch.groupBy("backup_name").agg(F.max("created_at").alias("created_at")).collect()
        if pinned is not None:
            arrived = [r for r in arrived if r["backup_name"] == pinned]
        if not arrived:
            return
        best = max(arrived, key=lambda r: (r["created_at"], r["backup_name"]))
        held = (target.origin(spark) or {}).get("backup_name")
        if held == best["backup_name"]:
            return
        if pinned is None and held is not None and backups.is_finished(spark, location, held):
            if (_created_at(spark, location, held), held) >= (best["created_at"], best["backup_name"]):
                return
        movement.restore_database(spark, location, target, name=best["backup_name"], schemas=schemas)

    writer = manifests.writeStream.foreachBatch(on_arrivals).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def restored_tables(spark: SparkSession, target: FolderDatabase, schemas=PUBLIC_OR_ALL) -> DataFrame:
    """Per table of the target: the backup it was restored from and its row count."""
    origin = target.origin(spark)
    if not origin:
        return spark.createDataFrame([], RESTORED_SCHEMA)
    rows = backups.manifest_rows(spark, origin["location"], origin["backup_name"])
    schemas = chosen_schemas(schemas, [(r["schema_name"], r["table_name"]) for r in rows])
    out = [(r["backup_name"], r["table_name"], r["row_count"]) for r in rows if in_schemas(r["schema_name"], schemas)]
    return spark.createDataFrame(sorted(out, key=lambda r: r[1]), RESTORED_SCHEMA)


def copy_new_files(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                   schema: T.StructType, files_per_batch: int | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Copy the rows of source files not copied before into ``target_dir`` (zstd Parquet)."""
    reader = spark.readStream.schema(schema).option("maxFileAge", fs.ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    writer = (reader.parquet(source_dir).writeStream.format("parquet").option("path", target_dir)
              .option("compression", "zstd").option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def copy_status(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Per table: rows in the source folder and rows committed to the copy.

    ``tables`` maps a table name to ``(source_dir, target_dir)``. The copy is
    read through the sink's commit log, so files of an unfinished batch are
    not counted.
    """
    out = []
    for name, (src, dst) in sorted(tables.items()):
        n_src = spark.read.parquet(src).count()
        n_dst = spark.read.parquet(dst).count() if fs.exists(spark, dst) else 0
        out.append((name, n_src, n_dst))
    return spark.createDataFrame(out, COPY_SCHEMA)
