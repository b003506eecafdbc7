"""The change log as a stream: landing, merging, windowed counts and recurring backups.

Every job here reads the change log with Structured Streaming from any source
that yields the change-log columns (a folder that receives change files, a
message bus) and writes through ``foreachBatch``. The output of batch ``N`` goes
to its own folder named by ``N`` and is written with overwrite, so a batch that
is replayed after a failure rewrites the same files instead of adding them
twice. The streaming checkpoint records which batches are done, so a stopped
job resumes where it left off.

Scale notes:

- No job keeps state in the executors. A batch is compared with what earlier
  batches wrote, and only where it can matter: redeliveries are exact copies,
  so a copy shares the arrival day of the first delivery, and only the folders
  of a batch's arrival days are read.
- The per-row merge is a grouped aggregate of ``max(struct(commit_ts,
  change_seq, ...))``. Its partial aggregate runs before the shuffle by row, so
  a row that takes a large share of all changes is reduced in every task first.
- Merged rows and window counts are folded into a base snapshot every few
  batches, so reading them costs one snapshot plus the recent batches.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import session
from ..operators import changes as ops
from ..operators import movement
from ..sources import backups, fs

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("pk", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
CLEAN_COLUMNS = ("change_seq", "source_db", "table_name", "pk", "op", "commit_ts", "arrival_ts", "payload")
WINDOW_COLUMNS = ("source_db", "table_name", "window_start", "n_changes", "n_deletes", "n_keys")
BATCH_COLUMN = "batch"
DAY_COLUMN = "arrival_day"
COMPACT_EVERY = 50
WINDOW_LENGTH = "10 minutes"
BACKUP_SCHEMA_NAME = "changes"
BACKUP_TABLE_NAME = "source_rows"
STATE_FOLDER = "_state"


def read_change_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The change files that land in ``folder``, read as a stream in arrival order."""
    session.use_utc(spark)
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("maxFileAge", fs.ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_COLUMN}={batch_id:09d}"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; failures are raised."""
    query.awaitTermination()


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Every batch folder under ``base`` as one table, without the batch column."""
    if not fs.exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base).select(*schema.fieldNames())


def write_new(rows: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Write the changes of a batch that no earlier batch has under ``base``, each once, and return them.

    The batch's own folder is left out of the comparison and replaced, so a replayed batch gives the same rows.
    Only the folders of the batch's arrival days are read.
    """
    spark, folder = rows.sparkSession, batch_folder(base, batch_id)
    new = rows.dropDuplicates(["change_seq", "arrival_ts"]).withColumn(DAY_COLUMN, F.to_date("arrival_ts"))
    if fs.exists(spark, base):
        kept = T.StructType([rows.schema["change_seq"], rows.schema["arrival_ts"], T.StructField(BATCH_COLUMN, T.LongType()),
                             T.StructField(DAY_COLUMN, T.DateType())])
        days = [r[0] for r in rows.select(F.to_date("arrival_ts")).distinct().collect()]
        earlier = (spark.read.schema(kept).parquet(base)
                   .where((F.col(BATCH_COLUMN) < batch_id) & F.col(DAY_COLUMN).isin(days)))
        new = new.join(earlier.select("change_seq", "arrival_ts"), ["change_seq", "arrival_ts"], "left_anti")
    new.select(*rows.columns, DAY_COLUMN).write.mode("overwrite").partitionBy(DAY_COLUMN).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


# ---------------------------------------------------------------- landing


def clean_schema() -> T.StructType:
    fields = {f.name: f for f in CHANGE_SCHEMA.fields}
    return T.StructType([fields[c] for c in CLEAN_COLUMNS])


def reject_schema() -> T.StructType:
    return T.StructType(CHANGE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def land_changes(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write valid changes (op normalised, each once) to ``out/clean``, invalid ones to ``out/rejects``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; keep it so the source is read once.
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            checked = ops.classify(kept)
            write_new(checked.rows.select(*CLEAN_COLUMNS), f"{out}/clean", batch_id)
            write_new(checked.rejects, f"{out}/rejects", batch_id)
        finally:
            kept.unpersist()

    return _start(stream.writeStream.foreachBatch(land), checkpoint, trigger)


def landed_changes(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/clean", clean_schema())


def landed_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejects", reject_schema())


# ---------------------------------------------------------------- current state


def merged_state(stream: DataFrame) -> DataFrame:
    """Per source row, the winning valid change, delete markers included.

    ``max`` over ``(commit_ts, change_seq, op, payload)`` picks the greatest
    commit time, ties by the greatest sequence number. It is idempotent, so
    redeliveries and replayed batches do not change it, and a late change can
    neither overwrite a newer one nor revive a row whose winner is a delete.

    Grouping sorts all that a task holds, which for a task that reads files grows with them. The changes are dealt out
    first, by sequence number, so that those of a row with very many are spread too.
    """
    valid = ops.classify(stream).rows.repartition("change_seq")
    best = valid.groupBy(*ops.KEY).agg(F.max(F.struct("commit_ts", "change_seq", "op", "payload")).alias("w"))
    return best.select(*ops.KEY, "w.commit_ts", "w.change_seq", "w.op", "w.payload")


def state_schema() -> T.StructType:
    return T.StructType([
        T.StructField("source_db", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("pk", T.LongType()), T.StructField("commit_ts", T.TimestampType()),
        T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType()),
        T.StructField("payload", T.StringType()),
    ])


def write_winners(batch: DataFrame, out: str, batch_id: int, compact_every: int) -> None:
    """Add a batch's newest change per source row to the state table at ``out``."""
    merged_state(batch).write.mode("overwrite").parquet(batch_folder(f"{out}/updates", batch_id))
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, out, "updates", state_schema(), newest_winners, batch_id)


def merge_changes(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge each batch into the state table at ``out``.

    Each batch appends its newest change per row under ``out/updates``; reading the table picks the newest of all.
    """
    return _start(stream.writeStream.foreachBatch(lambda batch, n: write_winners(batch, out, n, compact_every)),
                  checkpoint, trigger)


def newest_winners(parts: DataFrame, keep_deletes: bool = True) -> DataFrame:
    """The newest change per source row of the base and the batches.

    Each of them has a source row once, so grouping before the shuffle would sort all that a task reads and save little.
    The rows are dealt out by key first, and only the shuffled partitions are sorted.
    """
    return ops.latest_state(parts.repartition(*ops.KEY), keep_deletes=keep_deletes)


def _parts(spark: SparkSession, out: str, kind: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The base snapshot of ``out/kind`` plus the rows of later batches (up to ``upto``)."""
    text = fs.newest_text(spark, out, f"_{kind}")
    base = json.loads(text) if text else None
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if fs.exists(spark, f"{out}/{kind}"):
        rows = spark.read.schema(with_batch).parquet(f"{out}/{kind}")
    else:
        rows = spark.createDataFrame([], with_batch)
    if base is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) > base["upto"])
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) <= upto)
    parts = rows.select(*schema.fieldNames())
    if base is not None:
        parts = spark.read.schema(schema).parquet(f"{out}/{base['path']}").unionByName(parts)
    return parts


def compact(spark: SparkSession, out: str, kind: str, schema: T.StructType,
            fold: Callable[[DataFrame], DataFrame], upto: int) -> None:
    """Fold the base and the batches up to ``upto`` into a new base, then point readers at it.

    A replayed batch finds the pointer already at or past it and does nothing,
    so a snapshot is never rewritten while it is the one being read.
    """
    text = fs.newest_text(spark, out, f"_{kind}")
    if text and json.loads(text)["upto"] >= upto:
        return
    path = f"base/{kind}-upto={upto:09d}"
    fold(_parts(spark, out, kind, schema, upto)).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{out}/{path}")
    fs.publish_text(spark, out, f"_{kind}", json.dumps({"upto": upto, "path": path}))


def current_state(spark: SparkSession, out: str, keep_deletes: bool = False) -> DataFrame:
    """The state table: the newest change per source row; rows whose winner is a delete are left out."""
    return newest_winners(_parts(spark, out, "updates", state_schema()), keep_deletes)


# ---------------------------------------------------------------- windowed counts


def window_partial_schema() -> T.StructType:
    return T.StructType([
        T.StructField("source_db", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("pk", T.LongType()),
        T.StructField("n_changes", T.LongType()), T.StructField("n_deletes", T.LongType()),
    ])


def summed_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source_db", "table_name", "window_start", "pk").agg(
        F.sum("n_changes").alias("n_changes"), F.sum("n_deletes").alias("n_deletes"))


def count_windows(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Count each batch's new valid changes per table, ten-minute window and row, under ``out/partials``.

    The per-row partial counts of all batches add up to the exact window counts however late a change arrives,
    because no window is ever closed. The changes counted so far are kept under ``out/seen``.
    """
    columns = ["change_seq", "arrival_ts", "source_db", "table_name", "commit_ts", "pk", "op"]

    def partial(batch: DataFrame, batch_id: int) -> None:
        new = write_new(ops.classify(batch).rows.select(*columns), f"{out}/seen", batch_id)
        counts = new.groupBy(
            "source_db", "table_name", F.window("commit_ts", WINDOW_LENGTH).start.alias("window_start"), "pk",
        ).agg(F.count(F.lit(1)).alias("n_changes"),
              F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"))
        counts.write.mode("overwrite").parquet(batch_folder(f"{out}/partials", batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out, "partials", window_partial_schema(), summed_counts, batch_id)

    return _start(stream.writeStream.foreachBatch(partial), checkpoint, trigger)


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per table and window: changes, deletes and distinct rows, from the partial counts."""
    per_key = summed_counts(_parts(spark, out, "partials", window_partial_schema()))
    return per_key.groupBy("source_db", "table_name", "window_start").agg(
        F.sum("n_changes").cast("bigint").alias("n_changes"), F.sum("n_deletes").cast("bigint").alias("n_deletes"),
        F.count(F.lit(1)).alias("n_keys"))


# ---------------------------------------------------------------- recurring backups


def backup_name(prefix: str, batch_id: int) -> str:
    return f"{prefix}_b{batch_id:09d}"


def publish_backups(stream: DataFrame, location: str, checkpoint: str, prefix: str = "changes",
                    trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """After each batch, publish a complete backup of the source rows named by the batch.

    Each batch is merged into a state table beside the backups, and the backup is written from that table. A batch
    whose backup is already finished (a replay after a failure) publishes nothing.
    """
    state = f"{location.rstrip('/')}/{STATE_FOLDER}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, backup_name(prefix, batch_id)
        if backups.is_finished(spark, location, name):
            return
        write_winners(batch, state, batch_id, compact_every)
        rows = current_state(spark, state).select(*ops.STATE_COLUMNS)
        movement.backup_database(spark, {(BACKUP_SCHEMA_NAME, BACKUP_TABLE_NAME): rows}, location,
                                 prefix, dt.datetime.now(dt.timezone.utc), name=name)

    return _start(stream.writeStream.foreachBatch(publish), checkpoint, trigger)


def newest_backup_rows(spark: SparkSession, location: str) -> DataFrame:
    """The source rows of the newest finished backup at ``location``."""
    name = movement.choose_backup(spark, location)
    row = next(r for r in backups.manifest_rows(spark, location, name)
               if (r["schema_name"], r["table_name"]) == (BACKUP_SCHEMA_NAME, BACKUP_TABLE_NAME))
    return backups.read_backup_table(spark, location, row)
