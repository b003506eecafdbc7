"""Streaming jobs as a data team runs them: folders in, folders out, checkpoint beside the output.

Each job takes the folder its input arrives in and the folder it owns for
output. The streaming checkpoint lives under the output folder
(``<out>/_checkpoint``), so rerunning a job with the same output folder resumes
it. The default trigger processes what has arrived and stops, which suits a
scheduler that starts the job periodically; pass
``trigger={"processingTime": "1 minute"}`` to run it continuously, in which
case the started query is what a caller waits on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.database import FolderDatabase
from ..streaming import changelog, movement

CHECKPOINT = "_checkpoint"


def _finish(query: StreamingQuery, trigger: dict | None):
    if trigger is None or trigger.get("availableNow"):
        changelog.run_to_end(query)
    return query


def ingest_row_changes(spark: SparkSession, change_folder: str, out: str, files_per_batch: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Land the change log: valid changes once each with ``op`` normalised; invalid ones quarantined."""
    stream = changelog.read_change_stream(spark, change_folder, files_per_batch)
    _finish(changelog.land_changes(stream, out, f"{out}/{CHECKPOINT}", trigger), trigger)
    return changelog.landed_changes(spark, out)


def current_state_merge(spark: SparkSession, change_folder: str, out: str, files_per_batch: int | None = None,
                        trigger: dict | None = None, compact_every: int = 50) -> DataFrame:
    """Merge the change log into a current-state table, one row per live source row."""
    stream = changelog.read_change_stream(spark, change_folder, files_per_batch)
    query = changelog.merge_changes(stream, out, f"{out}/{CHECKPOINT}", trigger, compact_every=compact_every)
    _finish(query, trigger)
    return changelog.current_state(spark, out)


def change_rate_windows(spark: SparkSession, change_folder: str, out: str, files_per_batch: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Changes, deletes and distinct rows per source table in ten-minute commit-time windows."""
    stream = changelog.read_change_stream(spark, change_folder, files_per_batch)
    _finish(changelog.count_windows(stream, out, f"{out}/{CHECKPOINT}", trigger), trigger)
    return changelog.window_counts(spark, out)


def recurring_backup(spark: SparkSession, change_folder: str, location: str, files_per_batch: int | None = None,
                     prefix: str = "changes", trigger: dict | None = None) -> DataFrame:
    """Publish a complete backup of the source rows after each batch; returns the newest one's rows."""
    stream = changelog.read_change_stream(spark, change_folder, files_per_batch)
    checkpoint = f"{location.rstrip('/')}/{CHECKPOINT}"
    _finish(changelog.publish_backups(stream, location, checkpoint, prefix, trigger), trigger)
    return changelog.newest_backup_rows(spark, location)


def recurring_restore(spark: SparkSession, location: str, target_folder: str, pinned: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Keep ``target_folder`` at the newest (or pinned) finished backup of ``location``."""
    target = FolderDatabase(target_folder)
    checkpoint = f"{target_folder.rstrip('/')}/{CHECKPOINT}"
    _finish(movement.follow_backups(spark, location, target, checkpoint, pinned=pinned, trigger=trigger), trigger)
    return movement.restored_tables(spark, target)


def recurring_copy(spark: SparkSession, tables: dict[str, tuple[str, str]], files_per_batch: int | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Copy new files of append-only tables; ``tables`` maps a name to ``(source_dir, target_dir)``."""
    for name, (src, dst) in sorted(tables.items()):
        schema = spark.read.parquet(src).schema
        checkpoint = f"{dst.rstrip('/')}/{CHECKPOINT}"
        query = movement.copy_new_files(spark, src, dst, checkpoint, schema, files_per_batch, trigger)
        _finish(query, trigger)
    return movement.copy_status(spark, tables)
