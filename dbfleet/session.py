"""Session helpers: building a session, UTC handling and per-run work folders.

Jobs that write (backups, restores, streaming state) need a folder that every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in with a
fresh local folder when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RUNS_FOLDER = "dbfleet-runs"


def build_session(master: str = "local[*]", app_name: str = "dbfleet",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Dates, windows and backup stamps are defined in UTC; pin the session to it."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    In local mode with no setting, a new temporary folder is created and
    registered as the checkpoint folder. On a cluster the setting is required,
    because a machine-local folder is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="dbfleet-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/{RUNS_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared work folder."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/{RUNS_FOLDER}/rdd-checkpoints")
    return folder
