"""Backup job history: the latest state of each job and reports over it.

Job records are polls, so one job has many rows. The latest poll is chosen
with a grouped ``max_by`` rather than a window, which lets Spark combine
partial results on the map side before the shuffle on ``job_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

JOB_FIELDS = ("server_id", "status", "description", "created", "started", "finished", "error")
ENDED_STATUSES = ("failed", "succeeded")


def _epoch():
    return F.timestamp_seconds(F.lit(0))


def latest_backup_polls(jobs: DataFrame) -> DataFrame:
    """One row per BACKUP job: its poll with the greatest ``polled_at``; raw times kept.

    Rows equal in ``job_id`` and ``polled_at`` are copies, so the winner is unique.
    """
    latest = (
        jobs.filter(F.col("job_type") == "BACKUP")
        .groupBy("job_id")
        .agg(F.max_by(F.struct(*JOB_FIELDS), F.col("polled_at")).alias("j"))
    )
    return latest.select(
        F.col("j.server_id").alias("server_id"), "job_id",
        F.lower(F.col("j.status")).alias("status"),
        F.col("j.description").alias("description"),
        F.col("j.created").alias("created"), F.col("j.started").alias("started"),
        F.col("j.finished").alias("finished"), F.col("j.error").alias("error"),
    )


def job_status(jobs: DataFrame) -> DataFrame:
    """Normalised status row per backup job; unset times become the epoch."""
    p = latest_backup_polls(jobs)
    return p.select(
        "server_id", "job_id", "status", "description",
        F.coalesce("created", _epoch()).alias("created"),
        F.coalesce("started", _epoch()).alias("started"),
        F.coalesce("finished", _epoch()).alias("finished"),
        F.coalesce("error", F.lit("")).alias("error"),
        F.col("status").isin(*ENDED_STATUSES).alias("ended"),
    )


def recent_backup_jobs(jobs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest backup jobs of each server, ranked from 1 (newest).

    ``row_number() <= k`` plans as a partial window-group limit before the
    shuffle, so a server with a huge job count still ships only ``k`` rows per
    map partition.
    """
    w = Window.partitionBy("server_id").orderBy(F.col("created").desc(), F.col("job_id").desc())
    ranked = job_status(jobs).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def _seconds_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def backup_job_daily_stats(jobs: DataFrame) -> DataFrame:
    """Per server and UTC day of creation: jobs, successes, failures and mean run time."""
    p = latest_backup_polls(jobs)
    ok = F.col("status") == "succeeded"
    dur = F.when(ok & F.col("started").isNotNull() & F.col("finished").isNotNull(),
                 _seconds_between(F.col("started"), F.col("finished")))
    return (
        p.groupBy("server_id", F.to_date("created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_jobs"),
            F.count(F.when(ok, 1)).alias("n_succeeded"),
            F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
            F.avg(dur).alias("avg_seconds"),
        )
        .select("server_id", "day", "n_jobs", "n_succeeded", "n_failed",
                (F.col("n_succeeded") / F.col("n_jobs")).cast("double").alias("success_rate"), "avg_seconds")
    )


def job_duration_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 run time of successful backup jobs per server.

    ``percentile_approx`` keeps a bounded sketch per server and merges partial
    sketches, so a server with a third of all jobs is still one small state.
    """
    p = latest_backup_polls(jobs).filter(
        (F.col("status") == "succeeded") & F.col("started").isNotNull() & F.col("finished").isNotNull())
    q = F.percentile_approx(_seconds_between(F.col("started"), F.col("finished")), [0.5, 0.9, 0.99], accuracy)
    return (
        p.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("q"))
        .select("server_id", "n_jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )
