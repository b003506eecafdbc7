"""Jobs over the polled backup-job records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as ops
from ..sources.tables import Tables

LATEST_POLLS_CTE = """
latest_polls AS (
  SELECT server_id, job_id, lower(status) AS status, description, created, started, finished, error
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC) AS rn
        FROM job_records WHERE job_type = 'BACKUP')
  WHERE rn = 1
)"""

JOB_STATUS_CTE = LATEST_POLLS_CTE + """,
job_status AS (
  SELECT server_id, job_id, status, description,
         coalesce(created, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created,
         coalesce(started, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS started,
         coalesce(finished, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS finished,
         coalesce(error, '') AS error, status IN ('failed', 'succeeded') AS ended
  FROM latest_polls
)"""

JOB_STATUS_SQL = "WITH" + JOB_STATUS_CTE + "\nSELECT * FROM job_status"

RECENT_BACKUP_JOBS_SQL = "WITH" + JOB_STATUS_CTE + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY created DESC, job_id DESC) AS INTEGER) AS rank
  FROM job_status)
WHERE rank <= 100
"""

BACKUP_JOB_DAILY_STATS_SQL = "WITH" + LATEST_POLLS_CTE + """
SELECT server_id, CAST(created AS DATE) AS day, count(*) AS n_jobs,
       count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       (count(*) FILTER (WHERE status = 'succeeded')) / count(*) AS success_rate,
       avg(CASE WHEN status = 'succeeded' AND started IS NOT NULL AND finished IS NOT NULL
                THEN (epoch_us(finished) - epoch_us(started)) / 1e6 END) AS avg_seconds
FROM latest_polls GROUP BY 1, 2
"""


def job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_status(Tables(spark, tables_dir).job_records)


def recent_backup_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.recent_backup_jobs(Tables(spark, tables_dir).job_records, k=100)


def backup_job_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.backup_job_daily_stats(Tables(spark, tables_dir).job_records)


def job_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_duration_quantiles(Tables(spark, tables_dir).job_records)
