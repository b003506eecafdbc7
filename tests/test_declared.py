"""Declared-resource, listing and schedule jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dbfleet.plans import declared as d

CASES = [
    (d.parse_declared_resources, d.PARSE_DECLARED_RESOURCES_SQL,
     ["resource_uid", "namespace", "kind", "name", "generation", "deleting", "spec_valid"]),
    (d.namespace_resource_summary, d.NAMESPACE_RESOURCE_SUMMARY_SQL,
     ["namespace", "kind", "n_resources", "n_deleting", "n_invalid"]),
    (d.resolve_servers, d.RESOLVE_SERVERS_SQL,
     ["namespace", "kind", "name", "server_name", "server_id", "resolution"]),
    (d.object_drift, d.OBJECT_DRIFT_SQL, ["namespace", "resource_name", "kind", "server_id", "name", "action"]),
    (d.role_flag_drift, d.ROLE_FLAG_DRIFT_SQL, ["server_id", "user_name", "flag", "desired", "observed", "status"]),
    (d.resolve_targets, d.RESOLVE_TARGETS_SQL,
     ["namespace", "target", "direction", "server_id", "db", "uri", "problem"]),
    (d.pick_backup, d.PICK_BACKUP_SQL, ["location", "object_name", "modified", "size"]),
    (d.backup_catalog, d.BACKUP_CATALOG_SQL,
     ["location", "db", "n_backups", "n_empty", "total_bytes", "first_stamp", "last_stamp", "max_gap_hours"]),
    (d.orphan_backup_files, d.ORPHAN_BACKUP_FILES_SQL, ["location", "object_name", "db", "size"]),
    (d.latest_backup_per_target, d.LATEST_BACKUP_PER_TARGET_SQL,
     ["namespace", "target", "db", "object_name", "modified", "age_hours"]),
    (d.schedule_coverage, d.SCHEDULE_COVERAGE_SQL, ["server_id", "db"]),
    (d.schedule_drift, d.SCHEDULE_DRIFT_SQL,
     ["namespace", "cron_job", "server_id", "db", "label", "schedule_id", "action"]),
    (d.overdue_backups, d.OVERDUE_BACKUPS_SQL,
     ["namespace", "cron_job", "target", "db", "interval", "period_hours", "object_name", "age_hours", "status"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, same_rows, job, sql, cols, which):
    folder = request.getfixturevalue(which)
    same_rows(job(spark, folder), folder, sql, cols)


def test_cron_periods(spark):
    from dbfleet.operators.schedules import cron_period_hours

    cases = {"@daily": 24.0, " @Hourly ": 1.0, "@weekly": 168.0, "*/30 * * * *": 0.5, "* * * * *": 1 / 60,
             "15 * * * *": 1.0, "0 */6 * * *": 6.0, "0 3 * * *": 24.0, "0 3 * * 1": 168.0, "0 3 1 * *": 720.0,
             "0 3 1 1 *": None, "0 3,15 * * *": None, "@reboot": None, "nonsense": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "interval string")
    got = {r.interval: r.h for r in df.select("interval", cron_period_hours(F.col("interval")).alias("h")).collect()}
    for k, v in cases.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9, (k, got[k], v)
