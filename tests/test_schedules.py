"""Schedule drift and backup freshness on made-up schedules: every action and status once."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dbfleet.plans import declared as d

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 12, 31, tzinfo=UTC)
TS = pa.timestamp("us", tz="UTC")


def res(uid, kind, name, spec):
    return {"resource_uid": uid, "namespace": "ns", "kind": kind, "name": name, "generation": 1,
            "created_at": NOW, "deleting_since": None, "spec": spec if isinstance(spec, str) else json.dumps(spec)}


# Made-up declared resources: one CockroachDB server, databases, one store, targets and schedules.
DECLARED = [res(1, "S3Storage", "store", {"bucket_name": "bk", "prefix": "", "region": "x"})]
for i, name in enumerate(["ok", "recreate", "pause", "resume", "create", "invalid", "busy", "paused"]):
    DECLARED += [
        res(10 + i, "Db", f"db-{name}", {"server": "cr1", "db_name": name}),
        res(30 + i, "BackupTarget", f"t-{name}", {"db_name": f"db-{name}", "storage_type": "S3",
                                                  "storage_location": "store"}),
        res(50 + i, "CockroachDBBackupCronJob", f"cron-{name}",
            {"backup_target": f"t-{name}", "interval": "@daily",
             "suspend": name in ("pause", "invalid", "paused")}),
    ]
DECLARED += [res(90, "CockroachDBBackupCronJob", "cron-dangling", {"backup_target": "t-none"}),
             res(91, "CockroachDBBackupCronJob", "cron-broken", "{not json")]
# Made-up recurring backups and the backup files listed at the store.
DECLARED += [res(100, "BackupCronJob", "bc-ok", {"backup_target": "t-ok", "interval": "@daily"}),
             res(101, "BackupCronJob", "bc-old", {"backup_target": "t-recreate", "interval": "0 */6 * * *"}),
             res(102, "BackupCronJob", "bc-odd", {"backup_target": "t-pause", "interval": "0 3,15 * * *"}),
             res(103, "BackupCronJob", "bc-never", {"backup_target": "t-resume", "interval": "@hourly"}),
             res(104, "BackupCronJob", "bc-susp", {"backup_target": "t-ok", "interval": "@daily", "suspend": True}),
             res(105, "BackupCronJob", "bc-dangling", {"backup_target": "t-none", "interval": "@daily"})]
FILES = [("s3://bk/", "ok_202612311200.dump", dt.datetime(2026, 12, 31, 12, tzinfo=UTC), 10),
         ("s3://bk/", "ok_202612311300.dump", dt.datetime(2026, 12, 31, 13, tzinfo=UTC), 0),
         ("s3://bk/", "recreate_202612300000.dump", dt.datetime(2026, 12, 30, tzinfo=UTC), 10),
         ("s3://bk/", "pause_202612311500.sql", dt.datetime(2026, 12, 31, 15, tzinfo=UTC), 10),
         ("s3://bk/", "resume.tmp", dt.datetime(2026, 12, 31, 15, tzinfo=UTC), 10)]
OVERDUE = {"bc-ok": ("ok", 12), "bc-old": ("overdue", 48), "bc-odd": ("unknown_interval", 9),
           "bc-never": ("never", None), "bc-susp": ("suspended", 12), "bc-dangling": ("unresolved", None)}


def statement(db, uri="s3://bk?AUTH=implicit"):
    return json.dumps({"backup_statement": f"BACKUP DATABASE \"{db}\" INTO '{uri}' WITH detached"})


def sched(sid, label, status, command, state=None):
    return {"schedule_id": sid, "server_id": 1, "label": label, "schedule_status": status, "state": state,
            "recurrence": "@daily", "command": command, "created": NOW, "next_run": NOW, "exported_at": NOW}


SCHEDULES = [
    sched(1, "nightly-ok", "ACTIVE", statement("ok")),
    sched(2, "nightly-recreate", "ACTIVE", statement("recreate", "s3://old?AUTH=implicit")),
    sched(3, "nightly-pause", "ACTIVE", statement("pause")),
    sched(4, "nightly-resume", "PAUSED", statement("resume")),
    sched(5, "nightly-busy", "PAUSED", statement("busy"), state="running"),
    sched(6, "nightly-paused", "paused", statement("paused")),
]

EXPECTED = {"cron-ok": "ok", "cron-recreate": "recreate", "cron-pause": "pause", "cron-resume": "resume",
            "cron-create": "create", "cron-invalid": "invalid", "cron-busy": "ok", "cron-paused": "ok",
            "cron-dangling": "unresolved"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    f = str(tmp_path_factory.mktemp("schedules"))
    pq.write_table(pa.Table.from_pylist(DECLARED, schema=pa.schema([
        ("resource_uid", pa.int64()), ("namespace", pa.string()), ("kind", pa.string()), ("name", pa.string()),
        ("generation", pa.int64()), ("created_at", TS), ("deleting_since", TS), ("spec", pa.string())])),
        f"{f}/declared_resources.parquet")
    pq.write_table(pa.Table.from_pylist([
        {"server_id": 1, "namespace": "ns", "server_name": "cr1", "engine": "cockroachdb", "address": "cr1",
         "port": 26257, "version": "23", "options": [], "reachable": True, "checked_at": NOW}],
        schema=pa.schema([("server_id", pa.int64()), ("namespace", pa.string()), ("server_name", pa.string()),
                          ("engine", pa.string()), ("address", pa.string()), ("port", pa.int32()),
                          ("version", pa.string()), ("options", pa.map_(pa.string(), pa.string())),
                          ("reachable", pa.bool_()), ("checked_at", TS)])), f"{f}/fleet_servers.parquet")
    pq.write_table(pa.Table.from_pylist(SCHEDULES, schema=pa.schema([
        ("schedule_id", pa.int64()), ("server_id", pa.int64()), ("label", pa.string()),
        ("schedule_status", pa.string()), ("state", pa.string()), ("recurrence", pa.string()),
        ("command", pa.string()), ("created", TS), ("next_run", TS), ("exported_at", TS)])),
        f"{f}/schedule_records.parquet")
    pq.write_table(pa.Table.from_pylist(
        [dict(zip(("location", "object_name", "modified", "size"), r), etag=None) for r in FILES],
        schema=pa.schema([("location", pa.string()), ("object_name", pa.string()), ("modified", TS),
                          ("size", pa.int64()), ("etag", pa.string())])), f"{f}/backup_files.parquet")
    return f


def test_every_action(spark, folder):
    got = {r.cron_job: r.action for r in d.schedule_drift(spark, folder).collect()}
    assert got == EXPECTED


def test_matches_sql(spark, folder, same_rows):
    same_rows(d.schedule_drift(spark, folder), folder, d.SCHEDULE_DRIFT_SQL)


def test_overdue_backup_statuses(spark, folder, same_rows):
    got = {r.cron_job: (r.status, r.age_hours) for r in d.overdue_backups(spark, folder).collect()}
    assert got == OVERDUE
    same_rows(d.overdue_backups(spark, folder), folder, d.OVERDUE_BACKUPS_SQL)
