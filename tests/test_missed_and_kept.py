"""Missed backup runs and retention, on declarations and listings made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dbfleet.functions import cron
from dbfleet.operators import schedules
from dbfleet.plans import declared as plans

UTC = dt.timezone.utc
START, END = dt.datetime(2025, 12, 30, 23, 59, 30), dt.datetime(2026, 3, 2)
WORDS = {"jan": 1, "feb": 2, "mar": 3, "sun": 0, "mon": 1, "fri": 5}


def matches(field, value, high):
    for item in field.lower().split(","):
        span, _, step = item.partition("/")
        first, _, last = span.partition("-")
        low = None if first in "*?" else WORDS.get(first) if first in WORDS else int(first)
        top = high if low is None or (step and not last) else (WORDS.get(last) or int(last)) if last else low
        if (low or 0) <= value <= top and (value - (low if low is not None else {31: 1, 12: 1}.get(high, 0))) % int(step or 1) == 0:
            return True
    return False


def plain_runs(expression):
    minute, hour, day, month, weekday = cron.MACROS.get(expression, expression).split()
    at, runs = START.replace(second=0) + dt.timedelta(minutes=1), []
    while at <= END:
        by_date, by_weekday = matches(day, at.day, 31), matches(weekday, at.isoweekday() % 7, 6)
        on_day = by_date or by_weekday if day not in "*?" and weekday not in "*?" else by_date and by_weekday
        if on_day and matches(minute, at.minute, 59) and matches(hour, at.hour, 23) and matches(month, at.month, 12):
            runs.append(at)
        at += dt.timedelta(minutes=1)
    return runs


def test_run_times_equal_a_walk_over_all_minutes(spark):
    good = ["@hourly", "@daily", "@weekly", "@monthly", "@yearly", "*/30 3-5 * * *", "5,50/3 0 * * *", "0 12 13 * FRI", "15 1 */10 * 1-5", "0 0 29,30 Feb,mar *",
            "10-40/10 */11 1 1-3/2 ?", "0 6 * * sun,Mon"]
    jobs = spark.createDataFrame([(g, START) for g in good], "text string, since timestamp").withColumn("cron", cron.parsed(F.col("text")))
    got = {}
    for r in cron.run_times(jobs, "since", F.lit(END)).collect():
        got.setdefault(r.text, []).append(r.run_at)
    assert {k: sorted(v) for k, v in got.items()} == {g: plain_runs(g) for g in good if plain_runs(g)}
    bad = ["", "* * * *", "60 * * * *", "5-1 * * * *", "*/0 * * * *", "a * * * *", "* * 0 * *", "* * * * 7", "*-5 * * * *", "1,,2 * * * *", "@reboot", "* * * * * *", None]
    assert spark.createDataFrame([(b,) for b in bad], "text string").where(cron.parsed(F.col("text")).isNotNull()).count() == 0


def test_missed_runs(spark):
    created = dt.datetime(2026, 12, 30, 12, tzinfo=UTC)
    specs = {1: {"interval": "0 3,15 * * *"}, 2: {"interval": "0 3,15 * * *", "suspend": True}, 3: {"interval": "whenever"}, 4: {"interval": "0 0 1 * *"},
             5: {"interval": "@daily", "fixed_file_name": "x"}, 6: {"interval": "@daily", "backup_target": "gone"}}
    declared = spark.createDataFrame(
        [(i, "ns", "BackupCronJob", f"job{i}", 1, created, None, json.dumps({"backup_target": "t"} | spec)) for i, spec in specs.items()],
        "resource_uid long, namespace string, kind string, name string, generation long, created_at timestamp, deleting_since timestamp, spec string")
    targets = spark.createDataFrame([("ns", "t", "app", "s3://b/")], "namespace string, target string, db string, location string")
    files = spark.createDataFrame([("s3://b/", "app", dt.datetime(2026, 12, 31, 3, 0, tzinfo=UTC)), ("s3://b/", "crm", dt.datetime(2026, 12, 30, 15, 1, tzinfo=UTC))],
                                  "location string, db string, stamp timestamp")
    checked = schedules.missed_backups(declared, targets, files, "2027-01-01 03:00:00")
    assert sorted((r.resource_uid, r.db, r.run_at) for r in checked.rows.collect()) == [
        (1, "app", dt.datetime(2026, 12, 30, 15)), (1, "app", dt.datetime(2026, 12, 31, 15))]
    assert [r.name for r in checked.rejects.collect()] == ["job3"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_sql(spark, request, same_rows, which):
    folder = request.getfixturevalue(which)
    assert same_rows(plans.backup_retention(spark, folder), folder, plans.BACKUP_RETENTION_SQL) > 0
    assert plans.missed_backups(spark, folder).count() > 0
