"""Catalog and job-history jobs against their reference SQL, on normal and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import catalog as catalog_operators
from dbfleet.plans import catalog, history

CASES = [
    (catalog.normalize_servers, catalog.NORMALIZE_SERVERS_SQL,
     ["server_id", "namespace", "server_name", "engine", "address", "port", "reachable"]),
    (catalog.list_objects, catalog.LIST_OBJECTS_SQL, ["server_id", "kind", "db", "name"]),
    (catalog.list_users, catalog.LIST_USERS_SQL, ["server_id", "user_name", "host", "attributes"]),
    (catalog.server_inventory, catalog.SERVER_INVENTORY_SQL,
     ["server_id", "connection_available", "databases", "users"]),
    (catalog.superuser_inventory, catalog.SUPERUSER_INVENTORY_SQL,
     ["server_id", "user_name", "host", "engine", "can_login", "n_superusers"]),
    (history.job_status, history.JOB_STATUS_SQL,
     ["server_id", "job_id", "status", "description", "created", "started", "finished", "error", "ended"]),
    (history.recent_backup_jobs, history.RECENT_BACKUP_JOBS_SQL,
     ["server_id", "job_id", "status", "description", "created", "started", "finished", "error", "ended",
      "rank"]),
    (history.backup_job_daily_stats, history.BACKUP_JOB_DAILY_STATS_SQL,
     ["server_id", "day", "n_jobs", "n_succeeded", "n_failed", "success_rate", "avg_seconds"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, same_rows, job, sql, cols, which):
    folder = request.getfixturevalue(which)
    n = same_rows(job(spark, folder), folder, sql, cols)
    assert n > 0


def test_recent_jobs_keeps_at_most_k_per_server(spark, sf001):
    df = history.recent_backup_jobs(spark, sf001)
    top = df.groupBy("server_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert all(r.m == r.n <= 100 for r in top)


def test_quantiles_within_rank_error(spark, sf001):
    import bisect

    from dbfleet.operators.history import latest_backup_polls

    polls = latest_backup_polls(spark.read.parquet(f"{sf001}/job_records.parquet")).filter(
        "status = 'succeeded' AND started IS NOT NULL AND finished IS NOT NULL")
    exact = {}
    for r in polls.select("server_id", ((F.unix_micros("finished") - F.unix_micros("started")) / 1e6)
                          .alias("d")).collect():
        exact.setdefault(r.server_id, []).append(r.d)
    got = history.job_duration_quantiles(spark, sf001).collect()
    assert {r.server_id for r in got} == set(exact)
    for r in got:
        ds = sorted(exact[r.server_id])
        n = len(ds)
        assert r.n_jobs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(ds, v), bisect.bisect_right(ds, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_inventory_changes(spark):
    """Two made-up inventories: a changed server, one that went silent, an unchanged, a new and a removed one."""
    kind = "server_id long, connection_available boolean, databases array<string>, users array<string>"
    old = spark.createDataFrame([(1, True, ["a", "b"], ["u"]), (2, True, ["a"], ["u"]), (3, None, [], []), (4, True, ["x"], [])], kind)
    new = spark.createDataFrame([(1, True, ["b", "d", "c"], ["u"]), (2, False, [], []), (3, None, [], []), (5, True, [], ["n"])], kind)
    got = catalog_operators.inventory_changes(old, new).orderBy("server_id").collect()
    assert [tuple(r) for r in got] == [
        (1, True, ["c", "d"], ["a"], [], []), (2, True, [], ["a"], [], ["u"]), (3, False, [], [], [], []),
        (4, True, [], ["x"], [], []), (5, True, [], [], ["n"], [])]
