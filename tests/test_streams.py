"""Streaming jobs on small change files built here, against a brute-force model.

Each case writes change files into a watched folder, runs a job with a given
split into batches, stops it, adds more files and runs it again on the same
checkpoint. The results must not depend on the split or on the restarts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dbfleet.plans import streams
from dbfleet.sources import backups
from dbfleet.streaming import changelog

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, 0, 0, tzinfo=UTC)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def made_up_changes():
    """Made-up change rows for the test: ties, deletes, a late row after a delete, copies, bad rows."""
    rows = []

    def add(seq, pk, op, commit, arrive, payload="{}", table="app.items", db="shop"):
        rows.append((seq, db, table, pk, op, None if commit is None else ts(commit), ts(arrive), payload))

    add(1, 1, "insert", 0, 1, '{"v": 1}')
    add(2, 1, "UPDATE", 60, 61, '{"v": 2}')
    add(3, 1, "delete", 120, 121, None)
    add(4, 2, "upsert", 200, 201, '{"v": "a"}')
    add(5, 2, " Upsert ", 200, 202, '{"v": "b"}')       # same commit time: higher seq wins
    add(6, 3, "upsert", None, 203, '{"v": 0}')          # no commit time: quarantined
    add(7, 3, "truncate", 210, 204)                     # unknown op: quarantined
    for i in range(40):                                 # one hot row
        add(100 + i, 9, "update", 300 + i * 30, 300 + i * 30 + 1, f'{{"n": {i}}}', table="app.counters")
    add(8, 1, "update", 90, 5000, '{"v": "late"}')      # late, older than the delete: must not revive pk 1
    add(9, 4, "insert", 599, 5001, '{"v": 4}')          # late by over an hour, window edge
    add(10, 4, "delete", 600, 5002, None)
    add(11, 5, "insert", 601, 5003, '{"note": "Zoë\\nline"}', db="billing")
    rows.sort(key=lambda r: (r[6], r[0]))
    with_copies = []
    for r in rows:
        with_copies.append(r)
        if r[0] in (4, 8, 105):                         # exact redeliveries
            with_copies.append(r)
    return with_copies


SCHEMA = pa.schema([
    ("change_seq", pa.int64()), ("source_db", pa.string()), ("table_name", pa.string()), ("pk", pa.int64()),
    ("op", pa.string()), ("commit_ts", pa.timestamp("us", tz="UTC")), ("arrival_ts", pa.timestamp("us", tz="UTC")),
    ("payload", pa.string()),
])


def write_files(folder, rows, sizes, first=0):
    """Write ``rows`` as consecutive files of the given sizes, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    i = 0
    for n, size in enumerate(sizes):
        chunk = rows[i:i + size]
        i += size
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in chunk], schema=SCHEMA)
        path = f"{folder}/changes-{first + n:04d}.parquet"
        pq.write_table(table, path)
        stamp = 1_700_000_000 + first + n
        os.utime(path, (stamp, stamp))
    assert i == len(rows)


def norm_op(op):
    o = op.strip().lower()
    return "upsert" if o in ("upsert", "insert", "update") else ("delete" if o == "delete" else None)


def model_clean(rows):
    out = {}
    for seq, db, table, pk, op, commit, arrive, payload in rows:
        if commit is None or norm_op(op) is None:
            continue
        out[seq] = (seq, db, table, pk, norm_op(op), commit, arrive, payload)
    return out


def model_state(rows):
    best = {}
    for seq, db, table, pk, op, commit, _, payload in model_clean(rows).values():
        key = (db, table, pk)
        if key not in best or (commit, seq) > (best[key][0], best[key][1]):
            best[key] = (commit, seq, op, payload)
    return {k: (v[0], v[1], v[3]) for k, v in best.items() if v[2] != "delete"}


def model_windows(rows):
    agg = defaultdict(lambda: [0, 0, set()])
    for seq, db, table, pk, op, commit, _, _ in model_clean(rows).values():
        start = commit.replace(minute=commit.minute - commit.minute % 10, second=0, microsecond=0)
        a = agg[(db, table, start)]
        a[0] += 1
        a[1] += op == "delete"
        a[2].add(pk)
    return {k: (v[0], v[1], len(v[2])) for k, v in agg.items()}


def utc(x):
    return x.replace(tzinfo=UTC) if x.tzinfo is None else x.astimezone(UTC)


# (number of files, files per batch): many small batches, two big ones, one row per file
SPLITS = [(13, 1), (2, 2), (None, 7)]


def file_sizes(n_rows, n_files):
    n_files = n_files or n_rows
    return [n_rows // n_files + (1 if i < n_rows % n_files else 0) for i in range(n_files)]


@pytest.fixture(scope="module")
def rows():
    return made_up_changes()


def run_in_two_rounds(scratch, rows, n_files, job):
    sizes = file_sizes(len(rows), n_files) if not isinstance(n_files, list) else n_files
    watched = f"{scratch}/incoming"
    half = len(sizes) // 2
    write_files(watched, rows[:sum(sizes[:half])], sizes[:half])
    job(watched)
    write_files(watched, rows[sum(sizes[:half]):], sizes[half:], first=half)
    return job(watched)


@pytest.mark.parametrize("n_files,per_batch", SPLITS)
def test_ingest_lands_each_valid_change_once(spark, scratch, rows, n_files, per_batch):
    out = f"{scratch}/landed"
    got = run_in_two_rounds(scratch, rows, n_files,
                            lambda w: streams.ingest_row_changes(spark, w, out, files_per_batch=per_batch))
    want = model_clean(rows)
    got_rows = {r.change_seq: (r.change_seq, r.source_db, r.table_name, r.pk, r.op, utc(r.commit_ts),
                               utc(r.arrival_ts), r.payload) for r in got.collect()}
    assert got.count() == len(want)
    assert got_rows == want
    rejects = changelog.landed_rejects(spark, out).collect()
    assert sorted((r.change_seq, r.reason) for r in rejects) == [(6, "commit_ts is NULL"),
                                                                 (7, "unknown op: truncate")]


@pytest.mark.parametrize("n_files,per_batch", SPLITS)
def test_merge_keeps_newest_change_per_row(spark, scratch, rows, n_files, per_batch):
    out = f"{scratch}/state"
    got = run_in_two_rounds(scratch, rows, n_files,
                            lambda w: streams.current_state_merge(spark, w, out, files_per_batch=per_batch))
    got_state = {(r.source_db, r.table_name, r.pk): (utc(r.commit_ts), r.change_seq, r.payload)
                 for r in got.collect()}
    assert got_state == model_state(rows)
    assert ("shop", "app.items", 1) not in got_state
    assert got_state[("shop", "app.items", 2)][1] == 5


@pytest.mark.parametrize("compact_every", [1, 3])
def test_merge_with_compaction_gives_the_same_state(spark, scratch, rows, compact_every):
    out = f"{scratch}/state"
    got = run_in_two_rounds(scratch, rows, 11, lambda w: streams.current_state_merge(
        spark, w, out, files_per_batch=1, compact_every=compact_every))
    got_state = {(r.source_db, r.table_name, r.pk): (utc(r.commit_ts), r.change_seq, r.payload)
                 for r in got.collect()}
    assert got_state == model_state(rows)
    assert any(n.startswith("_updates.") for n in os.listdir(out))


def test_merge_does_not_sort_what_a_task_reads_from_files(spark, scratch, rows):
    write_files(f"{scratch}/incoming", rows, [len(rows)])
    merged = changelog.merged_state(spark.read.schema(changelog.CHANGE_SCHEMA).parquet(f"{scratch}/incoming"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    *above, reading = plan.split("Exchange ")
    assert "FileScan" in reading and "Sort" not in reading and "Aggregate" not in reading
    assert len(above) == 2 and all("SortAggregate" in part for part in above)  # a row's changes are reduced before they meet
    assert {(r.source_db, r.table_name, r.pk): (utc(r.commit_ts), r.change_seq, r.payload)
            for r in merged.filter("op != 'delete'").collect()} == model_state(rows)


def test_state_is_dealt_out_by_key_before_it_is_sorted(spark):
    row = ("shop", "app.items", 1, ts(0), 1, "upsert", "{}")
    state = changelog.newest_winners(spark.createDataFrame([row, row], changelog.state_schema()))
    plan = state._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange ")
    assert "Sort" in above and "Sort" not in below and "Aggregate" not in below
    assert [tuple(r) for r in state.select("pk", "change_seq", "op").collect()] == [(1, 1, "upsert")]


@pytest.mark.parametrize("n_files,per_batch", SPLITS)
def test_window_counts_take_late_rows(spark, scratch, rows, n_files, per_batch):
    out = f"{scratch}/windows"
    got = run_in_two_rounds(scratch, rows, n_files,
                            lambda w: streams.change_rate_windows(spark, w, out, files_per_batch=per_batch))
    got_w = {(r.source_db, r.table_name, utc(r.window_start)): (r.n_changes, r.n_deletes, r.n_keys)
             for r in got.collect()}
    assert got_w == model_windows(rows)
    assert list(got.columns) == list(changelog.WINDOW_COLUMNS)


def test_recurring_backup_publishes_one_full_backup_per_batch(spark, scratch, rows):
    location = f"{scratch}/backups"
    sizes = [10, 10, 10, len(rows) - 30]
    got = run_in_two_rounds(scratch, rows, sizes,
                            lambda w: streams.recurring_backup(spark, w, location, files_per_batch=1))
    names = sorted(backups.read_manifests(spark, location).select("backup_name").distinct().toPandas()
                   ["backup_name"])
    assert names == [changelog.backup_name("changes", i) for i in range(4)]
    for i, name in enumerate(names):
        row = backups.manifest_rows(spark, location, name)[0]
        published = backups.read_backup_table(spark, location, row).collect()
        state = {(r.source_db, r.table_name, r.pk): (utc(r.commit_ts), r.change_seq, r.payload) for r in published}
        assert state == model_state(rows[:sum(sizes[:i + 1])])
    final = {(r.source_db, r.table_name, r.pk): (utc(r.commit_ts), r.change_seq, r.payload) for r in got.collect()}
    assert final == model_state(rows)
    streams.recurring_backup(spark, f"{scratch}/incoming", location, files_per_batch=1)
    again = backups.read_manifests(spark, location).select("backup_name").distinct().count()
    assert again == 4


def test_backups_sort_the_state_only_after_its_shuffle(spark, scratch, rows, monkeypatch):
    plans, backup = [], changelog.movement.backup_database

    def noted(spark, tables, *args, **more):
        plans.extend(t._jdf.queryExecution().executedPlan().toString() for t in tables.values())
        return backup(spark, tables, *args, **more)

    monkeypatch.setattr(changelog.movement, "backup_database", noted)
    run_in_two_rounds(scratch, rows, 2, lambda w: streams.recurring_backup(spark, w, f"{scratch}/backups", files_per_batch=1))
    assert len(plans) == 2
    for plan in plans:
        above, below = plan.split("Exchange ")
        assert "Sort" in above and "Sort" not in below and "Aggregate" not in below


def test_files_and_rows_of_any_age_arrive_once(spark, scratch, rows):
    """A file a month older than the newest, changes out of order, a restart and a replayed batch lose nothing."""
    watched, out = f"{scratch}/incoming", f"{scratch}/landed"
    late = [r[:6] + (r[6] - dt.timedelta(days=3),) + r[7:] for r in rows[:5]]
    write_files(watched, rows[5:], [20, len(rows) - 25])
    streams.ingest_row_changes(spark, watched, out, files_per_batch=1)
    write_files(watched, late, [5], first=2)
    os.utime(f"{watched}/changes-0002.parquet", (1_700_000_000 - 30 * 86_400,) * 2)
    streams.ingest_row_changes(spark, watched, out, files_per_batch=1)
    last = max(os.listdir(f"{out}/_checkpoint/commits"), key=lambda n: (n.isdigit(), n))
    os.remove(f"{out}/_checkpoint/commits/{last}")  # as if the job had stopped before it noted the last batch
    if os.path.exists(f"{out}/_checkpoint/commits/.{last}.crc"):
        os.remove(f"{out}/_checkpoint/commits/.{last}.crc")
    got = streams.ingest_row_changes(spark, watched, out, files_per_batch=1)
    want = model_clean(late + rows[5:])
    assert sorted(r.change_seq for r in got.collect()) == sorted(want)


def test_no_job_keeps_state(spark, scratch, rows):
    write_files(f"{scratch}/incoming", rows, [len(rows)])
    stream = changelog.read_change_stream(spark, f"{scratch}/incoming")
    for start, name in ((changelog.land_changes, "a"), (changelog.merge_changes, "b"), (changelog.count_windows, "c"),
                        (changelog.publish_backups, "d")):
        query = start(stream, f"{scratch}/{name}", f"{scratch}/cp-{name}")
        changelog.run_to_end(query)
        assert not any(p.stateOperators for p in query.recentProgress)
