"""Approximate statistics against exact ones, and the copy order against a brute-force walk."""

from __future__ import annotations

import bisect
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import graph
from dbfleet.plans import declared, grants


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backup_size_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    files = spark.read.parquet(f"{folder}/backup_files.parquet").distinct().filter("size > 0")
    exact = defaultdict(list)
    for r in files.select("location", "size").collect():
        exact[r.location].append(float(r.size))
    got = declared.backup_size_quantiles(spark, folder).collect()
    assert {r.location for r in got} == set(exact)
    for r in got:
        sizes = sorted(exact[r.location])
        n = len(sizes)
        assert r.n_files == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(sizes, v), bisect.bisect_right(sizes, v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_grantees_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/grant_rows.parquet")
    exact = {r.server_id: r.n for r in rows.groupBy("server_id").agg(F.count_distinct("grantee").alias("n"))
             .collect()}
    got = {r.server_id: r.est_grantees for r in grants.approx_distinct_grantees(spark, folder).collect()}
    assert set(got) == set(exact)
    for server, n in exact.items():
        assert abs(got[server] - n) <= 0.05 * n


def brute_depths(edges):
    """Longest path ending at each node by walking every path; a node on a cycle has no depth."""
    succ = defaultdict(set)
    nodes = set()
    for ns, a, b in edges:
        succ[(ns, a)].add((ns, b))
        nodes |= {(ns, a), (ns, b)}

    def reaches(start, goal):
        seen, todo = set(), [start]
        while todo:
            x = todo.pop()
            for y in succ[x]:
                if y == goal:
                    return True
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return False

    on_cycle = {n for n in nodes if reaches(n, n)}
    pred = defaultdict(set)
    for ns, a, b in edges:
        pred[(ns, b)].add((ns, a))

    memo = {}

    def depth(n, stack=()):
        if n in memo:
            return memo[n]
        if n in on_cycle or any(p in stack for p in pred[n]):
            memo[n] = None
            return None
        ds = [depth(p, stack + (n,)) for p in pred[n]]
        memo[n] = None if any(d is None for d in ds) else (1 + max(ds) if ds else 0)
        return memo[n]

    return {n: (depth(n), n in on_cycle) for n in nodes}


def test_layered_depths_on_made_up_graph(spark):
    # made-up copy graph: a diamond, a long chain, a self-loop, and a 3-cycle with a tail behind it
    edges = [("a", "s", "x"), ("a", "s", "y"), ("a", "x", "t"), ("a", "y", "t"), ("a", "t", "u"),
             ("a", "s", "u"), ("b", "1", "2"), ("b", "2", "3"), ("b", "3", "4"), ("b", "4", "5"),
             ("c", "loop", "loop"), ("c", "p", "loop"), ("d", "k", "l"), ("d", "l", "m"), ("d", "m", "k"),
             ("d", "m", "tail"), ("d", "tail", "end"), ("d", "start", "k"), ("e", "x", "y"), ("a", "s", "x"),
             # two cycles joined by a path whose middle node is on no cycle, and a component with chords
             ("f", "a", "b"), ("f", "b", "a"), ("f", "b", "c"), ("f", "c", "d"), ("f", "d", "e"), ("f", "e", "d"),
             ("g", "1", "2"), ("g", "2", "3"), ("g", "3", "4"), ("g", "4", "1"), ("g", "1", "3"), ("g", "4", "2"),
             ("g", "0", "4"), ("g", "3", "9")]
    df = spark.createDataFrame(edges, "namespace string, src string, dst string")
    got = {((r.namespace, r.node)): (r.depth, r.in_cycle) for r in graph.layered_depths(df).collect()}
    assert got == brute_depths(edges)
    assert got[("a", "t")] == (2, False) and got[("a", "u")] == (3, False)
    assert got[("c", "loop")] == (None, True) and got[("d", "tail")] == (None, False)
    assert got[("f", "c")] == (None, False) and got[("f", "d")] == (None, True)
    assert got[("g", "0")] == (0, False) and got[("g", "9")] == (None, False)


@pytest.mark.parametrize("which", ["sf0001", "odd", "sf001"])
def test_copy_chain_order_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    newest = {}
    for r in spark.read.parquet(f"{folder}/declared_resources.parquet").collect():
        if r.resource_uid not in newest or r.generation > newest[r.resource_uid].generation:
            newest[r.resource_uid] = r
    edges = set()
    for r in newest.values():
        if r.kind not in ("DbCopyJob", "DbCopyCronJob"):
            continue
        try:
            spec = json.loads(r.spec)
        except (TypeError, ValueError):
            continue
        if isinstance(spec, dict) and spec.get("from_db_name") is not None and spec.get("to_db_name") is not None:
            edges.add((r.namespace, spec["from_db_name"], spec["to_db_name"]))
    got = {(r.namespace, r.db_resource): (r.depth, r.in_cycle)
           for r in declared.copy_chain_order(spark, folder).collect()}
    rows = declared.copy_chain_order(spark, folder)
    assert rows.count() == len(got)
    assert got == brute_depths(sorted(edges))
