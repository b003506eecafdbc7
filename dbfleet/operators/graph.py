"""Iterative graph jobs expressed as repeated DataFrame joins.

Both jobs run a loop on the driver whose body is a distributed join; only the
size of each new frontier (a count) comes back to the driver. Each round's
result is checkpointed to the shared work folder so the lineage of the loop
stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session


def _cut(df: DataFrame) -> DataFrame:
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def transitive_closure(edges: DataFrame, group: list[str], src: list[str], dst: list[str]) -> DataFrame:
    """All ``(group, src, dst, depth)`` reachable by one or more edges, depth = shortest path.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge and keeps the pairs not seen before, so every
    pair is produced once and the loop ends after the longest shortest path.
    """
    base = edges.select(*group, *src, *[F.col(d).alias(f"_t_{d}") for d in dst]).distinct()
    target = [f"_t_{d}" for d in dst]
    found = _cut(base.withColumn("depth", F.lit(1)))
    frontier = found
    # The edges are the pairs found so far, at depth 1; reading them from there spares the source.
    step_edges = found.select(*[F.col(g).alias(f"_g_{g}") for g in group], *[F.col(s).alias(f"_m_{s}") for s in src],
                              *[F.col(f"_t_{d}").alias(f"_n_{d}") for d in dst])
    for depth in count(2):
        cond = [frontier[g] == step_edges[f"_g_{g}"] for g in group] + [
            frontier[t] == step_edges[f"_m_{s}"] for t, s in zip(target, src)]
        nxt = (frontier.join(step_edges, cond)
               .select(*[frontier[g] for g in group], *[frontier[s] for s in src],
                       *[F.col(f"_n_{d}").alias(t) for d, t in zip(dst, target)])
               .distinct()
               .join(found.select(*group, *src, *target), [*group, *src, *target], "left_anti")
               .withColumn("depth", F.lit(depth)))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        found = _cut(found.unionByName(nxt))
        frontier = nxt
    return found.select(*group, *src, *[F.col(t).alias(d) for t, d in zip(target, dst)], "depth")


def layered_depths(edges: DataFrame, group: str = "namespace") -> DataFrame:
    """``group, node, depth, in_cycle``: longest path ending at each node, and cycle membership.

    Nodes are peeled in topological layers (a node's depth is fixed once all of
    its predecessors have one). Nodes that never peel lie on or after a cycle;
    :func:`cycle_nodes` decides which of them are on one. Their depth is
    unbounded, so it is NULL.
    """
    e = _cut(edges.select(group, "src", "dst").distinct())
    nodes = e.select(group, F.col("src").alias("node")).union(e.select(group, F.col("dst").alias("node"))).distinct()
    has_pred = e.select(group, F.col("dst").alias("node")).distinct()
    done = _cut(nodes.join(has_pred, [group, "node"], "left_anti").withColumn("depth", F.lit(0)))
    while True:
        inc = e.join(done.select(group, F.col("node").alias("src"), F.col("depth").alias("_d")),
                     [group, "src"], "left")
        ready = (inc.groupBy(group, F.col("dst").alias("node"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.count("_d").alias("_k"), F.max("_d").alias("_m"))
                 .filter(F.col("_n") == F.col("_k"))
                 .select(group, "node", (F.col("_m") + 1).alias("depth"))
                 .join(done.select(group, "node"), [group, "node"], "left_anti"))
        ready = _cut(ready)
        if ready.isEmpty():
            break
        done = _cut(done.unionByName(ready))
    rest = nodes.join(done.select(group, "node"), [group, "node"], "left_anti")
    rest_edges = (e.join(rest.select(group, F.col("node").alias("src")), [group, "src"], "left_semi")
                  .join(rest.select(group, F.col("node").alias("dst")), [group, "dst"], "left_semi"))
    cyclic = cycle_nodes(rest_edges, group)
    tail = (rest.join(cyclic.withColumn("in_cycle", F.lit(True)), [group, "node"], "left")
            .select(group, "node", F.lit(None).cast("int").alias("depth"),
                    F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")))
    return (done.select(group, "node", F.col("depth").cast("int").alias("depth"), F.lit(False).alias("in_cycle"))
            .unionByName(tail))


def _min_labels(nodes: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """``group, node, label``: the smallest node that reaches each node (itself included)."""
    lab = _cut(nodes.select(group, "node", F.col("node").alias("label")))
    while True:
        incoming = (edges.join(lab.select(group, F.col("node").alias("src"), F.col("label").alias("_l")),
                               [group, "src"])
                    .groupBy(group, F.col("dst").alias("node")).agg(F.min("_l").alias("_m")))
        new = _cut(lab.join(incoming, [group, "node"], "left").select(
            group, "node", F.least("label", F.coalesce("_m", "label")).alias("label")))
        if new.join(lab, [group, "node", "label"], "left_anti").isEmpty():
            return new
        lab = new


def cycle_nodes(edges: DataFrame, group: str) -> DataFrame:
    """``group, node`` of every node on a directed cycle, without listing reachable pairs.

    Strongly connected components are peeled by min-label propagation: each
    node takes the smallest node that reaches it as its label; a label's own
    node is a root, and the nodes of the same label that reach the root
    (found by walking edges backwards inside the label) form the root's
    component. Those components leave the graph and the rest repeats. A node
    is on a cycle when its component has more than one node or a self-loop.
    Every round is a few joins whose results are checkpointed.
    """
    e = _cut(edges.select(group, "src", "dst").distinct())
    loops = e.filter(F.col("src") == F.col("dst")).select(group, F.col("src").alias("node"))
    rest = _cut(e.select(group, F.col("src").alias("node")).union(e.select(group, F.col("dst").alias("node")))
                .distinct())
    found = loops
    while not rest.isEmpty():
        lab = _min_labels(rest, e, group)
        same = (e.join(lab.select(group, F.col("node").alias("src"), F.col("label").alias("_ls")), [group, "src"])
                .join(lab.select(group, F.col("node").alias("dst"), F.col("label").alias("_ld")), [group, "dst"])
                .filter(F.col("_ls") == F.col("_ld"))
                .select(group, "src", "dst", F.col("_ls").alias("label")))
        same = _cut(same)
        marked = _cut(lab.filter(F.col("node") == F.col("label")))
        frontier = marked
        while True:
            step = (same.join(frontier.select(group, F.col("node").alias("dst"), "label"), [group, "dst", "label"])
                    .select(group, F.col("src").alias("node"), "label").distinct()
                    .join(marked.select(group, "node"), [group, "node"], "left_anti"))
            step = _cut(step)
            if step.isEmpty():
                break
            marked = _cut(marked.unionByName(step))
            frontier = step
        sizes = marked.groupBy(group, "label").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        found = found.unionByName(marked.join(sizes, [group, "label"]).select(group, "node"))
        rest = _cut(rest.join(marked.select(group, "node"), [group, "node"], "left_anti"))
        e = _cut(e.join(rest.select(group, F.col("node").alias("src")), [group, "src"], "left_semi")
                 .join(rest.select(group, F.col("node").alias("dst")), [group, "dst"], "left_semi"))
    return found.distinct()
