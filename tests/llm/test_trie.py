"""Nodes of the conversation trie equal those of a brute-force program, on made-up conversations."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dbfleet.llm import trie

COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]


def brute_force(conversations):
    """One tuple of COLUMNS for each distinct beginning of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in below)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.append((len(node), min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node],
                     saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return Counter(rows)


def report(turns, ids=None):
    nodes, ends = trie.conversation_trie(turns, ids)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return Counter(map(tuple, nodes.join(trie.digest_members(ends), "node", "left")
                       .withColumn("ends_sha256", F.coalesce("ends_sha256", none)).select(COLUMNS).collect()))


@pytest.mark.parametrize("container, heads, chunk", [(1_000, 10_000, 1 << 16), (3, 40, 16), (0, 10_000, 1)])
def test_equals_brute_force(spark, monkeypatch, container, heads, chunk):
    for name, value in (("CONTAINER", container), ("HEADS", heads), ("CHUNK", chunk)):
        monkeypatch.setattr(trie, name, value)
    pick = random.Random(container)
    made = {}
    for conv in range(-20, 300):
        made[conv] = [(pick.choice(["user", ""]), pick.choice(["é", "hello", "", "a:b"])) for _ in range(pick.choice([0, 1, 2, 3, 7]))]
    made |= {conv: [("user", "same"), ("bot", "again" * 9)] for conv in range(1000, 1100)}
    made[5000] = [("user", str(i)) for i in range(300)]
    rows = [(c, i, r or None, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert report(turns, ids) == brute_force(made)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, "a", "first"), (1, 2, "b", "x"), (None, 0, "a", "lost"), (2, 0, "a", "first")], schema)
    assert report(turns) == brute_force({1: [("a", "first"), ("b", "x"), ("b", "x")], 2: [("a", "first")]})
    assert not report(turns.limit(0))
    assert report(turns.limit(0), spark.createDataFrame([(7,)], "conv_id long")) == brute_force({7: []})
