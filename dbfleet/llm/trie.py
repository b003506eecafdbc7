"""A prefix trie of conversations, built as a burst trie.

Every turn becomes a 16-byte id. All sequences of ids start in one container below the root. A container that holds
too many bursts by its next turn: that turn becomes a head of the trie, with a container for each turn that follows.
How often a container would burst is known from how many sequences share each beginning, so all levels burst in one
pass. Each remaining container is sorted and swept once with a stack as deep as its longest conversation, which
closes every node with the sums of its subtree. The few heads are then summed up from the containers below them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Hexadecimal digits of a turn's id, and the key of the root.
ID, ROOT = 32, ""
#: A container bursts beyond this many sequences, or beyond one in HEADS of all turns if that is more. A head has more
#: sequences than that below it, and each turn counts for one head at most, so there are never more than HEADS heads.
CONTAINER, HEADS = 1_000, 10_000
#: Ids of conversations whose numbers go into one piece of text for a digest.
CHUNK = 1 << 16
#: Rows that a task returns at a time.
ROWS = 10_000

SEQUENCE = "node string, ids string, chars array<long>, n long, first_id long"
NODE = ("node string, parent string, depth long, top boolean, conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved long")


def next_key(key: str, turn: str) -> str:
    """Key of the node that follows ``key`` by ``turn``; SQL's ``md5(concat(key, turn))`` gives the same."""
    return hashlib.md5((key + turn).encode()).hexdigest()


def table_of(rows: list[tuple], names: list[str], types) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, node, ids, chars``: each conversation's turn ids in order, with the key of its last node."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")).alias("id"),
                    F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = F.aggregate("turns.id", F.lit(ROOT), lambda key, turn: F.md5(F.concat(key, turn).cast("binary")))
    return ordered.select("conv_id", key.alias("node"), F.array_join("turns.id", "").alias("ids"), F.col("turns.chars").alias("chars"))


def beginnings(batches):
    """The key of every beginning of each sequence, with the length of its last text."""
    for batch in batches:
        keys, depths, parents, lengths = [], [], [], []
        for ids, chars in zip(batch.column("ids").to_pylist(), batch.column("chars").to_pylist()):
            key = ROOT
            for depth, length in enumerate(chars):
                parents.append(key)
                key = next_key(key, ids[depth * ID:(depth + 1) * ID])
                keys.append(key)
                depths.append(depth + 1)
                lengths.append(length)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(parents, pa.string()), pa.array(depths, pa.int64()),
                                          pa.array(lengths, pa.int64())], ["node", "parent", "depth", "chars"])


def place(heads: set[str]):
    """Puts each sequence into the container below the last head on its way; those that end at a head are left out."""

    def run(batches):
        for batch in batches:
            found, rows = [], []
            for row, ids in enumerate(batch.column("ids").to_pylist()):
                head, depth = ROOT, 0
                while depth * ID < len(ids):
                    key = next_key(head, ids[depth * ID:(depth + 1) * ID])
                    if key not in heads:
                        found.append((key, head, depth))
                        rows.append(row)
                        break
                    head, depth = key, depth + 1
            if rows:
                placed = table_of(found, ["container", "head", "skip"], (pa.string(), pa.string(), pa.int64()))
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*placed.columns, *kept.columns], [*placed.schema.names, *kept.schema.names])

    return run


def sweep(batches):
    """Nodes of sorted containers, each returned once its whole subtree has passed.

    The open nodes lie on a stack, each as a list of key, length of text, smallest conversation, conversations,
    children, leaves and saved characters.
    """
    names = ["node", "parent", "depth", "top", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    types = [pa.string(), pa.string(), pa.int64(), pa.bool_(), *[pa.int64()] * 5]
    stack, closed, container, before, head, skip = [], [], None, "", ROOT, 0

    def close(height):
        while len(stack) > height:
            key, length, first, n, children, leaves, saved = stack.pop()
            leaves, saved = leaves or 1, saved + (n - 1) * length
            closed.append((key, stack[-1][0] if stack else head, skip + len(stack) + 1, not stack, first, n, children, leaves, saved))
            if stack:
                above = stack[-1]
                above[2], above[3] = min(above[2], first), above[3] + n
                above[4], above[5], above[6] = above[4] + 1, above[5] + leaves, above[6] + saved

    for batch in batches:
        for row in batch.to_pylist():
            ids, shared = row["ids"], 0
            if row["container"] == container:
                while shared < len(stack) and ids.startswith(before[(skip + shared) * ID:(skip + shared + 1) * ID], (skip + shared) * ID):
                    shared += 1
            close(shared)
            container, before, head, skip = row["container"], ids, row["head"], row["skip"]
            key = stack[-1][0] if stack else head
            for depth in range(skip + shared, len(row["chars"])):
                key = next_key(key, ids[depth * ID:(depth + 1) * ID])
                stack.append([key, row["chars"][depth], row["first_id"], 0, 0, 0, 0])
            stack[-1][2], stack[-1][3] = min(stack[-1][2], row["first_id"]), stack[-1][3] + row["n"]
            if len(closed) >= ROWS:
                yield table_of(closed, names, types)
                closed.clear()
    close(0)
    if closed:
        yield table_of(closed, names, types)


def sum_heads(heads: list[dict]) -> list[tuple]:
    """Rows of NODE for the heads, deepest first, so that each one's sums are whole before its parent takes them."""
    by_key, rows = {h["node"]: h for h in heads}, []
    for h in sorted(heads, key=lambda h: -h["depth"]):
        h["n_leaves"], h["saved"] = h["n_leaves"] or 1, h["saved"] + (h["n_convs"] - 1) * h["chars"]
        rows.append((h["node"], h["parent"], h["depth"], False, h["conv_id"], h["n_convs"], h["n_children"], h["n_leaves"], h["saved"]))
        above = by_key.get(h["parent"])
        if above:
            above["conv_id"] = min(x for x in (above["conv_id"], h["conv_id"]) if x is not None)
            above["n_children"] += 1
            for sum_ in ("n_convs", "n_leaves", "saved"):
                above[sum_] += h[sum_]
    return rows


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of the conversations as nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; a turn's node is found by its role and text and those before it.
    ``conversations`` may name further ``conv_id`` values, which then have no turns and end at the root.

    Returns ``(nodes, ends)``. ``nodes`` has ``node`` (a key, empty for the root), ``depth``, ``conv_id`` (smallest
    conversation through it), ``parent_conv_id`` (that of its parent; null for the root), ``n_convs`` (conversations
    through it), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved`` (characters of its subtree's last texts that a cache of shared beginnings would not process again:
    each node's length for all its conversations but one). ``ends`` has ``conv_id, node``.

    Turns are taken in order of ``turn``, null first, then by role and a digest of the text; repeated rows are
    repeated turns. A null role or text is empty. Rows without a ``conv_id`` are left out. Without any conversation,
    both tables are empty. Other columns are ignored. One conversation's turn ids, 40 bytes each, go to one task;
    equal conversations are counted before any container is filled, so copies never make one large.
    """
    spark = turns.sparkSession
    whole = stored(sequences(turns, conversations), "conversation-sequences")
    distinct = stored(whole.groupBy("node").agg(F.first("ids").alias("ids"), F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"),
                                                F.min("conv_id").alias("first_id")), "distinct-sequences")
    n_turns = distinct.agg(F.sum(F.size("chars"))).first()[0]
    limit = max(CONTAINER, (n_turns or 0) // HEADS)
    shared = distinct.select("ids", "chars").mapInArrow(beginnings, "node string, parent string, depth long, chars long")
    heads = (shared.groupBy("node", "parent", "depth").agg(F.count(F.lit(1)).alias("n"), F.first("chars").alias("chars"))
             .where(F.col("n") > limit).drop("n").collect())
    heads = [h.asDict() for h in heads] + ([] if n_turns is None else [{"node": ROOT, "parent": None, "depth": 0, "chars": 0}])

    placed = distinct.mapInArrow(place({h["node"] for h in heads}), f"container string, head string, skip long, {SEQUENCE}")
    below = stored(placed.repartition("container").sortWithinPartitions("container", "ids").mapInArrow(sweep, NODE), "trie-nodes")

    keys = F.broadcast(spark.createDataFrame([(h["node"],) for h in heads], "node string"))
    ending = distinct.join(keys, "node").select("node", F.col("first_id").alias("conv_id"), F.col("n").alias("n_convs"),
                                                *(F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved")))
    tops = below.where("top").select(F.col("parent").alias("node"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved")
    sums = {r["node"]: r.asDict() for r in ending.unionByName(tops).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved"))).collect()}
    nothing = {"conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0}
    above = spark.createDataFrame(sum_heads([nothing | sums.get(h["node"], {}) | h for h in heads]), NODE)

    # A head can have very many children, which meet it by broadcast; any other node has few.
    def parents(nodes):
        return nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    inner = below.where("not top").join(parents(below), "parent")
    outer = above.unionByName(below.where("top")).join(F.broadcast(parents(above)), "parent", "left")
    nodes = inner.unionByName(outer).select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    return nodes, whole.select("conv_id", "node")


def digest_members(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the comma-joined ``conv_id`` values ending at each node, in ascending order.

    Ids are joined into pieces of text first. One task then reads the pieces of a node in order, holding one at a time.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("place")).agg(piece.alias("piece"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for key, text in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
                if key == node:
                    digest.update(b"," + text.encode())
                    continue
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "place").mapInArrow(run, "node string, ends_sha256 string")
