"""Remove passages that also occur in an earlier document, by blockwise suffix sorting.

A text has far more suffixes than can be shuffled, so the work is cut down without losing a match:

1. Of every ``length`` bytes, the position with the smallest hash of its next GRAM bytes is an anchor. Equal
   strings have their anchors in the same places. Anchors are compared by that hash and by a hash of their
   surroundings, which holds every string of ``length`` bytes that the anchor stands for. Surroundings that an
   earlier document has too are repeated as a whole; anchors that no other document has are dropped.
2. What is left are the edges of repeated passages. Their surroundings are sent, as text, to one bucket for each
   anchor hash, and the suffixes of one bucket at a time are sorted. Positions whose number modulo 3 is 1 or 2
   form a difference cover; their ranks are computed first and settle all ties beyond a suffix's next bytes.
   Neighbours in this order that share ``length`` bytes are the repeats.
   A gram that very many anchors share, such as that of a line in every third document, would fill one bucket.
   The strings around its anchors are dealt by their own hashes instead, each once for a block of documents, and
   come back with the first document that has them.
3. The repeated strings go back to their documents, which drop every byte that one of them covers.

Tasks hold one block of documents or one bucket, packed in arrays; their number grows with the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, with_columns

GRAM = 20
#: Bytes of text in a block of documents; a bucket holds the anchors of about as much.
BLOCK_BYTES = 6_000_000
#: Anchors with the same gram, from which on their strings are compared one by one instead of in one bucket.
MANY = 1000
#: Bytes that are hashed at a time.
STEP = 1_000_000
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
NONE = np.uint64(2**64 - 1)
#: A place in a document: its id, a hash that tells rows with the same id apart, and the byte in its text.
PLACE = [("doc", "<i8"), ("tag", "<i4"), ("at", "<i4")]
ANCHOR = [*PLACE, ("gram", "<u4"), ("around", "<u8")]
#: ``starts`` has a bit for each string around an anchor that is repeated; none: still to be compared.
MARK = [*PLACE, ("starts", "<u8")]
#: Instead of ``starts``: still to be compared, and very many anchors have the same gram.
COMMON = np.uint64(2**63)
#: Two hashes of a string, the first document that has it, and the block that asks for it.
STRING = [("one", "<u8"), ("two", "<u4"), ("doc", "<i8"), ("block", "<i4")]


#: Columns that grow slowly, or stay the same, from row to row where rows are in the order of their documents.
STEPS = ("doc", "tag")


def pack(columns: dict, where=slice(None)) -> bytes:
    """The columns compressed. Numbers are written byte by byte, documents as the step from the row before."""
    parts = []
    for name, column in columns.items():
        column = np.ascontiguousarray(column[where])
        if name in STEPS:
            column = np.diff(column, prepend=column.dtype.type(0))
        parts.append((column.view(np.uint8).reshape(len(column), -1).T if column.ndim == 1 and len(column) else column).tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack(blobs: pa.ChunkedArray, kinds: list) -> dict:
    """The columns of all packed blobs, joined."""
    parts = {name: [np.empty(0, kind)] for name, kind in kinds}
    width = sum(np.dtype(kind).itemsize for _, kind in kinds)
    for blob in blobs:
        if blob.is_valid:
            data = zstandard.decompress(blob.as_py())
            count, at = len(data) // width, 0
            for name, kind in kinds:
                size = np.dtype(kind).itemsize
                column = np.frombuffer(data, np.uint8, count * size, at)
                if np.dtype(kind).shape:
                    column = column.reshape(count, size)
                else:
                    column = np.ascontiguousarray(column.reshape(size, count).T).view(kind).ravel()
                parts[name].append(np.cumsum(column, dtype=column.dtype) if name in STEPS else column)
                at += count * size
    return {name: np.concatenate(part) for name, part in parts.items()}


def dealt(columns: dict, to: np.ndarray, name: str) -> pa.Table:
    """One row for each target: its number and its packed rows."""
    order = np.argsort(to, kind="stable")
    targets, first = np.unique(to[order], return_index=True)
    ends = [*first[1:], len(order)]
    return pa.table({name: pa.array(targets, pa.int32()), "packed": pa.array(
        [pack(columns, order[a:b]) for a, b in zip(first, ends)], pa.binary())})


def joined(packed: pa.Table, strings: pa.Table) -> pa.Table:
    """Both tables in one; the packed rows of the second are in a column of their own."""
    return pa.concat_tables([packed, strings.rename_columns([strings.column_names[0], "strings"])], promote_options="default")


def padded(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes plus one of all texts with ``length`` zeros around each; where each text starts; its size."""
    offsets = np.frombuffer(texts.buffers()[1], "<i4", len(texts) + 1, 4 * texts.offset).astype(np.int64)
    sizes, gaps = np.diff(offsets), length * np.arange(1, len(texts) + 1)
    values = np.zeros(offsets[-1] - offsets[0] + length * (len(texts) + 1), np.uint16)
    if offsets[-1] > offsets[0]:
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        values[np.arange(len(data)) + np.repeat(gaps, sizes)] = data.astype(np.uint16) + 1
    return values, offsets[:-1] - offsets[0] + gaps, sizes


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors in padded texts, with hashes of their grams and of their surroundings."""
    found = []
    for begin in range(0, len(values), STEP):
        low = max(0, begin - 2 * length)
        part = values[low:begin + STEP + 2 * length].astype(np.uint64)
        hashes, power, span = part, np.array([BASE]), 1  # as arrays, numbers wrap around silently
        four = None
        while span < 16:  # hashes of 2, 4, 8 and 16 bytes
            hashes = hashes[:-span] * power + hashes[span:]
            power, span = power * power, 2 * span
            if span == 4:
                four, shift = hashes, power
        gram = hashes[:len(four) - 16] * shift + four[16:]
        gram = (gram ^ gram >> np.uint64(31)) * MIX
        gram ^= gram >> np.uint64(29)
        empty = np.concatenate([[0], np.cumsum(part == 0)])
        gram[empty[GRAM:GRAM + len(gram)] > empty[:len(gram)]] = NONE  # reaches beyond a text
        width = length - GRAM + 1
        if len(gram) < width:
            continue
        edge = np.zeros(width - 1, np.uint64)
        highest = slide(np.concatenate([edge, slide(gram, width, np.minimum), edge]), width, np.maximum)
        at = np.flatnonzero((gram == highest) & (gram != NONE))
        at = at[(at >= begin - low) & (at < begin - low + STEP)]
        around = np.zeros(len(at), np.uint64)
        for step in [*range(GRAM - length, length - 16, 16), length - 16]:
            around = (around ^ around >> np.uint64(32)) * MIX + hashes[at + step]
        found.append((at + low, gram[at], around))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, int),) + (np.empty(0, np.uint64),) * 2


def starts_of(column: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(column), bool)
    new[1:] = column[1:] != column[:-1]
    for other in others:
        new[1:] |= other[1:] != other[:-1]
    return np.flatnonzero(new)


def split_repeats(found: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort anchors by gram, surroundings and document.

    Returns the order, and in that order: whether an earlier document has the same surroundings, and whether
    another document has the same gram in other surroundings.
    """
    order = np.lexsort((found["doc"], found["around"], found["gram"]))
    gram, around, doc = (found[c][order] for c in ("gram", "around", "doc"))
    if not len(order):
        return order, np.empty(0, bool), np.empty(0, bool)
    same, grams = starts_of(gram, around), starts_of(gram)
    later = doc > np.repeat(doc[same], np.diff([*same, len(doc)]))
    kinds = np.add.reduceat(np.isin(np.arange(len(doc)), same), grams)
    shared = (kinds > 1) & (np.minimum.reduceat(doc, grams) < np.maximum.reduceat(doc, grams))
    return order, later, np.repeat(shared, np.diff([*grams, len(doc)]))


def beyond(gram: np.ndarray, count: int) -> np.ndarray:
    """Which places of a sorted column have ``count`` equal ones before them."""
    first = starts_of(gram)
    return np.arange(len(gram)) - np.repeat(first, np.diff([*first, len(gram)])) >= count


def first_docs(strings: dict) -> tuple[dict, np.ndarray]:
    """Strings sorted by their hashes and documents, and for each the first document that has it."""
    order = np.lexsort((strings["doc"], strings["two"], strings["one"]))
    strings = {name: column[order] for name, column in strings.items()}
    first = starts_of(strings["one"], strings["two"])
    return strings, np.repeat(strings["doc"][first], np.diff([*first, len(order)]))


def tied(at: np.ndarray, group: np.ndarray, keys, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by one key after the other, and go on only with those that still tie with another document's.

    ``keys`` are functions from positions to the next part of the suffixes there; ``doc`` is indexed by position.
    Returns the positions that tie in all keys, in order, and the number of their tie.
    """
    for key in keys:
        values = key(at)
        order = np.lexsort((values, group))
        at, values, group = at[order], values[order], group[order]
        first = starts_of(group, values)
        if not len(at):
            break
        sizes = np.diff([*first, len(at)])
        shared = np.repeat(np.minimum.reduceat(doc[at], first) < np.maximum.reduceat(doc[at], first), sizes)
        at, group = at[shared], np.repeat(np.arange(len(first)), sizes)[shared]
    return at, group


def repeated_starts(context: np.ndarray, doc: np.ndarray, inside: np.ndarray, length: int) -> np.ndarray:
    """For each row and each start in it, whether an earlier document has the same ``length`` bytes there.

    ``inside`` says which starts are strings of one document. Equal strings start at the same place of their
    rows, as both rows were cut around the anchor. Starts that are 1 or 2 modulo 3 are the difference cover: they
    are sorted first, by all but their last byte, and keep their rank. A long tie of any other two suffixes is
    then settled by their first byte and the ranks after it.
    """
    width = context.shape[1] + 8
    text = np.pad(context, ((0, 0), (0, 8))).ravel()
    words = text.astype(np.uint64)
    for span in (1, 2, 4):  # the next 8 bytes at every position, as a number
        words[:-span] = words[:-span] << np.uint64(8 * span) | words[span:]
    owner = np.repeat(doc, width)
    starts = np.arange(inside.shape[1] + 1)
    cover, others = ((np.arange(len(context))[:, None] * width + chosen).ravel() for chosen in (
        starts[starts % 3 > 0], starts[:-1][starts[:-1] % 3 == 0]))
    steps = [*range(0, length - 9, 8), length - 9]
    cover, group = tied(cover, np.zeros(len(cover), np.int64), [lambda at, step=step: words[at + step] for step in steps], owner)
    ranks = np.zeros(len(text) + 1, np.int64)
    ranks[cover] = group + 1
    del words
    others = others[ranks[others + 1] > 0]
    result = np.zeros((len(context), width), bool)
    real = np.zeros((len(context), width), bool)
    real[:, :inside.shape[1]] = inside
    real, flat = real.ravel(), result.ravel()
    for at, group, key in ((cover, group, lambda at: text[at + length - 1]), (others, ranks[others + 1], lambda at: text[at])):
        at, group = tied(at[real[at]], group[real[at]], [key], owner)
        if len(at):
            first = starts_of(group)
            flat[at] = owner[at] > np.repeat(np.minimum.reduceat(owner[at], first), np.diff([*first, len(at)]))
    return result[:, :inside.shape[1]]


class Block:
    """The documents of one block, equal rows once, and the way from marks to their texts."""

    def __init__(self, rows: pa.Table, length: int):
        doc, tag = (rows.column(c).to_numpy() for c in ("_doc", "_tag"))
        self.docs = np.unique(doc)
        self.keys, first, self.rows = np.unique(self.key(doc, tag), return_index=True, return_inverse=True)
        self.texts = rows.column("_text").combine_chunks().take(pa.array(first))
        if isinstance(self.texts, pa.ChunkedArray):
            self.texts = self.texts.combine_chunks()
        self.values, self.starts, self.sizes = padded(self.texts, length)

    def key(self, doc: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.docs, doc) << 32 | tag.astype(np.int64) & 0xFFFFFFFF

    def texts_of(self, marks: dict) -> np.ndarray:
        return np.searchsorted(self.keys, self.key(marks["doc"], marks["tag"]))

    def strings(self, marks: dict, length: int) -> dict:
        """The strings around the marked anchors that lie inside their text: place in ``values``, hashes, document."""
        text = self.texts_of(marks)
        at, low = self.starts[text] + marks["at"], self.starts[text]
        change = np.zeros(len(self.values) + 1, np.int32)
        np.add.at(change, np.maximum(at - length + GRAM, low), 1)
        np.add.at(change, np.minimum(at, low + self.sizes[text] - length) + 1, -1)
        at = np.flatnonzero(np.cumsum(change) > 0)
        one, two = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        for step in range(length):
            value = self.values[at + step]
            one, two = one * BASE + value, two * MIX + value
        return {"at": at, "one": one, "two": (two >> np.uint64(32)).astype(np.uint32),
                "doc": self.docs[self.keys >> 32][np.searchsorted(self.starts, at, side="right") - 1]}


def without_repeats(documents: DataFrame, length: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Overlaps count, and strings are judged on the input, not on what is left. Returns one row per input row:
    ``doc_id``, the columns named in ``carry``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes). A null text is an empty one. A row without a ``doc_id`` is earlier than none
    and later than none, so it stays whole. Rows with the same id never remove each other's text. ``length`` can be
    36 to 51.
    """
    if not 36 <= length <= 51:
        raise ValueError("length must be from 36 to 51")
    before = length - GRAM
    every = np.uint64((1 << before + 1) - 1)
    rows = documents.select(
        F.col("doc_id").cast("long"), *carry,
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_doc"), F.hash("doc_id", "text").alias("_tag"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    placed = rows.withColumn("_block", F.pmod("_tag", F.lit(blocks)))

    def sent(found):
        """Anchors to compare elsewhere, and marks for those whose surroundings an earlier row here has."""
        found = {name: np.concatenate([f[name] for f in found]) for name, _ in ANCHOR}
        order, later, _ = split_repeats(found)
        found = {name: column[order] for name, column in found.items()}
        rest = {name: column[~later] for name, column in found.items()}
        common = beyond(rest["gram"], MANY)  # the others are enough to tell that the gram is common
        marks = {name: np.concatenate([found[name][later], rest[name][common]]) for name, _ in PLACE} | {
            "starts": np.repeat([every, COMMON], [later.sum(), common.sum()])}
        rest = {name: column[~common] for name, column in rest.items()}
        by_place = np.lexsort((rest["at"], rest["tag"], rest["doc"]))  # neighbours in a document pack well
        rest = {name: column[by_place] for name, column in rest.items()}
        anchors_out = dealt(rest, rest["gram"] % blocks, "part")
        marks_out = dealt(marks, marks["tag"] % blocks, "part")
        for table, is_mark in ((anchors_out, False), (marks_out, True)):
            yield from table.append_column("is_mark", pa.array([is_mark] * len(table), pa.bool_())).to_batches()

    def find(batches):
        found, held = [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // STEP, prepend=0, append=-1))
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(begin, end - begin)
                values, starts, _ = padded(part.column("_text"), length)
                at, gram, around = anchors(values, length)
                text = np.searchsorted(starts, at, side="right") - 1
                doc, tag = (part.column(c).to_numpy()[text] for c in ("_doc", "_tag"))
                found.append({"doc": doc, "tag": tag, "at": (at - starts[text]).astype(np.int32),
                              "gram": (gram >> np.uint64(32)).astype(np.uint32), "around": around})
                held += len(at)
                if held > STEP:
                    yield from sent(found)
                    found, held = [], 0
        if held:
            yield from sent(found)

    def compare(table):
        marked = table.column("is_mark").to_numpy()
        marks = unpack(table.filter(pa.array(marked)).column("packed"), MARK)
        found = unpack(table.filter(pa.array(~marked)).column("packed"), ANCHOR)
        order, later, shared = split_repeats(found)
        gram = found["gram"][order]
        common = np.isin(gram, gram[beyond(gram, MANY - 1)])
        chosen = later | shared | common
        marks = {name: np.concatenate([marks[name], found[name][order][chosen]]) for name, _ in PLACE} | {
            "starts": np.concatenate([marks["starts"], np.select(
                [later[chosen], common[chosen]], [every, COMMON], np.uint64(0))])}
        return dealt(marks, marks["tag"] % blocks, "_block")

    def cut(texts, marks):
        """The surroundings of the anchors still to be compared, as text, and the strings around common ones."""
        marks = unpack(marks.column("packed"), MARK)
        common, marks = [{name: column[marks["starts"] == kind] for name, column in marks.items()} for kind in (COMMON, 0)]
        if not len(marks["doc"]) and not len(common["doc"]):
            return pa.table({name: pa.array([], kind) for name, kind in (("part", pa.int32()), ("packed", pa.binary()), ("strings", pa.binary()))})
        block = Block(texts, length)
        strings, _ = first_docs(block.strings(common, length))
        once = starts_of(strings["one"], strings["two"])
        strings["block"] = np.full(len(strings["doc"]), texts.column("_block")[0].as_py(), np.int32)
        strings = {name: strings[name][once] for name, _ in STRING}
        strings = dealt(strings, (strings["one"] >> np.uint64(33)).astype(np.int64) % blocks, "part")
        text = block.texts_of(marks)
        around = block.values[(block.starts[text] + marks["at"] - before)[:, None] + np.arange(before + length)]
        gram = around[:, before:before + GRAM].astype(np.uint64)
        part = (gram * BASE ** np.arange(1, GRAM + 1, dtype=np.uint64)).sum(axis=1) * MIX >> np.uint64(33)
        columns = {name: marks[name] for name, _ in PLACE} | {
            "size": block.sizes[text].astype(np.int32), "around": (np.maximum(around, 1) - 1).astype(np.uint8)}
        return joined(dealt(columns, part.astype(np.int64) % blocks, "part"), strings)

    def sort(table):
        found = unpack(table.column("packed"), [*PLACE, ("size", "<i4"), ("around", f"({before + length},)u1")])
        begin = found["at"][:, None] - before + np.arange(before + 1)
        inside = (begin >= 0) & (begin + length <= found["size"][:, None])
        repeated = repeated_starts(found["around"], found["doc"], inside, length)
        starts = (repeated.astype(np.uint32) << np.arange(before + 1, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)
        marks = {name: found[name][starts > 0] for name, _ in PLACE} | {"starts": starts[starts > 0].astype(np.uint64)}
        strings, first = first_docs(unpack(table.column("strings"), STRING))
        later = strings["doc"] > first
        strings = {name: column[later] for name, column in (strings | {"doc": first}).items()}
        return joined(dealt(marks, marks["tag"] % blocks, "_block"), dealt(strings, strings["block"], "_block"))

    names = ["doc_id", *carry]

    def remove(texts, marks):
        known, marks = unpack(marks.column("strings"), STRING), unpack(marks.column("packed"), MARK)
        common, marks = [{name: column[(marks["starts"] == COMMON) == is_common] for name, column in marks.items()} for is_common in (True, False)]
        block = Block(texts, length)
        change = np.zeros(len(block.values) + 1, np.int32)
        text = block.texts_of(marks) if len(marks["doc"]) else np.empty(0, np.int64)
        at = block.starts[text] + marks["at"]
        low, high = block.starts[text], block.starts[text] + block.sizes[text]
        full = marks["starts"] == every
        np.add.at(change, np.maximum(at - before, low)[full], 1)
        np.add.at(change, np.minimum(at + length, high)[full], -1)
        row, start = np.nonzero(marks["starts"][~full][:, None] >> np.arange(before + 1, dtype=np.uint32) & 1)
        np.add.at(change, at[~full][row] - before + start, 1)
        np.add.at(change, at[~full][row] - before + start + length, -1)
        if len(common["doc"]):
            known["at"] = np.full(len(known["doc"]), -1)
            strings, first = first_docs({name: np.concatenate([column, known[name]]) for name, column in block.strings(common, length).items()})
            at = strings["at"][(strings["at"] >= 0) & (strings["doc"] > first)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
        covered = np.cumsum(change[:-1]) > 0
        ends = np.concatenate([[0], np.cumsum(covered)]), np.concatenate([[0], np.cumsum(covered & ~np.roll(covered, 1))])
        removed, spans = (e[block.starts + block.sizes] - e[block.starts] for e in ends)
        data = (block.values[(block.values > 0) & ~covered] - 1).astype(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(block.sizes - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(block.sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pa.table([texts.column(n) for n in names] + [pa.array(c[block.rows], pa.int64()) for c in (
            block.sizes, removed, spans)] + [kept.take(pa.array(block.rows))], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    marks = stored(placed.where(F.col("doc_id").isNotNull() & (F.octet_length("_text") >= length)).select("_text", "_doc", "_tag")
                   .mapInArrow(find, "part int, packed binary, is_mark boolean")
                   .groupBy("part").applyInArrow(compare, "_block int, packed binary"), "repeated-anchors")
    blocks_of_text = placed.groupBy("_block")
    edges = (blocks_of_text.cogroup(marks.groupBy("_block")).applyInArrow(cut, "part int, packed binary, strings binary")
             .groupBy("part").applyInArrow(sort, "_block int, packed binary, strings binary"))
    return (blocks_of_text.cogroup(marks.unionByName(edges, allowMissingColumns=True).groupBy("_block"))
            .applyInArrow(remove, with_columns(placed.select(names), "n_bytes long, n_removed long, n_spans long, kept binary")))
