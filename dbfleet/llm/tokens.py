"""Byte-pair encoding and decoding with a given tokenizer file.

A text is normalised (NFC, lower case) and cut into words, digits and runs of
signs. Each word starts as a doubly linked list of byte symbols. A priority queue holds the merges that
neighbouring symbols allow, lowest rank first and leftmost first within a rank; entries whose symbols have
changed since are skipped. Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from array import array

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

TOKEN_COLUMNS = "doc_id long, token_ids binary, n_tokens long, decoded string"
#: Memory for the words that a task remembers, and about what an entry takes besides its characters and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 64 << 20, 200


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Remembered(dict):
    """A dict that computes missing values, and starts anew when they take too much memory."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.taken = 0

    def __missing__(self, key):
        value = self.compute(key)
        self.taken += ENTRY_BYTES + len(key) + len(value)
        if self.taken > REMEMBERED_BYTES:
            self.clear()
            self.taken = ENTRY_BYTES + len(key) + len(value)
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder for a word-level BPE vocabulary with a word-end suffix."""

    def __init__(self, settings: dict):
        model = settings["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = len(vocab)
        self.inner = [vocab[s] for s in byte_symbols()]
        self.last = [vocab[s + suffix] for s in byte_symbols()]
        #: Rank and merged symbol of each pair of symbols; the pair (a, b) has the key a * size + b.
        self.merges = {vocab[a] * self.size + vocab[b]: (rank, vocab[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.special).items()}
        cut = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(cut["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = Remembered(self.word)
        self.chunks = Remembered(lambda chunk: b"".join(map(self.words.__getitem__, self.pattern.findall(chunk))))

    def word(self, word: str) -> bytes:
        """The ids of one word, packed as little-endian unsigned 32-bit integers."""
        data = word.encode("utf-8")
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        count, size, merges = len(symbols), self.size, self.merges
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = [merges[pair][0] * count + i for i, pair in
                 enumerate(a * size + b for a, b in zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            rank, left = divmod(heapq.heappop(queue), count)
            right = after[left]
            if right >= count or symbols[left] < 0:
                continue
            found = merges.get(symbols[left] * size + symbols[right])
            if found is None or found[0] != rank:
                continue  # one of the two symbols has been merged since
            symbols[left], symbols[right] = found[1], -1
            following = after[left] = after[right]
            if following < count:
                before[following] = left
                new = merges.get(found[1] * size + symbols[following])
                if new:
                    heapq.heappush(queue, new[0] * count + left)
            previous = before[left]
            if previous >= 0:
                new = merges.get(symbols[previous] * size + found[1])
                if new:
                    heapq.heappush(queue, new[0] * count + previous)
        return array("I", [s for s in symbols if s >= 0]).tobytes()

    def plain(self, text: str) -> bytes:
        # A capital sigma always becomes the middle form, as each character is lower-cased by itself.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word holds a space or a line feed, so the pieces between them can be encoded and remembered alone.
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        if self.specials is None or not self.specials.search(text):
            return self.plain(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self.plain(part)
                        for part in self.specials.split(text))

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, array("I", packed)))


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``n_tokens`` and ``decoded``. A null or empty text has no tokens and decodes to an empty string. Repeated
    rows stay repeated, a null ``doc_id`` stays null, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)

    def encode(batches):
        bpe = WordBpe(settings)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                         pa.array(map(bpe.decode, ids), pa.string())], ["doc_id", "token_ids", "n_tokens", "decoded"])
        finally:  # the encoder and its memories refer to each other, and a worker goes on to other tasks
            bpe.words.clear()
            bpe.chunks.clear()

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, TOKEN_COLUMNS)
