"""Language of each document, by a linear-chain conditional random field over its words.

Every word of a text gets a language. A word's own evidence comes from its affixes, letter n-grams and a lexicon
of frequent words; learned transitions say how likely the language changes from one word to the next, so a text
may switch between languages. Forward-backward gives each word's probabilities, and a document gets the language
with the largest share of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, with_columns

#: Training bounds: distinct texts per language, runs of words taken evenly from each text, and words in a run.
TEXTS, RUNS, RUN_WORDS = 150, 4, 50
STEPS, RATE, DECAY = 40, 0.1, 1e-4
#: Words that are labelled at a time, new words that are looked at together, words remembered, and texts read together.
AT_ONCE, NEW_WORDS, REMEMBERED, READ = 500_000, 20_000, 1_000_000, 2_000
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> Iterator[str]:
    """Evidence that a word carries: itself, its affixes and all its letter n-grams, however long it is."""
    yield from ("", f"={word}", *(f"<{word[:n]}" for n in (1, 2, 3, 4)), *(f">{word[-n:]}" for n in (1, 2, 3, 4)))
    framed = f"^{word}$"
    yield from (framed[i:i + n] for n in (2, 3) for i in range(len(framed) - n + 1))


def indexed(words: list[str], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weights that each word uses, one word after the other, and where each word's rows begin."""
    rows, begins = [], []
    for word in words:
        begins.append(len(rows))
        rows += [known[f] for f in features(word) if f in known]
    return np.array(rows, np.int64), np.array(begins, np.int64)


def marginals(evidence: np.ndarray, sizes: np.ndarray, change: np.ndarray, pairs: np.ndarray | None = None):
    """Forward-backward over many word sequences at once.

    ``evidence`` has a row of language scores for each word, sequence after sequence. Returns the probability of
    each language for each word; expected counts of language changes are added to ``pairs`` if given.
    """
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    step = np.arange(len(evidence)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    active = np.bincount(step)  # sequences that have a word at each step
    place = np.repeat(rank, sizes) + (np.cumsum(active) - active)[step]
    ahead = np.empty_like(evidence)
    ahead[place] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    own, jump = ahead.copy(), np.exp(change)
    ends = np.cumsum(active)
    for t, (end, count) in enumerate(zip(ends, active)):
        now = ahead[end - count:end]
        if t:
            now *= ahead[end - count - active[t - 1]:end - count][:count] @ jump
        now /= now.sum(axis=1, keepdims=True)
    after = np.ones((active[0], evidence.shape[1]), evidence.dtype)
    for t in range(len(active) - 1, -1, -1):
        end, count = ends[t], active[t]
        now = ahead[end - count:end]
        if t:
            back = own[end - count:end] * after[:count]
            if pairs is not None:
                before = ahead[end - count - active[t - 1]:end - count][:count]
                pairs += jump * ((before / ((before @ jump) * back).sum(axis=1, keepdims=True)).T @ back)
        now *= after[:count]
        now /= now.sum(axis=1, keepdims=True)
        if t:
            back = back @ jump.T
            after[:count] = back / back.sum(axis=1, keepdims=True)
    return ahead[place]


class LanguageModel:
    """Weights of the field: ``known`` features, a row of ``weights`` for each, and language ``change`` scores."""

    def __init__(self, languages: list[str], runs: list[tuple[str, list[str]]]):
        """Learn from (language, words) runs, joined in pairs so that languages change inside a sequence."""
        self.languages = languages
        runs = [runs[i] for i in np.random.default_rng(0).permutation(len(runs))]
        words = [w for _, run in runs for w in run]
        target = np.repeat([languages.index(language) for language, _ in runs], [len(run) for _, run in runs])
        sizes = np.array([sum(len(run) for _, run in runs[i:i + 2]) for i in range(0, len(runs), 2)])
        counts = Counter(words)
        seen = Counter(f for word in counts for f in features(word))
        self.known = {f: i for i, f in enumerate(f for f in seen if seen[f] > 1 or f[:1] == "=" and counts[f[1:]] > 2)}
        distinct = {word: i for i, word in enumerate(counts)}
        which = np.array([distinct[w] for w in words])
        rows, begins = indexed(list(distinct), self.known)
        owner = np.repeat(np.arange(len(begins)), np.diff([*begins, len(rows)]))
        truth = np.eye(len(languages))[target]
        inner = np.ones(len(words), bool)
        inner[np.cumsum(sizes)[:-1]] = inner[0] = False  # words that follow another
        changes = np.zeros((len(languages),) * 2)
        np.add.at(changes, (target[:-1][inner[1:]], target[1:][inner[1:]]), 1)
        values = [np.zeros((len(self.known), len(languages))), np.zeros_like(changes)]
        slope, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, STEPS + 1):  # gradient steps of the likelihood, scaled by their own size (Adam)
            pairs = np.zeros_like(changes)
            miss = truth - marginals(np.add.reduceat(values[0][rows], begins)[which], sizes, values[1], pairs)
            by_word = np.stack([np.bincount(which, m, len(distinct)) for m in miss.T], axis=1)
            by_row = np.stack([np.bincount(rows, m, len(self.known)) for m in by_word[owner].T], axis=1)
            for value, rise, m, v in zip(values, (by_row, changes - pairs), slope, square):
                rise = rise / len(words) - DECAY * value
                m += 0.1 * (rise - m)
                v += 0.01 * (rise**2 - v)
                value += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        self.weights, self.change = values[0].astype(np.float32), values[1].astype(np.float32)
        #: Words met while labelling, and their evidence.
        self.numbers: dict[str, int] = {}
        self.evidence = np.empty((0, len(languages)), np.float32)
        self.letterless = np.empty(0, np.int32)

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of each text as rows of ``evidence``; words that are new get their row."""
        if len(self.evidence) > REMEMBERED:
            self.numbers, self.evidence, self.letterless = {}, self.evidence[:0], self.letterless[:0]
        numbers = self.numbers
        found = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall((text or "").lower())], np.int32)
                 for text in texts]
        new = list(islice(numbers, len(self.evidence), None))
        for start in range(0, len(new), NEW_WORDS):
            rows, begins = indexed(new[start:start + NEW_WORDS], self.known)
            self.evidence = np.concatenate([self.evidence, np.add.reduceat(self.weights[rows], begins)])
        # Numerals such as Roman or vulgar fractions pass for words; without any letter they are none.
        if letterless := [numbers[w] for w in new if not w.isalpha() and not any(map(str.isalpha, w))]:
            self.letterless = np.append(self.letterless, letterless)
        return [f[~np.isin(f, self.letterless)] for f in found] if len(self.letterless) else found

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """The expected share of each language in the words of each text; zeros for a text without letters."""
        found = self.read(texts)
        result = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(f) for f in found])
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 0]
        if not len(order):
            return result
        for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // AT_ONCE)) + 1):
            each = marginals(self.evidence[np.concatenate([found[i] for i in part])], sizes[part], self.change)
            result[part] = np.add.reduceat(each, np.cumsum(sizes[part]) - sizes[part]) / sizes[part][:, None]
        return result


def learn_languages(documents: DataFrame, texts: int = TEXTS) -> LanguageModel | None:
    """Fit a model on at most ``texts`` distinct texts of each language in column ``lang``.

    Rows without a language or without letters teach nothing; without any other rows there is no model.
    """
    labelled = documents.select("lang", "text", F.xxhash64("text").alias("key")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = stored(labelled.select("lang", "key").distinct(), "language-keys")
    # Keys are evenly spread numbers, so a share of their range holds about as many texts as wanted, without a sort.
    counts = keys.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    low = F.shiftrightunsigned("key", 1) / F.lit(2.0**63) <= F.lit(2 * texts + 20) / F.col("n")
    numbered = keys.join(F.broadcast(counts), "lang").where(low).withColumn(
        "place", F.expr("row_number() over (partition by lang order by shiftrightunsigned(key, 1), key)"))
    chosen = stored(numbered.where(F.col("place") <= texts).select("lang", "key"), "language-sample")

    def cut(batches):
        for batch in batches:
            langs, keys, runs = [], [], []
            for lang, key, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "key", "text"))):
                words = WORD.findall(text.lower())
                for n in range(min(RUNS, len(words) // RUN_WORDS + 1)):
                    at = n * max(0, len(words) - RUN_WORDS) // max(1, RUNS - 1)
                    langs.append(lang), keys.append(key), runs.append(" ".join(words[at:at + RUN_WORDS]))
            yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "key": pa.array(keys, pa.int64()),
                                              "run": pa.array(runs, pa.string())})

    runs = (labelled.join(F.broadcast(chosen), ["lang", "key"], "left_semi").mapInArrow(cut, "lang string, key long, run string")
            .distinct().orderBy("lang", "key", "run").collect())
    runs = [(r.lang, r.run.split()) for r in runs if r.run]
    return LanguageModel(sorted({lang for lang, _ in runs}), runs) if runs else None


def identify(documents: DataFrame, model: LanguageModel | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Label every whole text.

    Returns one row per input row: ``doc_id``, the columns named in ``carry``, ``lang_pred`` (the language with the largest share of the words, the
    first by name in a tie) and ``score`` (that share, 0 to 1). Null and empty texts, texts without a letter, and
    all texts if there is no model get ``und`` and score 0. Other columns are ignored.
    """

    def label(batches):
        for batch in batches:
            texts = batch.column("text")
            shares = np.concatenate([model.shares(texts.slice(start, READ).to_pylist()) for start in range(0, len(texts), READ)]
                                    ) if model and len(texts) else np.zeros((len(texts), 1))
            best = [(model.languages[s.argmax()], min(1.0, float(s.max()))) if s.any() else (UNKNOWN, 0.0) for s in shares]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array([b[0] for b in best], pa.string()),
                 pa.array([b[1] for b in best], pa.float64())], [*names, "lang_pred", "score"])

    names = ["doc_id", *carry]
    rows = documents.select(F.col("doc_id").cast("long"), "text", *(c for c in carry if c != "text"))
    return rows.mapInArrow(label, with_columns(rows.select(names), "lang_pred string, score double"))
