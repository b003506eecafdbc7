"""Licence notices in documents, found line by line and in neighbouring lines that a notice is wrapped over.

A logistic regression over word bigrams and trigrams, kept sparse by an L1 penalty, gives each paragraph a licence
family or "unknown". It is trained here, on variations of the notices below and on ordinary paragraphs of the
corpus. Its probabilities are calibrated on a part of them that it did not see. A predicted family counts only if
the paragraph also holds most of the words of one of the family's notices, in their order.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Usual wording of licence notices and of the first sentences of licences, by SPDX-style family.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "released under the AGPL-3.0 license",
                 "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache-2.0": ["licensed under the Apache License, Version 2.0", "released under the Apache 2.0 license", "licensed under Apache-2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["licensed under the BSD License", "released under the BSD 3-Clause License", "distributed under the BSD 2-Clause License",
            "use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC-BY": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "licensed under CC BY-NC-SA 4.0"],
    "CC-BY-SA": ["licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "text is available under the Creative Commons Attribution-ShareAlike License"],
    "CC0-1.0": ["released under CC0 1.0", "dedicated to the public domain under CC0", "CC0 1.0 Universal Public Domain Dedication"],
    "GPL": ["licensed under the GNU General Public License, version 3", "licensed under the GNU General Public License, version 2",
            "released under the GPL-3.0 license", "released under the GPLv2",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["licensed under the GNU Lesser General Public License, version 3", "released under the LGPL-2.1 license",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["released under the MIT License", "licensed under the MIT License", "distributed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["licensed under the Mozilla Public License, version 2.0", "released under the MPL 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
UNKNOWN = "unknown"
#: Everyday sentences that share words with notices.
OTHERS = ["a driving license is required to drive a car", "the public library is free of charge", "all rights reserved by the club",
          "the general public was not admitted", "version 2.0 of the report was released under pressure", "the software was released in may",
          "he obtained a copy of the letter", "permission to land was granted", "the terms of the treaty were published by the state",
          "the license fee was raised", "apache helicopters were seen", "students of MIT met the public", "creative people and commons"]
#: Training bounds: corpus texts, paragraphs of each, and variations of each notice.
TEXTS, PARAGRAPHS, VARIATIONS = 400, 6, 40
STEPS, SPARSITY = 300, 2e-4
#: Least probability of a family, and least share of a notice's bigrams that the paragraph must hold.
LIKELY, CONFIRMED = 0.5, 0.7


def normal(text: str) -> str:
    """Lower case, without sentence marks; line ends stay."""
    text = text.lower()
    for mark in ',;:()"':
        text = text.replace(mark, " ")
    return (text + "\n").replace(". ", " ").replace(".\n", "\n")


def bigrams(words: list[str]) -> set:
    return set(zip(words, words[1:]))


def grams(words: list[str]) -> set:
    return bigrams(words) | set(zip(words, words[1:], words[2:]))


class LicenseModel:
    """Sparse weights of word n-grams for each family, and the notices to confirm with."""

    def __init__(self, ordinary: list[str]):
        chance = random.Random(3)
        self.families = [*NOTICES, UNKNOWN]
        notices = [(family, normal(n).split()) for family, texts in NOTICES.items() for n in texts]
        self.notices = {family: [bigrams(words) for f, words in notices if f == family] for family in NOTICES}
        self.longest = max(len(words) for _, words in notices)
        ordinary = [normal(text).split() for text in [*ordinary, *OTHERS * 5]]
        ordinary = [w for w in ordinary if not any(self.likeness(w, family) >= CONFIRMED for family in NOTICES)]
        examples = [(UNKNOWN, words) for words in ordinary] + [(UNKNOWN, chance.sample(words, len(words))) for _, words in notices for _ in range(3)]
        for family, words in notices:
            for _ in range(VARIATIONS):  # dropped words, and ordinary words around
                around = chance.choice(ordinary)
                at = chance.randrange(len(around) + 1)
                kept = [w for w in words if chance.random() > 0.03]
                examples.append((family, [*around[max(0, at - 8):at], *kept, *around[at:at + 8]] if chance.random() < 0.6 else words))
        chance.shuffle(examples)
        numbers = {gram: i for i, gram in enumerate(sorted({g for _, words in notices for g in grams(words)}, key=str))}
        x = np.zeros((len(examples), len(numbers)), np.float32)
        for row, (_, words) in enumerate(examples):
            x[row, [numbers[g] for g in grams(words) if g in numbers]] = 1
        y = np.eye(len(self.families), dtype=np.float32)[[self.families.index(f) for f, _ in examples]]
        held = len(x) // 5
        weights, bias = np.zeros((len(numbers), len(self.families)), np.float32), np.zeros(len(self.families), np.float32)
        for _ in range(STEPS):
            miss = (y - self.probabilities(x @ weights + bias))[held:] / (len(x) - held)
            weights += 4 * x[held:].T @ miss
            weights = np.sign(weights) * np.maximum(np.abs(weights) - 4 * SPARSITY, 0)
            bias += 4 * miss.sum(axis=0)
        # Calibration: the sharpness that makes the held-out examples likeliest.
        raw = (x @ weights + bias)[:held]
        loss = {sharp: -np.log((self.probabilities(sharp * raw) * y[:held]).sum(axis=1) + 1e-9).mean() for sharp in np.geomspace(0.3, 10, 30)}
        sharp = min(loss, key=loss.get)
        self.bias = sharp * bias
        self.weights = {gram: sharp * weights[i] for gram, i in numbers.items() if weights[i].any()}
        self.pairs = {gram[:2] for gram in self.weights}

    @staticmethod
    def probabilities(scores: np.ndarray) -> np.ndarray:
        odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def likeness(self, words: list[str], family: str) -> float:
        """The largest share of a notice's bigrams that the words hold."""
        own = bigrams(words)
        return max(len(own & notice) / len(notice) for notice in self.notices[family])

    def classify(self, words: list[str]) -> dict | None:
        """The confirmed licence family of some words."""
        if self.pairs.isdisjoint(zip(words, words[1:])):
            return None
        if known := [self.weights[g] for g in grams(words) if g in self.weights]:
            chances = self.probabilities(self.bias + np.sum(known, axis=0))
            family, chance = self.families[chances.argmax()], float(chances.max())
            if family != UNKNOWN and chance >= LIKELY and (likeness := self.likeness(words, family)) >= CONFIRMED:
                return {"family": family, "probability": chance, "likeness": likeness}
        return None

    def wrapped(self, lines: list[list[str]]) -> dict[int, dict]:
        """Notices that are wrapped over several of the lines, by the number of their first line."""
        found, start = {}, 0
        every = [word for line in lines for word in line]
        if len(lines) < 2 or all(self.likeness(every, family) < CONFIRMED for family in self.notices):
            return found
        while start < len(lines):
            words, end = lines[start], start + 1
            while end < len(lines) and len(words) < len(lines[start]) + self.longest:
                words, end = words + lines[end], end + 1
                if notice := self.classify(words):
                    # Lines before the notice add nothing to its likeness.
                    while (rest := words[len(lines[start]):]) and self.likeness(rest, notice["family"]) >= notice["likeness"]:
                        words, start = rest, start + 1
                    found[start] = self.classify(words) or notice
                    start = end - 1
                    break
            start += 1
        return found

    def scan(self, text: str | None) -> list[dict]:
        """The notices of a text with a confirmed licence family."""
        text = normal(text or "")
        if self.pairs.isdisjoint(zip(words := text.split(), words[1:])):
            return []
        found, begin = {}, 0
        lines = [line.split() for line in text.split("\n")]
        for number, words in enumerate([*lines, []]):
            if notice := self.classify(words):
                found[number] = notice
            if notice or not words:
                found |= {begin + n: wrapped for n, wrapped in self.wrapped(lines[begin:number]).items()}
                begin = number + 1
        return [{"paragraph": number} | found[number] for number in sorted(found)]


def learn_licenses(documents: DataFrame) -> LicenseModel:
    """Fit the model; at most TEXTS distinct texts of the corpus give examples of ordinary paragraphs."""
    keyed = documents.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    chosen = stored(keyed.select("key").distinct().orderBy("key").limit(TEXTS), "license-sample")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) > 0)
    spread = F.filter("lines", lambda line, i: i % F.greatest(F.ceil(F.size("lines") / PARAGRAPHS), F.lit(1)) == 0)
    some = (keyed.join(F.broadcast(chosen), "key", "left_semi").select(lines.alias("lines")).select(F.explode(spread).alias("line"))
            .select(F.array_join(F.slice(F.split("line", " "), 1, 60), " ").alias("line")).distinct().orderBy("line").collect())
    return LicenseModel([r.line for r in some])


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices of every whole text.

    Returns one row per input row: ``doc_id``, ``families`` (sorted, each once) and ``notices`` (number of the
    first line from 0, as ``paragraph``, family, probability and likeness to the closest notice). Null and empty texts have none.
    Repeated rows stay repeated, and other columns are ignored.
    """
    kinds = "array<struct<paragraph: int, family: string, probability: double, likeness: double>>"

    def scan(batches):
        for batch in batches:
            found = pa.array([model.scan(text) for text in batch.column("text").to_pylist()], pa.list_(pa.struct(
                [("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "notices"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, notices {kinds}")
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
