"""SimHash groups equal a brute-force comparison of all fingerprints, on made-up texts."""

import random
import re

import numpy as np
import xxhash

from dbfleet.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, bits):
    """Smallest index reachable from each value by steps of few differing bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_equals_brute_force(docs):
    pick = random.Random(3)
    texts = [None, "", " \t", "One", "one two", "É x y", "a " * 5000]
    for _ in range(12):
        words = [f"w{pick.randrange(50)}" for _ in range(pick.randrange(3, 200))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "New"
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs(rows)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert got == {i: pair for i, pair in enumerate(zip(prints, components(prints, 2)))}
    assert len({c for _, c in got.values()}) < len(texts) - 10


def test_tree_search_is_exact():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 2**63, 1500, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (1500, 2), dtype=np.uint64)
    points = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1]]))
    tree = simhash.grow(points, 300, pick)
    near = {(a, b) for i, a in enumerate(points) for b in points[i + 1:][np.bitwise_count(points[i + 1:] ^ a) <= 2]}
    shards = [set(part.tolist()) for _, part in simhash.routed(tree, points, 1)]
    assert len(shards) > 8 and all(any(a in s and b in s for s in shards) for a, b in near)
    label = dict(zip(points.tolist(), points.tolist()))
    for _ in range(20):
        for a, b in zip(*simhash.linked(points, 2)):
            label[int(a)] = label[int(b)] = min(label[int(a)], label[int(b)])
    assert all(label[int(a)] == label[int(b)] for a, b in near)


def test_odd_rows(docs):
    rows = simhash.near_duplicates(docs([(None, "x"), (None, "x"), (4, ""), (2, None), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (2, 2), (2, 2), (4, 2)]
    assert simhash.near_duplicates(docs([])).count() == 0
