"""Shards of made-up documents fit their limit, split only where needed and keep every row."""

import random
from collections import Counter, defaultdict

from dbfleet.llm import sharding


def test_shards_fit_and_split_only_large_buckets(docs):
    pick = random.Random(1)
    rows = [(i, "x" * pick.randrange(0, 100)) for i in range(2000)] + [(None, None), (5000, "y" * 3000), (5001, "")]
    rows += [(6000, "z" * 90)] * 100
    got = sharding.assign_shards(docs(rows), 1000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len(t or "")) for i, t in rows)
    sizes, members = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.n_bytes
        members[r.shard].append(r)
    assert all(r.shard_bytes == sizes[r.shard] for r in got)
    assert all(size <= 1000 or len([m for m in members[s] if m.n_bytes]) == 1 for s, size in sizes.items())
    bits = {s.split("-")[0] for s in sizes}
    for s in bits:
        assert not any(s != other and other.startswith(s) for other in bits)
        if s:  # the bucket that this one was split from was too large
            assert sum(size for other, size in sizes.items() if other.startswith(s[:-1])) > 1000
    assert len({len(s) for s in bits}) > 1


def test_one_shard_and_no_rows(docs):
    assert {r.shard for r in sharding.assign_shards(docs([(1, "a"), (2, "b")]), 10).collect()} == {""}
    assert sharding.assign_shards(docs([]), 10).count() == 0


def test_written_shards_hold_all_rows(spark, docs, scratch):
    table = docs([(i, "word " * i) for i in range(30)], n_chars="1")
    sharding.write_shards(table, 500, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("shard").distinct().count() > 3
    assert sorted(back.select(table.columns).collect()) == sorted(table.collect())
