"""Rendezvous shards: movement, weights and gapless slots."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from snapdock.llm.sharding import assign_shards, shard_of


def test_new_shard_only_takes_rows(spark):
    rows = spark.range(20_000).select("id", *(shard_of(F.col("id"), [1.0] * n).alias(f"s{n}") for n in (1, 8, 9)))
    got = rows.collect()
    assert all(r.s9 in (r.s8, 8) and r.s1 == 0 for r in got)
    moved = sum(r.s9 == 8 for r in got)
    assert 0.8 < moved * 9 / len(got) < 1.2


def test_weights_share_rows(spark):
    sizes = dict(spark.range(30_000).groupBy(shard_of(F.col("id"), [1, 0, 2, 3])).count().collect())
    assert set(sizes) == {0, 2, 3}
    assert abs(sizes[2] / sizes[0] - 2) < 0.25 and abs(sizes[3] / sizes[0] - 3) < 0.35


def test_slots_are_gapless_with_odd_keys(spark):
    keys = list(range(3000)) + [None] * 20 + [7] * 500
    docs = spark.createDataFrame([(k, i, "x") for i, k in enumerate(keys)], "doc_id long, n int, count string")
    got = assign_shards(docs, [1.0] * 5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert len(got) == len(keys) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), [1.0]).count() == 0
