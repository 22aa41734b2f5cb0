"""SimHash fingerprints and their links against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapdock.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values: dict[int, int]) -> dict[int, int]:
    label = {k: k for k in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


def test_groups_match_brute_force(spark):
    # Made-up texts: odd spacing, non-ASCII white space, copies, near copies and empties.
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab cd Éf gh x IJ kl".split(" ")) for _ in range(40)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One  two", "one two three", *base, base[0], base[1] + " tail",
             base[2].replace("ab", "AB", 1), "z " * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.simhash_groups(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    want = {i: brute_fingerprint(t) for i, t, _ in rows}
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in got.items()} == want
    assert {k: r.component_id for k, r in got.items()} == brute_components(want)


def test_spark_hash_agrees(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("one two thrée"))).first()[0]
    assert value & (1 << 64) - 1 == xxh64_intdigest("one two thrée".encode(), 42)


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_links_join_all_close_values(spark, radius):
    """A chain, a dense group larger than a word of 64, and strangers."""
    rng = np.random.default_rng(1)
    seeds = [int(x) for x in rng.integers(0, 2**63, 30)]
    values = set(seeds)
    chain = seeds[0]
    for i in range(40):
        chain ^= 1 << i
        values.add(chain)
    for _ in range(150):
        values.add(seeds[1] ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "v long")
    pairs = [(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in simhash.fingerprint_links(frame, radius).collect()]
    assert all((a ^ b).bit_count() for a, b in pairs)
    parent = {v: v for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[root(a)] = root(b)
    ordered = sorted(values)
    brute = {v: v for v in values}

    def top(x):
        while brute[x] != x:
            x = brute[x]
        return x

    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if (a ^ b).bit_count() <= radius:
                brute[top(a)] = top(b)
    groups = lambda find: {frozenset(y for y in ordered if find(y) == find(x)) for x in ordered}
    assert groups(root) == groups(top)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).count() == 0


def test_large_bucket_is_cut(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    rng = random.Random(3)
    values = sorted({rng.getrandbits(11) for _ in range(400)})  # equal in all higher bits
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    sizes = simhash._buckets(frame, 1).groupBy("bucket").count()
    assert sizes.agg({"count": "max"}).first()[0] < 100 < len(values)

    def groups(edges):
        label = {v: v for v in values}
        for _ in values:
            before = dict(label)
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                return label

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 1]
    found = groups([(r.a, r.b) for r in simhash.fingerprint_links(frame, 1).collect()])
    assert found == groups(near) and 1 < len(set(found.values())) < len(values)
