"""Source targets and budgets against a plain calculation on small rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from snapdock.llm.mixing import mix_sources, mixed_texts


def brute_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    left = 1.5 * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_budgets(spark):
    rows = [(i, "w " * (i % 50 + 1), "abcé"[i % 4] if i % 7 else "hot", i) for i in range(700)]
    rows += [(900, None, "a", 0), (901, " \n", None, 0), (902, "one two three", None, 0),
             (903, "long " * 3000, "b", 0), (904, "x y", "", 0), (905, None, "empty", 0)]
    rows += [(1000, "same row", "twice", 0)] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, count(t)) for i, t, *_ in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = brute_targets({s: sizes[s] for s in {r.source for r in got}})
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    for source, words in taken.items():
        assert abs(words - want[source]) <= (9 if source == "twice" else 0.5), source
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_mixed_texts_are_the_rows_taken(spark):
    rows = [(i, "w " * (i % 9 + 1), "ab"[i % 2], i) for i in range(200)] + [(300, None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _pass2 int")
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    passes = defaultdict(int)
    for r in mixed.collect():
        passes[r.doc_id] += 1
    for r in mix_sources(docs).collect():
        assert passes[r.doc_id] == -(-r.taken // max(r.size, 1))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 and mixed_texts(docs).count() == 0
