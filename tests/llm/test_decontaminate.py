"""Benchmark passages in texts against a brute-force search on small rows."""

from __future__ import annotations

import random
import re

import pytest

from snapdock.llm.decontaminate import find_passages
from snapdock.llm.queries import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    words, hit, matched = split(text), set(), {}
    for item, passage in items:
        known = split(passage)
        size = min(10, len(known))
        for j in range(len(known) - size + 1) if known else ():
            for i in range(len(words) - size + 1):
                if words[i:i + size] == known[j:j + size]:
                    hit |= set(range(i, i + size))
                    n = size
                    while size == 10 and words[i + n:i + n + 1] == known[j + n:j + n + 1] != []:
                        n += 1
                    name = None if item is None else str(item)
                    matched[name] = max(matched.get(name, 0), n)
    return len(words), len(hit), matched


@pytest.mark.parametrize("part_bytes", [64 << 20, 150])
def test_matches_brute_force(spark, part_bytes):
    # Made-up passages and texts, with few distinct words so that many windows repeat.
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["Ab", "cé", "9x", "d", "E-f"]) for _ in range(n))
    items = [(1, say(25)), (2, say(12)), (3, "one two, THREE"), (4, None), (5, " - "), (6, "w " * 15),
             (7, say(30)), (None, "lost id words")]
    items.append((8, items[0][1]))
    texts = [None, "", "...", "One  two\nthree and one two three", "w " * 40, "w " * 9, items[0][1],
             say(50) + " " + items[0][1][10:70] + " " + say(30), items[1][1].upper() + items[6][1],
             "lost id words", "one two", "three one two", *(say(60) for _ in range(8))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in find_passages(docs, bench, part_bytes=part_bytes).collect():
        found = {}
        for m in row.passages.matches:
            found[m.id] = max(found.get(m.id, 0), m.longest)
        assert (row.passages.n_words, row.passages.n_hit, found) == brute(row.text, items), row.doc_id


def test_items_without_id_contaminate(spark, tmp_path):
    # Made-up passages; two of them have lost their id.
    spark.createDataFrame([(1, "lost words and known words"), (2, "lost words"), (3, "clean")],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(None, "lost words"), (None, "words and"), (7, "known words")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in benchmark_overlap(spark, str(tmp_path)).collect()}
    assert got == {1: (5, 1, True), 2: (2, 0, True), 3: (0, 0, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).first().passages.n_hit == 0
    assert find_passages(docs.limit(0), none).count() == 0
