"""Spelling variants against brute force on small vocabularies."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from snapdock.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary(seed: int) -> dict[str, int]:
    """Made-up words of a few syllables, so that many share their letters, and edits of them."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(["an", "na", "th", "é", "Δ", "𝔸", "x"]) for _ in range(rng.randint(3, 6))) for _ in range(150)}
    for w in list(words):
        for _ in range(2):
            i = rng.randrange(len(w))
            words.add(w[:i] + rng.choice(["", "a", "né", "q"]) + w[i + rng.randint(0, 1):])
    words |= {"a" * 7, "a" * 8, "a" * 9, "b" * 300, "b" * 299 + "c", "b" * 301}
    chain = {"streamingly": 5000, "streamigly": 300, "streaigly": 20}
    return {w: 10 ** rng.randint(0, 4) + rng.randint(1, 3) for w in words} | chain


@pytest.mark.parametrize("box, sample", [(1 << 15, 1 << 16), (8, 1 << 16), (8, 1)])
def test_matches_brute_force(spark, monkeypatch, box, sample):
    monkeypatch.setattr(spelling, "BOX_WORDS", box)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    monkeypatch.setattr(spelling, "LEAF_POINTS", 3)
    monkeypatch.setattr(spelling, "_PAIRS", 2000)
    counts = vocabulary(box)
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 1) for w in counts]
    rows += [(None, 50, 0), ("", 50, 0), ("short", 50, 0), ("seldomly", 1, 0)]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n int, form int"))
    want = brute({w: n for w, n in counts.items() if len(w) >= 7})
    found = got.collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.root != (r.form or r.word) for r in found)


def test_tree_reaches_every_near_point():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 3, (400, 5)).astype(np.int32)
    tree, leaves = spelling.Tree.build(points, 4)
    assert sorted(np.concatenate(leaves)) == list(range(400))
    assert all((tree.home(points[own]) == i).all() for i, own in enumerate(leaves))
    for fewer in (True, False):
        pairs = set(zip(*(x.tolist() for x in tree.reach(points, fewer))))
        for i, p in enumerate(points):
            change = points - p
            near = ((change > 0).sum(1) <= 1) & (change.max(1) <= 1) & ((change < 0).sum(1) <= fewer) & (change.min(1) >= -1)
            assert {(i, int(leaf)) for leaf in np.unique(tree.home(points[near]))} <= pairs


def test_empty_table(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_no_pairs_of_far_words():
    words = [spelling.letters(pa.array([w])) for w in ("thousand", "dnasuoht")]
    assert not any(len(x) for x, _ in spelling.near_pairs(*words))
