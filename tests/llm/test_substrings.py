"""Repeated passages against brute force on small rows, and the index on random sequences."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from snapdock.llm import substrings


def brute(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    split = [[w for w in (t or "").translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
             for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1
                for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("wide", [2000, 2])
def test_matches_brute_force(spark, monkeypatch, wide):
    # Made-up texts that share passages of 30 to 60 words, with odd spacing and odd rows.
    monkeypatch.setattr(substrings, "WIDE", wide)
    monkeypatch.setattr(substrings, "INDEX_WORDS", 500)
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(n))
    shared = [say(n) for n in (30, 34, 35, 36, 60)]
    texts = [None, None, "", " \n ", "w " * 34, "x " * 35, "y " * 36, "y " * 200, shared[4], shared[4]]
    texts += [f"{say(rng.randint(0, 50))}\t{rng.choice(shared)} \n{say(rng.randint(0, 50))} {rng.choice(shared)}"
              for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 7), (None, say(50), 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(frame).collect()]
    want = [(i, *x) for (i, _, _), x in zip(rows, brute([t for _, t, _ in rows], 35))]
    assert Counter(got) == Counter(want)


def test_popular_passage_is_spread(spark, monkeypatch):
    # Made-up texts that all share one passage of 60 words between words of their own.
    monkeypatch.setattr(substrings, "WIDE", 20)
    search, largest = substrings._search, []

    def watched(dealt, length):
        largest.append(dealt.groupBy(dealt.columns[0]).count().agg({"count": "max"}).first()[0] or 0)
        return search(dealt, length)

    monkeypatch.setattr(substrings, "_search", watched)
    passage = " ".join(f"p{i}" for i in range(60))
    own = lambda i, side: " ".join(f"{side}{i}x{j}" for j in range(40))
    docs = spark.createDataFrame([(i, f"{own(i, 'a')} {passage} {own(i, 'b')}") for i in range(100)],
                                 "doc_id long, text string")
    rows = substrings.remove_repeats(docs).collect()
    assert {(r.doc_id, r.n_removed, r.kept) for r in rows} == {
        (i, 60, f"{own(i, 'a')} {own(i, 'b')}") for i in range(100)}
    assert largest[0] < 20


def test_counts_of_random_sequences():
    rng = np.random.default_rng(0)
    for length, kinds in ((8, 2), (11, 2), (9, 3)):
        first = np.append(0, np.cumsum(rng.integers(1, 60, 40)))
        hashes = rng.integers(0, kinds, first[-1]).astype(np.uint64)
        windows = {i: tuple(hashes[i:i + length]) for a, b in zip(first, first[1:]) for i in range(a, b - length + 1)}
        seen = Counter(windows.values())
        got = np.flatnonzero(substrings.repeated_windows(hashes, first, length))
        assert got.tolist() == sorted(i for i, w in windows.items() if seen[w] > 1)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
