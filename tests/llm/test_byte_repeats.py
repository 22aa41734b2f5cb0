"""Repeated byte strings against brute force, and the suffix order on random texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from snapdock.llm import byte_repeats
from snapdock.session import materialize


def brute(rows: list[tuple], length: int) -> list[tuple]:
    first = {}
    order = lambda i: (i is None, i or 0)
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            piece = data[i:i + length]
            first[piece] = min(first.get(piece, order(doc_id)), order(doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < order(doc_id):
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("wide, size", [(2000, 1 << 20), (3, 300)])
def test_matches_brute_force(spark, monkeypatch, wide, size):
    # Made-up texts that share passages around the length of a window, with odd rows.
    monkeypatch.setattr(byte_repeats, "WIDE", wide)
    monkeypatch.setattr(byte_repeats, "COLLECTION_BYTES", size)
    monkeypatch.setattr(byte_repeats, "SAMPLE_DOCS", 400)
    monkeypatch.setattr(byte_repeats, "COMMON", 1 / 400)
    rng = random.Random(4)
    say = lambda n: "".join(rng.choice("ab é𝔸\n") for _ in range(n))
    shared = [say(n) for n in (20, 30, 40, 60, 200)] + ["x" * 49, "y" * 50, "zé" * 60]
    texts = [None, "", "short", "q" * 49, "q" * 50, "r" * 51, "r" * 300, "r" * 300, shared[4], shared[4]]
    texts += ["".join(rng.choice(shared) if rng.random() < 0.4 else say(rng.randint(0, 60)) for _ in range(rng.randint(1, 6)))
              for _ in range(80)]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = list(zip(ids, texts)) + [(ids[8], texts[8]), (ids[8], shared[7]), (None, texts[8]), (None, say(100))]
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n_bytes int")
    got = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r)
           for r in byte_repeats.remove_later_copies(frame).collect()]
    assert Counter(got) == Counter(brute(rows, 50))


def test_stretches_name_texts_by_unique_ids_alone(spark, monkeypatch):
    stored = {}

    def keep(frame, purpose):
        stored[purpose] = materialize(frame, purpose)
        return stored[purpose]

    monkeypatch.setattr(byte_repeats, "materialize", keep)
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = say(120)
    rows = [(i, say(30) + shared[i % 7:] + say(40)) for i in range(40)] + [(None, shared)]
    got = byte_repeats.remove_later_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == Counter(brute(rows, 50))
    assert {r["copy"] for r in stored["byte_stretches"].select("copy").distinct().collect()} == {0}


def test_least_document_of_every_window():
    rng = np.random.default_rng(2)
    for kinds, length in ((2, 5), (3, 4), (1, 6)):
        size = rng.integers(0, 25, 60)
        first = np.append(0, np.cumsum(size))
        data = rng.integers(97, 97 + kinds, first[-1]).astype(np.uint8)
        document = rng.integers(0, 1000, 60)
        got = byte_repeats.least_documents(data, first, document, length)
        least, places = {}, []
        for i, (a, b) in enumerate(zip(first, first[1:])):
            for at in range(a, b - length + 1):
                piece = data[at:at + length].tobytes()
                least[piece] = min(least.get(piece, 1000), document[i])
                places.append((at, piece))
        assert all(got[at] == least[piece] for at, piece in places)


def test_empty_table(spark):
    assert byte_repeats.remove_later_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
