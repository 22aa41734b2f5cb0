"""The quality model on made-up texts, and its scores for odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from snapdock.llm import quality


def made_up(n: int, seed: int = 1):
    """Plain words are good; shouted, marked or stuttering words are bad."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéilnorst") for _ in range(rng.randint(2, 8)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(8, 60))]
        bad = i % 4 == 0
        if bad:
            spoil = rng.choice([lambda w: w.upper() + "!!", lambda w: w + "***", lambda w: f"{w} {w} {w}"])
            words = [spoil(w) for w in words]
        yield i, " ".join(words), int(not bad)


def test_held_out_texts(spark):
    rows = list(made_up(800))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(3, None), (4, 1), (None, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    fresh = list(made_up(200, seed=2))
    odd = [(1000, None, 0), (1001, "", 0), (1002, "w " * 50_000, 0)]
    frame = spark.createDataFrame(fresh + odd, "doc_id long, text string, score int")
    got = {r.doc_id: r.p for r in frame.select("doc_id", quality.quality_score(frame, model).alias("p")).collect()}
    assert all(0 <= p <= 1 for p in got.values())
    assert got[1000] == got[1001]
    right = sum((got[i] >= 0.7) == bool(q) for i, _, q in fresh)
    assert right >= 196


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0]])
def test_one_class_scores_its_share(labels):
    model = quality.fit_arrays(pa.array(["a b"] * len(labels), pa.string()), labels)
    assert (quality.margins(model, pa.array(["x", None])) == 0).all()
