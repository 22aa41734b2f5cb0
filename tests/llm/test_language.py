"""Character models on made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from snapdock.llm import language

SYLLABLES = {"aa": ["ka", "to", "ri", "mé"], "bb": ["sch", "ung", "ber", "ä"], "cc": ["tion", "the", "ing", "ou"]}


def made_up(n: int, seed: int):
    rng = random.Random(seed)
    for i in range(n):
        name = rng.choice(list(SYLLABLES))
        word = lambda: "".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3)))
        yield i, " ".join(word() for _ in range(rng.randint(3, 40))), name


def test_fresh_texts_and_odd_rows(spark):
    rows = [*made_up(300, 1), (900, None, "aa"), (901, "kato", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = list(made_up(100, 2))
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "12 -- …", "x"), (1003, "KATO " * 30_000, "aa"),
           (1004, "йцу кен " * 9, "x")]
    frame = spark.createDataFrame(fresh + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r.found for r in frame.select(
        "doc_id", language.detect_language(frame, model).alias("found")).collect()}
    assert sum(got[i].language == name for i, _, name in fresh) >= 98
    assert all(got[i] == ("und", 0.0, True) for i in (1000, 1001, 1002))
    assert got[1003].language == "aa" and got[1004].rejected
    assert all(0 <= x.score <= 1 for x in got.values())


def test_next_characters_sum_to_one():
    """After any context the model shares one among all characters and the unseen one."""
    rows = list(made_up(200, 3))
    model = language.fit_arrays(pa.array([t for _, t, _ in rows]), [n for *_, n in rows])
    text = " ".join(t for _, t, n in rows if n == "aa").lower()
    alphabet = sorted(set(text) | {" "}) + ["Ж"]
    for start in ("k", "ka", "kat", "rimé", "x"):
        total = np.zeros(len(model.languages))
        for c in alphabet:
            codes = np.array([ord(x) for x in (start + c + ("" if c == " " else " "))], np.uint64)
            ends = np.flatnonzero(codes == 0x20)
            letters = language.Letters(codes, np.arange(1, len(codes) + 1), ends)
            total += np.exp(language._log_probabilities(model, letters)[len(start)])
        assert abs(total[model.languages.index("aa")] - 1) < 1e-3, start
