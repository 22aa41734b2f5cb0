"""Text measures against plain Python, and verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from snapdock.llm import host_rules


def brute(text: str | None):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    hit = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_measures(spark):
    rng = random.Random(4)
    say = lambda n: "".join(rng.choice(["a", "bé", "#c", "\U0001F600", "d|"]) + rng.choice([" ", "\n", "\t ", " "])
                            for _ in range(n))
    line = "the same line of eight words or nine here\n"
    texts = [None, "", " \n\n", "a b c d e f g h a b c d e f g h", "x " * 30, "x " * 20_000, line * 3 + say(90),
             line + "\r\n" + line, "a b   c", *(say(n) for n in (5, 19, 20, 60, 150, 400))]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words int")
    for r in host_rules.measure_texts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == brute(texts[r.doc_id]), repr(texts[r.doc_id])[:80]


def test_bad_host_takes_its_texts_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(300)]
    rows += [(1000 + i, good if i % 10 == 0 else "short", "bad") for i in range(300)]
    rows += [(2000 + i, good, f"host{i}") for i in range(40)] + [(3000, "short", "new"), (3001, good, None)]
    got = host_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.kept == (not r.base_failed and r.source != "bad"), r
    rate = {r.source: r.failure_rate for r in got}
    assert 0.05 < rate["fine"] < 0.15 and rate["bad"] > 0.8 and rate["host1"] < rate["new"] < 1


def test_prior_of_alike_hosts_is_strong():
    assert host_rules.beta_prior(2, 200, 20, 2e4, 2.0) == (0.1, 200.0)
    assert host_rules.beta_prior(0, 0, 0, 0.0, 0.0) == (0.0, 1.0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge_texts(docs).count() == 0
