"""The audit of filter orders against a direct simulation on small rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

from snapdock.llm import filter_audit


def words(text: str) -> list[str]:
    return [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def simulate(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Run every order over all documents, one by one."""
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        found = words(text)
        fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                 "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)}
        parts[lang or ""].append((fails, *labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[0][name]]
                redundant = sum(r[0][name] for r in rows) - len(gone)
                left = [r for r in left if not r[0][name]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant,
                    sum(r[0][name] and sum(r[0].values()) == 1 for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_matches_simulation(spark):
    # Made-up texts around the limits of each rule, with repeated and odd rows.
    rng = random.Random(3)
    pool = [None, "", " \n\x0b", "a b", "a\x1cb " * 100, "é " * 199 + "É", "W" * 3 + "x" * 97, "W" * 4 + "x" * 96]
    pool += [" ".join(f"w{rng.randint(0, k)}" for _ in range(n)) + s
             for n in (199, 200, 201) for k in (60, 5000) for s in ("", "|", " #X")]
    docs = [(i, rng.choice(pool), rng.choice(["en", "de", None, ""])) for i in range(150)]
    docs += [(3, docs[3][1], "en"), (None, pool[3], "en"), (None, pool[3], "de")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 160, 2)}
    got = filter_audit.audit_documents(
        spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, lang string, good int"),
        spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)],
                              "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == simulate(docs, labels)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_documents(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
