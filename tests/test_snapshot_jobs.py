"""Snapshot selection jobs against a plain-Python pass over decoded payloads."""

from __future__ import annotations

import pytest

from test_payload_jobs import py_status
from test_schema_rules import py_failures
from snapdock.operators import payloads as P
from snapdock.operators import snapshots as S
from snapdock.sources.tables import ServiceTables

import pyarrow.parquet as pq


def reads(d):
    fails = {r for r, _, _ in py_failures(d)}
    out, seen = [], set()
    for p in pq.read_table(f"{d}/payloads.parquet").to_pylist():
        if p["request_id"] in seen:
            continue
        seen.add(p["request_id"])
        status, _, n_rows, _ = py_status(p["body"])
        decodable = status in ("ok", "empty")
        out.append(dict(p, status=status, n_rows=n_rows, decodable=decodable,
                        conforms=decodable and p["request_id"] not in fails))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_quality_and_topk(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = reads(d)
    want = {}
    for r in rows:
        k = (r["connection_id"], r["table_name"])
        q = want.setdefault(k, [0, 0, 0, None])
        q[0] += 1
        q[1] += r["decodable"]
        q[2] += r["conforms"]
        if q[3] is None or (r["fetched_at"], r["request_id"]) > (q[3]["fetched_at"],
                                                                 q[3]["request_id"]):
            q[3] = r
    want_rows = {k: (a, b, c, last["request_id"],
                     "conforming" if last["conforms"] else
                     ("nonconforming" if last["decodable"] else last["status"]))
                 for k, (a, b, c, last) in want.items()}
    t = ServiceTables(spark, d)
    got = {(r.connection_id, r.table_name): (r.n_reads, r.n_decodable, r.n_conforming,
                                              r.last_request_id, r.last_state)
           for r in P.table_quality(t.payloads, t.schema_docs).collect()}
    assert got == want_rows
    current = {}
    for r in rows:
        if r["conforms"]:
            k = (r["connection_id"], r["table_name"])
            if k not in current or (r["fetched_at"], r["request_id"]) > (
                    current[k]["fetched_at"], current[k]["request_id"]):
                current[k] = r
    order = sorted(current.values(), key=lambda r: (-r["n_rows"], r["connection_id"],
                                                    r["table_name"].encode()))[:20]
    got_top = [(r.rank, r.connection_id, r.table_name, r.request_id, r.n_rows)
               for r in sorted(S.largest_tables_topk(t.payloads, t.schema_docs).collect())]
    assert got_top == [(i + 1, r["connection_id"], r["table_name"], r["request_id"],
                        r["n_rows"]) for i, r in enumerate(order)]


@pytest.mark.parametrize("folder", ["sf001"])
def test_column_profile_exact(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = ServiceTables(spark, d)
    got = {(r.connection_id, r.table_name, r.column_name):
           (r.n_rows, r.n_null, r.n_distinct, r.min_text, r.max_text)
           for r in S.column_profile(t.payloads, t.schema_docs).collect()}
    snaps = S.current_snapshots(t.payloads, t.schema_docs).collect()
    cols: dict = {}
    for r in snaps:
        for k, v in r.record.items():
            cols.setdefault((r.connection_id, r.table_name, k), []).append(v)
    for key, values in cols.items():
        present = [v for v in values if v is not None]
        n_rows, n_null, n_distinct, lo, hi = got[key]
        assert (n_rows, n_null, n_distinct) == (len(values), len(values) - len(present),
                                                len(set(present)))
        if present:
            assert (lo, hi) == (min(present, key=lambda s: s.encode()),
                                max(present, key=lambda s: s.encode()))


def test_ingest_group_status_matches_listing_runs(spark, sf001):
    import tempfile

    from test_catalog import latest, loads, text
    from snapdock.sinks.jobs import ingest_group

    d = sf001
    rows = {r["request_id"]: r for r in reads(d)}
    by_run: dict = {}
    for r in rows.values():
        k = (r["run_id"], r["table_name"])
        if k not in by_run or (r["fetched_at"], r["request_id"]) > (by_run[k]["fetched_at"],
                                                                   by_run[k]["request_id"]):
            by_run[k] = r
    metas = latest(pq.read_table(f"{d}/metadata_docs.parquet").to_pylist(),
                   lambda x: (x["run_id"], x["table_name"]))
    want = {}
    for cid, lst in latest(pq.read_table(f"{d}/listings.parquet").to_pylist(),
                           lambda x: x["connection_id"]).items():
        doc = loads(lst["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("tables", []), list):
            continue
        for e in doc.get("tables", []):
            if not (isinstance(e, dict) and "table" in e):
                continue
            name = text(e["table"])
            p = by_run.get((lst["run_id"], name))
            m = metas.get((lst["run_id"], name))
            mdoc = loads(m["body"]) if m else None
            keys = None
            if isinstance(mdoc, dict):
                pk = mdoc.get("primary_keys", [])
                keys = None if pk is None else tuple(pk)
            ok = p is not None and p["conforms"]
            want[(cid, name)] = (p["request_id"] if p else None, "landed" if ok else "failed",
                                 p["n_rows"] if ok else None, keys)
    t = ServiceTables(spark, d)
    got = {(r.connection_id, r.table_name): (r.request_id, r.status, r.row_count,
                                             None if r.primary_keys is None
                                             else tuple(r.primary_keys))
           for r in ingest_group(spark, t.listings, t.schema_docs, t.metadata_docs, t.payloads,
                                 tempfile.mkdtemp(prefix="ingest-check-")).collect()}
    assert got == want
