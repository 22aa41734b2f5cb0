"""Jobs that summarize documents and reads, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import norm, rows
from snapdock.operators import catalog as C
from snapdock.operators import payloads as P
from snapdock.operators import snapshots as S
from test_catalog import latest, load, loads, py_catalog_columns, py_catalog_metadata, py_catalog_tables


def ordered(found) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in found), key=repr)


def test_catalog_summaries(odd, service):
    t = service[0]
    tables, columns = py_catalog_tables(odd), py_catalog_columns(odd)
    meta = {m[:2]: m for m in py_catalog_metadata(odd)}
    names = defaultdict(list)
    for c in columns:
        names[c[:2]].append(c[3])
    nothing = (None,) * 6
    assert rows(C.catalog_overview(t.listings, t.schema_docs, t.metadata_docs)) == ordered(
        (c, i, n, kind, len(names[c, n]) or None, m[2], m[4], m[5])
        for c, i, n, kind in tables for m in [meta.get((c, n), nothing)])

    by_type = defaultdict(list)
    for c in columns:
        by_type[c[5]].append(c)
    assert rows(C.declared_type_usage(t.schema_docs)) == ordered(
        (kind, len(cs), len({c[:2] for c in cs}), len({c[4] for c in cs})) for kind, cs in by_type.items())
    assert rows(C.type_fallbacks(t.schema_docs)) == ordered(
        (c[0], c[1], c[3], c[4], "missing" if c[4] is None else "unknown") for c in by_type["string"]
        if c[4] is None or c[4].strip().lower() != "string")

    listed = {}
    for c, i, n, kind in sorted(tables, key=lambda r: r[:2]):
        listed.setdefault((c, n), kind)
    kinds = [(c, n, kind, meta.get((c, n), nothing)[4]) for (c, n), kind in listed.items()]
    assert rows(C.ingestion_type_mismatch(t.listings, t.metadata_docs)) == ordered(
        k for k in kinds if k[2] != k[3] or k[2] not in (None, "snapshot"))
    assert rows(C.missing_key_columns(t.schema_docs, t.metadata_docs)) == ordered({
        (*table, key, key is not None and key.lower() in [n.lower() for n in names[table] if n])
        for table, m in meta.items() if names[table] for key in m[2] or () if key is None or key not in names[table]})


def test_read_summaries_over_time(odd, service):
    t, tables, _, _ = service
    decodable = {r.request_id: r.n_rows for r in P.payload_integrity(t.payloads).collect()
                 if r.status in ("ok", "empty")}
    delivered = {r["request_id"]: r for r in load(odd, "payloads")}
    fine = {r["request_id"] for reads in tables.values() for r in reads}
    assert rows(P.row_count_history(t.payloads, t.schema_docs)) == ordered(
        (i, p["connection_id"], p["table_name"], p["fetched_at"], decodable[i], i in fine)
        for i, p in delivered.items() if i in decodable)

    trend = {}
    for table, reads in tables.items():
        x = np.array([r["fetched_at"].timestamp() / 86400 for r in reads])
        if len(set(x)) > 1:
            trend[table] = (len(x), reads[0]["n_rows"], reads[-1]["n_rows"],
                            np.polyfit(x - x.mean(), [r["n_rows"] for r in reads], 1)[0])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in S.table_growth_trend(t.payloads, t.schema_docs).collect()}
    assert trend and got.keys() == trend.keys()
    assert all(got[k] == pytest.approx(trend[k], rel=1e-6, abs=1e-6) for k in trend)

    listed = {(c, n) for c, _, n, _ in py_catalog_tables(odd)}
    newest = max(p["fetched_at"] for p in delivered.values())
    fresh = {r[:2]: r[2:] for r in map(tuple, S.table_freshness(t.listings, t.payloads, t.schema_docs).collect())}
    assert fresh.keys() == listed
    for table, (_, age, stale) in fresh.items():
        last = tables[table][-1]["fetched_at"].timestamp() if table in tables else None
        want = None if last is None else (newest.timestamp() - last) / 3600
        assert (age, stale) == (want if want is None else pytest.approx(want), want is None or want > 48)
    read = {(delivered[i]["connection_id"], delivered[i]["table_name"]) for i in decodable}
    assert rows(S.listing_vs_reads(t.listings, t.payloads)) == ordered(
        [(*x, "never_read") for x in listed - read] + [(*x, "unlisted") for x in read - listed])

    requests, groups = defaultdict(set), defaultdict(lambda: [0, 0, 0, 0])
    for r in load(odd, "request_log"):
        requests[r["connection_id"]].add(r["request_id"])
    for c in load(odd, "connections"):
        mine = [x for x in listed if x[0] == c["connection_id"]]
        for i, n in enumerate((1, len(mine), sum(tables[x][-1]["n_rows"] for x in mine if x in tables),
                               len(requests[c["connection_id"]]))):
            groups[c["group_name"]][i] += n
    assert rows(S.group_summary(t.connections, t.listings, t.payloads, t.schema_docs, t.request_log)) == ordered(
        (g, *n) for g, n in groups.items())


def test_latest_read_checks(odd, service):
    t, tables, conformed, _ = service
    status = {r.request_id: r.status for r in P.payload_integrity(t.payloads).collect()}
    records = defaultdict(list)
    for r in P.arrow_payload_scan(t.payloads).collect():
        records[r.request_id].append(r.record)

    def last(*kinds):
        found = {}
        for p in sorted(load(odd, "payloads"), key=lambda p: (p["fetched_at"], p["request_id"])):
            if status[p["request_id"]] in kinds:
                found[p["connection_id"], p["table_name"]] = p
        return found

    assert rows(S.duplicate_records(t.payloads)) == ordered(
        (*table, p["request_id"], dict(r), n) for table, p in last("ok").items()
        for r, n in Counter(tuple(sorted(r.items())) for r in records[p["request_id"]]).items() if n > 1)
    metas = latest(load(odd, "metadata_docs"), lambda d: (d["run_id"], d["table_name"]))
    want = []
    for table, p in last("ok", "empty").items():
        doc = loads(metas[p["run_id"], p["table_name"]]["body"]) if (p["run_id"], p["table_name"]) in metas else None
        keys, mine = doc.get("primary_keys") if isinstance(doc, dict) else None, records[p["request_id"]]
        if keys and mine and all(k in mine[0] for k in keys):
            want += [(*table, p["request_id"], k, n) for k, n in Counter(
                tuple(r[k] for k in keys) for r in mine).items() if n > 1 or None in k]
    assert rows(S.primary_key_violations(t.payloads, t.metadata_docs)) == ordered(want)

    busiest = max(tables, key=lambda x: (tables[x][-1]["n_rows"], str(x)))
    current = tables[busiest][-1]["request_id"]
    assert rows(S.snapshot_scan(t.payloads, t.schema_docs, *busiest)) == ordered(
        (current, i, r) for i, r in enumerate(conformed[current], 1))
    exact = {tuple(r)[:3]: r for r in S.column_profile(t.payloads, t.schema_docs).collect()}
    approx = S.column_profile_approx(t.payloads, t.schema_docs).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r)[:3]]
        assert (r.n_rows, r.n_null) == (e.n_rows, e.n_null)
        assert r.n_distinct_est == pytest.approx(e.n_distinct, rel=0.02)
