"""Whole-read comparisons, group snapshots and planned requests, against plain Python."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from snapdock.operators import read_changes
from snapdock.operators.payloads import value_counts


def test_redundant_reads(service):
    t, tables, records, types = service
    want = {}
    for table, reads in tables.items():
        content = [(types[r["run_id"], r["table_name"]],
                    Counter(tuple(sorted(x.items())) for x in records[r["request_id"]])) for r in reads]
        again = [i > 0 and content[i] == content[i - 1] for i in range(len(reads))]
        want[table] = (len(reads), sum(again), sum(r["body_bytes"] for r, a in zip(reads, again) if a),
                       max(r["fetched_at"] for r, a in zip(reads, again) if not a))
    got = {(r.connection_id, r.table_name): tuple(r)[2:]
           for r in read_changes.redundant_reads(t.payloads, t.schema_docs).collect()}
    assert got == want


def test_column_drift(service):
    t, tables, records, types = service
    want = {}
    for reads in tables.values():
        full = [r for r in reads if r["n_rows"]]
        for old, new in zip(full, full[1:]):
            a, b = (records[r["request_id"]] for r in (old, new))
            shared = set(types[old["run_id"], old["table_name"]].items()) & set(
                types[new["run_id"], new["table_name"]].items())
            for name, _ in shared:
                x, y = (Counter(r[name] for r in side) for side in (a, b))
                want[old["request_id"], new["request_id"], name] = sum(
                    abs(x[v] / len(a) - y[v] / len(b)) for v in x | y) / 2
    got = {(r.old_request_id, r.new_request_id, r.column_name): r.drift
           for r in read_changes.column_drift(t.payloads, t.schema_docs).collect()}
    assert want and got == pytest.approx(want)


def test_value_counts_of_whole_reads(service):
    t, tables, records, _ = service
    want = Counter((r["request_id"], name, value) for reads in tables.values() for r in reads
                   for record in records.get(r["request_id"], []) for name, value in record.items())
    got = value_counts(t.payloads, t.schema_docs).collect()
    assert want and Counter({(r.request_id, r.column_name, r.value): r.n for r in got if r.column_name is not None}) == want
    assert {r.request_id: r.n for r in got if r.column_name is None} == {
        r["request_id"]: r["n_rows"] for reads in tables.values() for r in reads}
