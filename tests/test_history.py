"""Keyed history jobs on a small made-up table with known changes, against brute force."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.ipc as ipc
import pytest
from snapdock.operators import snapshots as S

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up snapshots of table "T" (key Id): (day, rows or a special body).
READS = [
    (1, [(1, "a"), (2, "b"), (3, "c")]),
    (2, [(1, "a"), (2, "B"), (4, "d")]),
    (3, [(1, "a"), (1, "a")]),            # repeated key: skipped
    (4, [(1, "a"), (3, "c"), (4, "d")]),  # key 3 returns
    (5, "truncated"),
    (6, [(1, "A"), (3, "c")]),
    (7, []),                              # empty read replaces a non-empty one
]


def body(rows) -> bytes:
    if rows == "truncated":
        return body([(9, "z")])[:-20]
    b = pa.RecordBatch.from_pydict({"Val": [r[1] for r in rows],
                                    "Id": pa.array([r[0] for r in rows], pa.int32())},
                                   schema=pa.schema([("Val", pa.string()), ("Id", pa.int32())]))
    sink = pa.BufferOutputStream()
    w = ipc.new_stream(sink, b.schema)
    w.write_batch(b)
    w.close()
    return sink.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def tables(spark):
    schema = json.dumps({"table": "T", "columns": [
        {"name": "Id", "type": "long", "nullable": False}, {"name": "Val", "type": "string"}]})
    meta = json.dumps({"table": "T", "primary_keys": ["Id"]})
    payloads, docs, metas = [], [], []
    for i, (day, rows) in enumerate(READS):
        run = 100 + i
        at = DAY + dt.timedelta(days=day)
        payloads.append((1000 + i, 1, run, "T", at, "application/vnd.apache.arrow.stream",
                         body(rows)))
        docs.append((2000 + i, 1, run, "T", at, 200, schema))
        metas.append((3000 + i, 1, run, "T", at, 200, meta))
    # a copy of one delivery, as the feed sometimes repeats a read
    payloads.append(payloads[1])
    p = spark.createDataFrame(payloads, "request_id long, connection_id long, run_id long, "
                              "table_name string, fetched_at timestamp, content_type string, "
                              "body binary")
    cols = ("request_id long, connection_id long, run_id long, table_name string, "
            "fetched_at timestamp, http_status int, body string")
    return p, spark.createDataFrame(docs, cols), spark.createDataFrame(metas, cols)


def usable():
    out = []
    for i, (day, rows) in enumerate(READS):
        if rows == "truncated":
            continue
        ids = [r[0] for r in rows]
        if len(ids) != len(set(ids)):
            continue
        out.append((1000 + i, DAY.replace(tzinfo=None) + dt.timedelta(days=day),
                    {str(k): v for k, v in rows}))
    return out


def brute_versions():
    u = usable()
    versions = []
    keys = sorted({k for _, _, snap in u for k in snap})
    for k in keys:
        cur = None
        for i, (_, at, snap) in enumerate(u):
            val = snap.get(k)
            if cur is not None and (val is None or val != cur[1]):
                versions.append((k, cur[0], at, cur[1]))
                cur = None
            if val is not None and cur is None:
                cur = (at, val)
        if cur is not None:
            versions.append((k, cur[0], None, cur[1]))
    return versions


def test_snapshot_selection(tables):
    p, docs, _ = tables
    cur = S.current_reads(p, docs).collect()
    assert [(r.request_id, r.n_rows) for r in cur] == [(1006, 0)]
    guard = [(r.request_id, r.prev_request_id, r.prev_rows)
             for r in S.empty_replacement_guard(p, docs).collect()]
    assert guard == [(1006, 1005, 2)]
    asof = S.snapshot_as_of(p, docs, DAY + dt.timedelta(days=2, hours=1)).collect()
    assert sorted(r.record["Id"] for r in asof) == ["1", "2", "4"]
    assert {r.request_id for r in asof} == {1001}
