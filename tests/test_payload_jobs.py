"""Payload jobs against an independent plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pyarrow as pa
import pyarrow.ipc as ipc
import pyarrow.parquet as pq
import numpy as np
import pytest

from snapdock.operators import payloads as P
from snapdock.sources.tables import ServiceTables


def py_status(body: bytes):
    if len(body) == 0:
        return "empty", 0, 0, 0
    if body[:4] != b"\xff\xff\xff\xff":
        return "not_arrow", None, None, None
    try:
        r = ipc.open_stream(body)
        bs = list(r)
    except Exception:
        return "truncated", None, None, None
    return "ok", len(bs), sum(b.num_rows for b in bs), len(r.schema)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_integrity(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = {}
    for r in pq.read_table(f"{d}/payloads.parquet").to_pylist():
        want[r["request_id"]] = py_status(r["body"]) + (len(r["body"]),)
    got = {r.request_id: (r.status, r.n_batches, r.n_rows, r.n_columns, r.body_bytes)
           for r in P.payload_integrity(ServiceTables(spark, d).payloads).collect()}
    assert got == want


def py_text(v, t: pa.DataType):
    """Canonical text computed value by value, independently of the Arrow kernels."""
    if v is None:
        return None
    if pa.types.is_dictionary(t):
        return py_text(v, t.value_type)
    if pa.types.is_boolean(t):
        return "true" if v else "false"
    if pa.types.is_integer(t):
        return str(v)
    if pa.types.is_decimal(t):
        return format(decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-t.scale)), "f")
    if pa.types.is_floating(t):
        return float(v)
    if pa.types.is_date(t):
        return v.isoformat()
    if pa.types.is_timestamp(t):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if pa.types.is_binary(t):
        return v.hex()
    if pa.types.is_string(t):
        return v
    return json.loads(json.dumps(v, default=str))


def same(got: str | None, value, t: pa.DataType) -> bool:
    """Whether a canonical text denotes the Arrow value (floats numerically)."""
    if value is None or got is None:
        return value is None and got is None
    if pa.types.is_dictionary(t):
        t = t.value_type
    if pa.types.is_float32(t):
        return np.float32(float(got)) == np.float32(value)
    if pa.types.is_floating(t):
        return float(got) == float(value)
    if pa.types.is_nested(t):
        return json.dumps(json.loads(got), sort_keys=True) == json.dumps(
            json.loads(json.dumps(py_nested(value), default=str)), sort_keys=True) or \
            _close(json.loads(got), py_nested(value))
    return got == py_text(value, t)


def py_nested(v):
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return {str(k): py_nested(x) for k, x in v}
    if isinstance(v, list):
        return [py_nested(x) for x in v]
    if isinstance(v, dict):
        return {k: py_nested(x) for k, x in v.items()}
    return v


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    return a == b


def test_arrow_payload_scan_matches_python(spark, odd):
    want, types_of = {}, {}
    for r in pq.read_table(f"{odd}/payloads.parquet").to_pylist():
        if py_status(r["body"])[0] != "ok":
            continue
        reader = ipc.open_stream(r["body"])
        types_of[r["request_id"]] = {f.name: f.type for f in reader.schema}
        n = 0
        for b in reader:
            for rec in b.to_pylist():
                n += 1
                want[(r["request_id"], n)] = rec
    got = P.arrow_payload_scan(ServiceTables(spark, odd).payloads).collect()
    assert len(got) == len(want)
    for g in got:
        rec = want[(g.request_id, g.row_no)]
        types = types_of[g.request_id]
        assert set(g.record) == set(rec)
        for k, v in rec.items():
            t = types[k]
            if pa.types.is_timestamp(t) and t.unit == "ns":
                continue
            assert same(g.record[k], v, t), (g.request_id, g.row_no, k, g.record[k], v)


def test_workers_get_bodies_in_small_batches(spark, odd):
    """However many bodies a task has, a Python worker holds few of them at once."""
    from snapdock.plans.service_queries import _t
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, str(64 << 20))  # a session that was not made by this package
        _t(spark, odd)
        bodies = spark.range(0, 48, 1, 1).selectExpr("cast(repeat('x', 1000000) as binary) AS body")
        sizes = bodies.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
        assert max(r.n for r in sizes.collect()) < 20_000_000
    finally:
        spark.conf.set(key, before)
