"""Exact round trips through payloads built from the test tables.

Bodies are Arrow IPC streams made here from ``lineitem``, ``orders`` and
``customer``; the rows are the tables' own, split or filtered as each test says.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.ipc as ipc
import pyarrow.parquet as pq
import pytest

from snapdock.operators import payloads as P
from snapdock.sinks import jobs

AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def ipc_body(table: pa.Table, chunk: int = 500) -> bytes:
    sink = pa.BufferOutputStream()
    w = ipc.new_stream(sink, table.schema)
    for b in table.to_batches(max_chunksize=chunk):
        w.write_batch(b)
    w.close()
    return sink.getvalue().to_pybytes()


def payload_df(spark, bodies: list[tuple[int, int, str, dt.datetime, bytes]]):
    return spark.createDataFrame(
        [(rid, 1, run, name, at, "application/vnd.apache.arrow.stream", body)
         for rid, run, name, at, body in bodies],
        "request_id long, connection_id long, run_id long, table_name string, "
        "fetched_at timestamp, content_type string, body binary")


def schema_df(spark, docs: list[tuple[int, int, str, dt.datetime, dict]]):
    return spark.createDataFrame(
        [(rid, 1, run, name, at, 200, json.dumps(doc)) for rid, run, name, at, doc in docs],
        "request_id long, connection_id long, run_id long, table_name string, "
        "fetched_at timestamp, http_status int, body string")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_lineitem_as_several_payloads(spark, small):
    li = pq.read_table(f"{small}/lineitem.parquet")
    parts = [li.slice(0, 2000), li.slice(2000, 2500), li.slice(4500)]
    bodies = [(10 + i, 1, "lineitem", AT, ipc_body(p)) for i, p in enumerate(parts)]
    bodies.append((20, 1, "lineitem", AT, b""))
    got = P.arrow_payload_scan(payload_df(spark, bodies))
    assert got.count() == li.num_rows
    got_rows = Counter((r.record["l_orderkey"], r.record["l_linenumber"],
                        float(r.record["l_extendedprice"]), r.record["l_shipdate"])
                       for r in got.collect())
    want = Counter((str(a), str(b), c, d.strftime("%Y-%m-%d %H:%M:%S.%f")) for a, b, c, d in zip(
        li.column("l_orderkey").to_pylist(), li.column("l_linenumber").to_pylist(),
        li.column("l_extendedprice").to_pylist(), li.column("l_shipdate").to_pylist()))
    assert got_rows == want


def test_all_declared_types_from_orders(spark, small):
    o = pq.read_table(f"{small}/orders.parquet").slice(0, 300)
    key = o.column("o_orderkey")
    derived = pa.table({
        "k": key,
        "flag": pc.equal(o.column("o_orderstatus"), "F"),
        "tiny": pc.cast(pc.bit_wise_and(key, 63), pa.int8()),
        "small": pc.cast(pc.bit_wise_and(key, 4095), pa.int16()),
        "int32": pc.cast(key, pa.int32()),
        "price32": pc.cast(o.column("o_totalprice"), pa.float32()),
        "price": o.column("o_totalprice"),
        "day": pc.cast(o.column("o_orderdate"), pa.date32()),
        "ts": o.column("o_orderdate"),
        "raw": pc.cast(o.column("o_orderpriority"), pa.binary()),
        "status": o.column("o_orderstatus"),
        "amount": pc.cast(o.column("o_totalprice"), pa.decimal128(19, 4)),
        "odd": o.column("o_orderpriority"),
    })
    types = ["long", "boolean", "byte", "short", "integer", "float", "double", "date",
             "timestamp", "binary", "string", "decimal(19,4)", "geography"]
    doc = {"columns": [{"name": n, "type": t} for n, t in zip(derived.column_names, types)]}
    got = P.conform_to_schema(payload_df(spark, [(1, 7, "orders", AT, ipc_body(derived))]),
                              schema_df(spark, [(2, 7, "orders", AT, doc)])).collect()
    assert len(got) == derived.num_rows
    rows = {int(r.record["k"]): r.record for r in got}
    for rec in derived.to_pylist():
        g = rows[rec["k"]]
        assert g["flag"] == ("true" if rec["flag"] else "false")
        assert g["tiny"] == str(rec["tiny"]) and g["small"] == str(rec["small"])
        assert g["int32"] == str(rec["int32"])
        assert abs(float(g["price32"]) - rec["price32"]) <= 1e-3 * abs(rec["price32"])
        assert float(g["price"]) == rec["price"]
        assert g["day"] == rec["day"].isoformat()
        assert g["ts"] == rec["ts"].strftime("%Y-%m-%d %H:%M:%S.%f")
        assert g["raw"] == rec["raw"].hex()
        assert g["status"] == rec["status"] and g["odd"] == rec["odd"]
        assert g["amount"] == str(rec["amount"].quantize(decimal.Decimal("0.0001")))


def test_two_versions_land_as_the_second(spark, small):
    cust = pq.read_table(f"{small}/customer.parquet")
    last_digit = pa.array([k % 10 for k in cust.column("c_custkey").to_pylist()])
    v1 = cust.filter(pc.not_equal(last_digit, 0))
    v2 = cust.filter(pc.not_equal(last_digit, 1))
    moved = pa.array([k % 10 == 2 for k in v2.column("c_custkey").to_pylist()])
    seg = pc.if_else(moved, pa.scalar("MOVED"), v2.column("c_mktsegment"))
    v2 = v2.set_column(v2.column_names.index("c_mktsegment"), "c_mktsegment", seg)
    doc = {"columns": [{"name": n, "type": t} for n, t in zip(
        cust.column_names, ["long", "string", "integer", "double", "string"])]}
    later = AT + dt.timedelta(days=1)
    root = tempfile.mkdtemp(prefix="versions-")
    first = payload_df(spark, [(1, 1, "customer", AT, ipc_body(v1))])
    docs = schema_df(spark, [(11, 1, "customer", AT, doc), (12, 2, "customer", later, doc)])
    assert jobs.land_snapshot(spark, first, docs, 1, "customer", root).count() == v1.num_rows
    both = payload_df(spark, [(1, 1, "customer", AT, ipc_body(v1)),
                              (2, 2, "customer", later, ipc_body(v2))])
    landed = jobs.land_snapshot(spark, both, docs, 1, "customer", root).collect()
    assert {r.request_id for r in landed} == {2}
    got = sorted((int(r.record["c_custkey"]), r.record["c_mktsegment"]) for r in landed)
    assert got == sorted(zip(v2.column("c_custkey").to_pylist(),
                             v2.column("c_mktsegment").to_pylist()))
