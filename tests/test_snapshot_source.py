"""The live ``snapshot`` source, served from a folder through the file:// transport.

The served tables are derived from the test tables (``customer``) or made up here;
the token is a made-up value for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
import urllib.parse

import pyarrow as pa
import pyarrow.ipc as ipc
import pyarrow.parquet as pq
import pytest

from helpers import duck, rows
from snapdock.sources import transport
from snapdock.sources.snapshot_source import register

TOKEN = "made-up-token"


def serve(root: str, tables: dict[str, tuple[list[dict], dict, bytes]]) -> str:
    """Lay out listing, schema, metadata and read answers for file:// reads."""
    with open(os.path.join(root, "tables.json"), "w") as f:
        json.dump({"tables": [{"table": t, "ingestion_type": "snapshot"} for t in tables]
                   + [{"no_name": True}]}, f)
    for name, (columns, meta, body) in tables.items():
        d = os.path.join(root, "tables", urllib.parse.quote(name, safe=""))
        os.makedirs(d)
        with open(os.path.join(d, "schema.json"), "w") as f:
            json.dump({"table": name, "columns": columns}, f)
        with open(os.path.join(d, "metadata.json"), "w") as f:
            json.dump(meta, f)
        with open(os.path.join(d, "read.arrows"), "wb") as f:
            f.write(body)
    return "file://" + root


def ipc_body(table: pa.Table, chunk: int = 50) -> bytes:
    sink = pa.BufferOutputStream()
    w = ipc.new_stream(sink, table.schema)
    for b in table.to_batches(max_chunksize=chunk):
        w.write_batch(b)
    w.close()
    return sink.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def server(spark, request):
    root = os.environ["TEST_DATA_DIR"]
    customer = pq.read_table(os.path.join(root, "sf0.001", "customer.parquet"))
    # physical order differs from the declared one; c_nationkey arrives as int32
    served = customer.select(["c_mktsegment", "c_acctbal", "c_custkey", "c_name", "c_nationkey"])
    columns = [{"name": "c_custkey", "type": " LONG ", "nullable": False},
               {"name": "c_name", "type": "string"},
               {"name": "c_nationkey", "type": "integer", "nullable": True},
               {"name": "c_acctbal", "type": "decimal(19, 4)", "nullable": "true"},
               {"name": "c_mktsegment", "type": "string", "nullable": True},
               {"name": "c_comment", "type": "geography", "nullable": True}]
    small = pa.table({"Id": pa.array([1, 2, 3], pa.int32()), "Name": ["Ada", "Linus", "Grace"]})
    base = serve(tempfile.mkdtemp(prefix="served-"), {
        "customer": (columns, {"table": "customer", "primary_keys": ["c_custkey"]},
                     ipc_body(served)),
        "Order Details": ([{"name": "Id", "type": "integer", "nullable": False},
                           {"name": "Name", "type": "string"}],
                          {"table": "Order Details", "primary_keys": ["Id"],
                           "cursor_fields": ["x"], "supports_deletes": "false"},
                          ipc_body(small)),
        "a/b": ([{"name": "Id", "type": "integer"}], {}, b""),
    })
    register(spark)
    return base


def load(spark, base, **opts):
    return spark.read.format("snapshot").options(base_url=base + "/", token=TOKEN, **opts).load()


def test_minimum_slice_matches_plain_parquet(spark, server):
    df = load(spark, server, table="customer")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "string", "int", "decimal(19,4)", "string", "string"]
    df.createOrReplaceTempView("served_customer")
    got = rows(spark.sql("SELECT c_mktsegment, count(*), sum(c_acctbal) FROM served_customer "
                         "GROUP BY c_mktsegment"))
    want = duck(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
                "SELECT c_mktsegment, count(*), sum(CAST(c_acctbal AS DECIMAL(19,4))) "
                "FROM customer GROUP BY c_mktsegment", ["customer"])
    assert got == want


def test_views_and_small_reads(spark, server):
    assert [tuple(r) for r in load(spark, server, view="tables").collect()] == [
        (1, "customer", "snapshot"), (2, "Order Details", "snapshot"), (3, "a/b", "snapshot")]
    cols = {(r.table_name, r.column_name): (r.spark_type, r.nullable)
            for r in load(spark, server, view="columns").collect()}
    assert cols[("customer", "c_comment")] == ("string", True)
    assert cols[("customer", "c_custkey")] == ("bigint", False)
    meta = {r.table_name: (r.primary_keys, r.cursor_fields, r.ingestion_type, r.supports_deletes)
            for r in load(spark, server, view="metadata").collect()}
    assert meta["Order Details"] == (["Id"], [], "snapshot", True)
    assert meta["a/b"] == ([], [], "snapshot", False)
    assert sorted(tuple(r) for r in load(spark, server, table="Order Details").collect()) == [
        (1, "Ada"), (2, "Linus"), (3, "Grace")]
    assert load(spark, server, table="a/b").count() == 0
    assert load(spark, server, table="customer", view="deletes").count() == 0


def test_stream_refresh_reads_whole_table(spark, server):
    out = tempfile.mkdtemp(prefix="refresh-")
    stream = (spark.readStream.format("snapshot")
              .options(base_url=server, token=TOKEN, table="Order Details").load())
    q = (stream.writeStream.format("parquet").option("path", out + "/data")
         .option("checkpointLocation", out + "/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(out + "/data").count() == 3


def test_options_and_errors(tmp_path):
    with pytest.raises(ValueError):
        transport.server({"base_url": "", "token": TOKEN})
    with pytest.raises(ValueError):
        transport.server({"base_url": "https://h"})
    options = {"base_url": "https://h///", "token": TOKEN}
    assert transport.server(options) == transport.Server("https://h", TOKEN)
    assert transport.server({**options, "api_path": "/v2", "read_timeout": "5"})[3:] == ("/v2", 30.0, 5.0)
    for v in (True, None, "true", "True", "yes", 1):
        assert transport.server({**options, "verify_ssl": v}).verify_ssl is True
    for v in (False, "false", "FALSE", "0", "no", "off", "", 0, " Off "):
        assert transport.server({**options, "verify_ssl": v}).verify_ssl is False
    missing = transport.Server("file://" + str(tmp_path), TOKEN)
    with pytest.raises(transport.SnapshotSourceError) as err:
        transport.document(missing, "nope", "schema")
    assert "404" in str(err.value) and "token" in str(err.value) and TOKEN not in str(err.value)


def test_capture_run_then_ingest(spark, server):
    from snapdock.sinks.jobs import ingest_group
    from snapdock.sources.live_capture import capture_run
    run = capture_run(spark, server, TOKEN, connection_id=7, run_id=1)
    assert run.payloads.count() == 3
    status = {r.table_name: (r.status, r.row_count)
              for r in ingest_group(spark, run.listings, run.schema_docs, run.metadata_docs,
                                    run.payloads, tempfile.mkdtemp(prefix="live-")).collect()}
    # customer declares c_comment, which the served rows lack: nullable, so it lands
    assert status == {"customer": ("landed", 150), "Order Details": ("landed", 3),
                      "a/b": ("landed", 0)}
