"""Landing versions and continuous jobs: whole replacement, restarts, exactly-once output.

The tables here are derived from the test tables by splitting them into several
files, so streams see several micro-batches; no row is changed.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from helpers import duck, rows
from snapdock.operators import payloads as P
from snapdock.operators import snapshots as S
from snapdock.sinks import jobs
from snapdock.sources.tables import SCHEMAS, ServiceTables
from snapdock.streaming import jobs as streams


def split_copy(data_dir: str, name: str, parts: int, out_root: str) -> str:
    """Copy a table as ``parts`` files in file order, under a new folder."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    folder = os.path.join(out_root, name)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def stream_of(spark, folder: str, name: str, files_per_batch: int = 1):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def test_land_snapshot_replaces_whole(spark, sf001):
    t = ServiceTables(spark, sf001)
    root = tempfile.mkdtemp(prefix="land-")
    cur = S.current_reads(t.payloads, t.schema_docs).filter(
        "connection_id = 4242 and table_name = 'Order Details'").collect()
    first = jobs.land_snapshot(spark, t.payloads, t.schema_docs, 4242, "Order Details", root)
    assert first.count() == cur[0].n_rows
    assert {r.request_id for r in first.select("request_id").distinct().collect()} == \
        {cur[0].request_id}
    # landing again finds the version in place and writes nothing new
    before = sorted(os.listdir(os.path.join(root, "data")))
    again = jobs.land_snapshot(spark, t.payloads, t.schema_docs, 4242, "Order Details", root)
    assert sorted(os.listdir(os.path.join(root, "data"))) == before
    assert again.count() == first.count()


def test_request_log_dedup_stream_survives_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="dedup-")
    folder = split_copy(odd, "request_log", 4, scratch)
    root, later = os.path.join(scratch, "job"), {}
    for name in sorted(os.listdir(folder))[2:]:
        later[name] = pq.read_table(os.path.join(folder, name))
        os.remove(os.path.join(folder, name))
    # The first run is stopped when it has seen two files; the others come before the second.
    q = (streams.request_log_dedup_stream(spark, stream_of(spark, folder, "request_log"), root,
                                          available_now=False))
    q.processAllAvailable()
    q.stop()
    for name, table in later.items():
        pq.write_table(table, os.path.join(folder, name))
    out = streams.request_log_dedup_stream(spark, stream_of(spark, folder, "request_log"), root)
    want = duck(odd, "SELECT DISTINCT * FROM request_log", ["request_log"])
    assert rows(out) == want


def test_request_rate_windows_equal_batch_counts(spark, odd):
    scratch = tempfile.mkdtemp(prefix="windows-")
    folder = split_copy(odd, "request_log", 3, scratch)
    got = streams.request_rate_windows(spark, stream_of(spark, folder, "request_log"),
                                       os.path.join(scratch, "job"))
    want = duck(odd, """
        SELECT endpoint, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
               count(*), count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400),
               sum(elapsed_ms)
        FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL""", ["request_log"])
    assert rows(got) == want


def test_request_windows_merge_reads_written_updates(spark, odd, monkeypatch):
    merged, write = [], streams.write_epoch
    monkeypatch.setattr(streams, "write_epoch", lambda session, root, folder, df: (
        merged.append(df.inputFiles()), write(session, root, folder, df))[1])
    scratch = tempfile.mkdtemp(prefix="windows-")
    folder = split_copy(odd, "request_log", 1, scratch)
    streams.request_rate_windows(spark, stream_of(spark, folder, "request_log"), os.path.join(scratch, "job"))
    # The counts come from files, so no single task runs all partitions of the stream's state.
    assert merged and all(any("window_updates" in f for f in files) for files in merged)


def test_payload_stream_validation_matches_batch(spark, odd):
    scratch = tempfile.mkdtemp(prefix="validate-")
    folder = split_copy(odd, "payloads", 3, scratch)
    t = ServiceTables(spark, odd)
    got = streams.payload_stream_validation(spark, stream_of(spark, folder, "payloads"),
                                            t.schema_docs, os.path.join(scratch, "job"))
    fails = rows(P.conform_failures(t.payloads, t.schema_docs))
    bad = [(r.request_id, r.status, None) for r in P.payload_integrity(t.payloads).collect()
           if r.status in ("truncated", "not_arrow")]
    assert rows(got) == sorted(fails + bad, key=repr)


def test_snapshot_refresh_keeps_newest_conforming(spark, odd):
    scratch = tempfile.mkdtemp(prefix="refresh-")
    folder = split_copy(odd, "payloads", 3, scratch)
    t = ServiceTables(spark, odd)
    got = streams.snapshot_refresh(spark, stream_of(spark, folder, "payloads"), t.schema_docs,
                                   os.path.join(scratch, "job"))
    want = S.current_reads(t.payloads, t.schema_docs).select(
        "connection_id", "table_name", "request_id", "fetched_at", "n_rows")
    assert rows(got) == rows(want)
