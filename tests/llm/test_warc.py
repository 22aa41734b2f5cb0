"""Archive round trips, segments in any order, and broken records (all made up)."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from snapdock.llm import warc
from snapdock.session import fresh_subdir


def test_round_trip(spark):
    long = "ä€ line\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(5, "http://a/\r\nX: y", long), (3, "http://b", long), (9, None, long), (1, "u", None), (2, "u", ""),
             (4, "u", "short"), (6, "u", "short"), (None, "u", "x" * 100), (7, "u", "x" * 100), (7, "u", "x" * 100),
             (8, "u", "y" * 99), (10, "u", "y" * 99), (None, None, None)]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    folder = fresh_subdir(spark, "warc-test")
    warc.write_warc(frame, folder, segment_bytes=10_000)
    assert warc.scan_records(spark, folder).where("record_type = 'continuation'").count() > 5
    got = warc.read_warc(spark, folder).collect()
    assert len(got) == len(pages) and all(r.complete for r in got)
    stored = {}
    for r in got:
        key = r.record_id.split(":")[2]
        stored.setdefault(key, []).append(r)
        if r.record_type == "response":
            assert r.payload_digest == "sha256:" + hashlib.sha256(r.payload).hexdigest()
    of = lambda k: stored[str(k)][0]
    assert of(3).payload.decode() == long and of(3).record_type == "response"
    assert of(5).refers_to == of(9).refers_to == of(3).record_id and of(5).length == len(long.encode())
    assert of(1).payload == b"" and {of(k).record_type for k in (1, 2, 4, 6, 8, 10)} == {"response"}
    assert sorted(r.record_type for r in stored["7"]) == ["response", "revisit"]
    assert sorted(r.record_type for r in stored[""]) == ["response", "revisit"]


def record(kind: str, name: str, block: bytes, **fields) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"Content-Length: {len(block)}",
             *(f"WARC-{k.replace('_', '-')}: {v}" for k, v in fields.items())]
    return ("WARC/1.0\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_segments_across_files_and_broken_ones(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5;x=1\r\nhello\r\n3\r\n\xff\x00\n\r\n0\r\n\r\n"
    tail = record("continuation", "c", body[60:], Segment_Number=3, Segment_Origin_ID="a", Segment_Total_Length=len(body))
    (tmp_path / "1.warc").write_bytes(tail + record("response", "cut", body)[:-40])
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(record("response", "a", body[:20], Segment_Number=1))
                                         + gzip.compress(tail))
    (tmp_path / "3.warc").write_bytes(
        record("continuation", "b", body[20:60], Segment_Number=2, Segment_Origin_ID="a")
        + record("response", "lost", body[:20], Segment_Number=1) + record("response", "plain", b"HTTP/1.1 200 OK\r\n\r\nhi"))
    (tmp_path / "4.warc").write_bytes(b"")
    got = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert got["a"].payload == b"hello\xff\x00\n" and got["a"].complete and got["a"].record_type == "response"
    assert got["plain"].payload == b"hi" and got["plain"].complete
    assert not got["cut"].complete and not got["lost"].complete and set(got) == {"a", "plain", "cut", "lost"}


def test_cut_archive(tmp_path):
    noise = bytes(i * i % 251 for i in range(3 << 20))
    packed = gzip.compress(record("response", "a", b"hi")) + gzip.compress(record("response", "b", noise))
    whole, cut = (list(warc.parse_records(packed[:n])) for n in (len(packed), len(packed) - 900))
    assert [(r["record_id"], r["complete"]) for r in whole] == [("a", True), ("b", True)] and whole[1]["block"] == noise
    assert [(r["record_id"], r["complete"]) for r in cut] == [("a", True), ("b", False)]
    assert noise.startswith(cut[1]["block"])
    unsized = b"WARC/1.0\r\nWARC-Record-ID: x\r\n\r\nlost" + record("response", "c", b"ok")
    assert [(r["record_id"], r["block"], r["complete"]) for r in warc.parse_records(unsized)] == [
        ("x", b"", False), ("c", b"ok", True)]


def test_shuffled_pages_store_a_payload_once(spark):
    pages = spark.range(600, numPartitions=7).repartition(5).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(cast(id % 3 AS string), 200) AS html")
    folder = fresh_subdir(spark, "warc-test")
    warc.write_warc(pages, folder)
    got = warc.read_warc(spark, folder).collect()
    stored = {r.record_id: r.payload for r in got if r.record_type == "response"}
    assert len(got) == 600 and sorted(stored.values()) == [b"0" * 200, b"1" * 200, b"2" * 200]
    assert {r.refers_to for r in got if r.record_type == "revisit"} == set(stored)


def test_no_pages(spark):
    folder = fresh_subdir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).select(F.count("*")).first()[0] == 0
