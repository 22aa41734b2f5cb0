"""WARC archives: write web pages as records, and read records back whole.

Writing is plain DataFrame work. Every record is one row of text and ends with the blank
lines that end a WARC record, so Spark's own text writer makes the files and a lost
executor leaves no half-written one behind. A page that was stored before becomes a
``revisit`` record that refers to the first. Blocks above a size go on in ``continuation``
records.

Reading parses each file on its own, then puts segmented records together: continuations are
grouped by the record they started from, ordered by segment number, and checked against the
total length. Last, HTTP bodies are taken out of chunked transfer framing.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.session import fresh_subdir

END = "\r\n\r\n"
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
#: Records in a file; with the segment size this bounds the file that a reading task holds.
FILE_RECORDS = 2000
#: Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 100
_BATCH_BYTES = 8 << 20

RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "origin string, segment int, total long, complete boolean, block binary")


def _pieces(value: Column, size: int) -> Column:
    """A binary value in pieces of ``size`` bytes; none for an empty one."""
    count = F.ceil(F.octet_length(value) / size).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
        value, i * size + 1, F.lit(size)))).otherwise(F.array().cast("array<binary>"))


def _chunked(payload: Column, size: int) -> Column:
    """A payload in chunked transfer framing, as text."""
    chunks = F.transform(_pieces(payload, size), lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(chunks, ""), F.lit("0" + END))


def _header(name: str, value: Column) -> Column:
    """A header line; none for null. Line ends cannot stand in a header and become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "),
                               F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html",
               date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``pages`` to gzipped files in a new folder.

    The payload is the body in UTF-8, empty for null. Of rows with equal payloads of at least
    ``REVISIT_BYTES``, that with the smallest key (null last) is stored and the others refer
    to it. Record ids are ``urn:page:KEY:ROW``, so repeated keys and rows stay apart. Rows get
    their numbers in a copy below ``spark.checkpoint.dir``: pages that come out of a shuffle
    may stand in another order each time they are computed.
    """
    payload = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    numbered = fresh_subdir(pages.sparkSession, "materialized/pages")
    (pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
                  F.monotonically_increasing_id().alias("row")).withColumn("digest", F.sha2("payload", 256))
     .write.option("compression", "zstd").parquet(numbered))
    rows = pages.sparkSession.read.parquet(numbered)
    first = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull().alias("last"), "key", "row")).alias("first"))
             .where("n > 1").select("digest", "first"))
    name = lambda k, r: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("")), F.lit(":"),
                                 r.cast("string"), F.lit(">"))
    again = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    block = F.when(again, F.concat(status, _header("Content-Length", F.octet_length("payload")), F.lit("\r\n"))).otherwise(
        F.concat(status, F.lit("Transfer-Encoding: chunked" + END), _chunked(F.col("payload"), CHUNK_BYTES)))
    records = rows.join(first, "digest", "left").select(
        name(F.col("key"), F.col("row")).alias("id"), again.alias("again"), "url", "digest",
        F.when(again, name(F.col("first.key"), F.col("first.row"))).alias("refers"), block.cast("binary").alias("block"))
    count = F.ceil(F.octet_length("block") / segment_bytes)
    parts = records.select("*", F.posexplode(_pieces(F.col("block"), segment_bytes)).alias("at", "part")).withColumns(
        {"several": count > 1, "last": (F.col("at") == count - 1) & (count > 1)})
    start = F.col("at") == 0
    lines = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(~start, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(start, F.col("id")).otherwise(
            F.concat(F.expr("substring(id, 1, length(id) - 1)"), F.lit(":"), F.col("at") + 1, F.lit(">")))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(start, F.concat(F.lit("sha256:"), "digest"))),
        _header("WARC-Refers-To", F.when(start, F.col("refers"))),
        F.when(F.col("again"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
        .otherwise(""),
        _header("WARC-Segment-Number", F.when(F.col("several"), F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~start, F.col("id"))),
        _header("WARC-Segment-Total-Length", F.when(F.col("last"), F.octet_length("block"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("part")), F.lit("\r\n"), F.col("part").cast("string"))
    (parts.select(lines.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The contents of a gzipped or plain file in blocks, as far as they can be unpacked."""
    file = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    try:
        while block := file.read1(1 << 20):
            yield block
    except (EOFError, OSError, zlib.error):
        return


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped or plain, unpacked one after another.

    A record that is cut short comes back with what there is of it and ``complete`` false, one
    without a readable length with an empty block. Bytes between records that start none are
    passed over. A file that is cut or damaged ends there.
    """
    source, held = _unpacked(data), bytearray()

    def find(wanted: bytes) -> int:
        at, seen = -1, 0
        while (at := held.find(wanted, seen)) < 0 and (block := next(source, None)):
            seen = max(len(held) - len(wanted) + 1, 0)
            held.extend(block)
        return at

    while (at := find(b"WARC/")) >= 0:
        del held[:at]
        head_end = find(b"\r\n\r\n")
        head_end = len(held) if head_end < 0 else head_end
        fields = {}
        for line in bytes(held[:head_end]).split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            fields.setdefault(name.strip().lower().decode("latin-1"), value.strip().decode("utf-8", "replace"))
        size = fields.get("content-length", "")
        start = head_end + 4
        end = start + (int(size) if size.isdecimal() else 0)
        while len(held) < end and (block := next(source, None)):
            held.extend(block)
        number, total = fields.get("warc-segment-number", ""), fields.get("warc-segment-total-length", "")
        yield {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
               "payload_digest": fields.get("warc-payload-digest"), "origin": fields.get("warc-segment-origin-id"),
               "segment": int(number) if number.isdecimal() else None,
               "total": int(total) if total.isdecimal() else None,
               "complete": size.isdecimal() and end <= len(held), "block": bytes(held[start:end])}
        del held[:end]


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder's archive files as it stands there, segments apart."""
    ship(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(),
                                 "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORD.split(", "))])
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse_records(content.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """Whole records: those with continuations get the blocks of all their segments.

    ``complete`` is false where a segment is missing or cut, or where the total length does
    not fit; the block then holds the segments that there are, in order. A segment that
    occurs more than once counts once. Only segmented records are shuffled.
    """
    columns = ["record_id", "record_type", "uri", "refers_to", "payload_digest", "complete", "block"]
    parts = records.where("segment IS NOT NULL").withColumn("whole", F.coalesce("origin", "record_id"))
    joined = parts.dropDuplicates(["whole", "segment"]).groupBy("whole").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        F.min("complete").alias("complete"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[1:5]))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    whole = (F.col("complete") & (F.element_at("parts", -1)["segment"] == F.size("parts"))
             & F.coalesce(F.col("total") == F.octet_length("block"), F.lit(False)))
    return records.where("segment IS NULL").select(*columns).union(
        joined.withColumn("block", block).withColumn("complete", whole)
        .select(F.col("whole").alias("record_id"), *columns[1:]))


def dechunk(body: bytes) -> tuple[bytes, bool]:
    """A body without its chunked framing, and whether the framing was whole."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        digits = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        try:
            size = int(digits, 16)
        except ValueError:
            return b"".join(out), False
        if size <= 0:
            return b"".join(out), size == 0
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            return b"".join(out), False
        at += 2


def decode_http(block: bytes) -> dict:
    """Payload and declared length of an HTTP response; ``whole`` unless its framing broke."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    length = fields.get(b"content-length", b"")
    whole = True
    if b"chunked" in fields.get(b"transfer-encoding", b"").lower():
        body, whole = dechunk(body)
    return {"payload": body, "length": int(length) if length.isdigit() else None, "whole": whole}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records with the decoded ``payload`` of their HTTP response.

    ``length`` is the length that the response declares, which a revisit has in place of a
    payload; ``complete`` is false for records with missing, cut or badly framed parts.
    """
    records = join_segments(scan_records(spark, folder))

    @F.arrow_udf("struct<payload: binary, length: long, whole: boolean>")
    def decode(block: pa.Array) -> pa.Array:
        return pa.array([decode_http(b.as_py()) for b in block], pa.struct(
            [("payload", pa.binary()), ("length", pa.int64()), ("whole", pa.bool_())]))

    return records.withColumn("http", decode("block")).select(
        "record_id", "record_type", "uri", "refers_to", "payload_digest", "http.payload", "http.length",
        (F.col("complete") & F.col("http.whole")).alias("complete"))
