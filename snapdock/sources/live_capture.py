"""Capture one refresh run of a live server as recorded tables.

A refresh run asks for the listing, then for every listed table its schema,
metadata and read. ``capture_run`` does exactly that on executors, one table per
task, and spools the answers to the shared folder in the shapes of the recorded
tables (``listings``, ``schema_docs``, ``metadata_docs``, ``payloads``). Every job in
the library then runs on them unchanged; for example::

    run = capture_run(spark, base_url, token, connection_id=7)
    status = ingest_group(spark, run.listings, run.schema_docs, run.metadata_docs,
                          run.payloads, root)

A table whose request fails is recorded with its status (and no payload), so the
run's other tables still land. The token goes to the tasks that need it and into no
output. A read body must fit one binary cell (under 2 GiB).
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.operators.catalog import catalog_tables
from snapdock.session import materialize
from snapdock.sources.transport import Server, SnapshotSourceError, answer, server

ANSWERS_DDL = ("kind string, table_name string, fetched_at timestamp, http_status int, "
               "text_body string, binary_body binary")

_ANSWERS = pa.schema([("kind", pa.string()), ("table_name", pa.string()),
                      ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                      ("text_body", pa.string()), ("binary_body", pa.binary())])


@dataclass
class CapturedRun:
    run_id: int
    listings: DataFrame
    schema_docs: DataFrame
    metadata_docs: DataFrame
    payloads: DataFrame


def _answer(where: Server, kind: str, table: str | None) -> list[tuple]:
    """One request of a run as an answers row, with the whole body whatever its status.

    A request that nothing answered has no row.
    """
    now = dt.datetime.now(dt.timezone.utc)
    try:
        with answer(where, *(() if table is None else (table, kind))) as stream:
            status, body = 200, stream.read()
    except SnapshotSourceError as e:
        if e.status is None:
            return []
        status, body = e.status, e.body
    if kind == "read":
        return [(kind, table, now, status, None, body)]
    return [(kind, table, now, status, body.decode("utf-8", "replace"), None)]


def _fetch(where: Server):
    def run(batches):
        for batch in batches:
            rows = [row for t in batch.column("table_name").to_pylist()
                    for kind in ("schema", "metadata", "read") for row in _answer(where, kind, t)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_ANSWERS.names, r)) for r in rows], schema=_ANSWERS)
    return run


def capture_run(spark: SparkSession, base_url: str, token: str, verify_ssl=None,
                connection_id: int = 0, run_id: int | None = None, **options) -> CapturedRun:
    """Fetch one refresh run on executors and spool it as recorded tables.

    ``options`` are more options of the ``snapshot`` source, such as ``api_path``.
    """
    ship(spark)
    where = server({"base_url": base_url, "token": token, "verify_ssl": verify_ssl, **options})
    run_id = run_id if run_id is not None else int(time.time() * 1000)
    ids = F.abs(F.xxhash64(F.lit(run_id), F.col("kind"), F.col("table_name")))

    def listing(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_ANSWERS.names, r)) for r in _answer(where, "tables", None)], schema=_ANSWERS)

    listed = materialize(spark.range(1).mapInArrow(listing, ANSWERS_DDL), "capture_listing")
    listings = listed.select(
        ids.alias("request_id"), F.lit(connection_id).cast("bigint").alias("connection_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), "fetched_at", "http_status",
        F.col("text_body").alias("body"))
    names = catalog_tables(listings).select("table_name").distinct()
    # One table per task: each read is one request, and tables download in parallel.
    n = max(1, names.count())
    answers = materialize(names.repartition(n, "table_name").mapInArrow(_fetch(where),
                                                                        ANSWERS_DDL),
                          "capture_answers")
    base = answers.select(
        ids.alias("request_id"), F.lit(connection_id).cast("bigint").alias("connection_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), "kind", "table_name", "fetched_at",
        "http_status", "text_body", "binary_body")
    docs_cols = ["request_id", "connection_id", "run_id", "table_name", "fetched_at",
                 "http_status", F.col("text_body").alias("body")]
    return CapturedRun(
        run_id=run_id,
        listings=listings,
        schema_docs=base.filter(F.col("kind") == "schema").select(*docs_cols),
        metadata_docs=base.filter(F.col("kind") == "metadata").select(*docs_cols),
        payloads=base.filter((F.col("kind") == "read") & (F.col("http_status") == 200)).select(
            "request_id", "connection_id", "run_id", "table_name", "fetched_at",
            F.lit("application/vnd.apache.arrow.stream").alias("content_type"),
            F.col("binary_body").alias("body")),
    )
