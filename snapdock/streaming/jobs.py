"""Continuous jobs over the request log and the payload feed.

Each job reads a table as a stream of appended files, keeps its progress in a
checkpoint below the given root, and writes results so that a restart after a stop
neither loses nor repeats anything:

* append-only outputs use the file sink, whose commit log makes them exactly-once;
* results that change (window counts, landed versions) are merged in
  ``foreachBatch`` with absolute values into a new epoch of a versioned table, so a
  replayed micro-batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdock.operators.payloads import (conformed_records, with_schemas, summarize_with_schema,
                                         SUMMARY_DDL)
from snapdock.operators.requests import failed
from snapdock.operators.snapshots import current_reads
from snapdock.session import fresh_subdir, materialize, remove_written
from snapdock.sinks.landing import (current_pointers, land_reads, latest_epoch,
                                    write_epoch)

TABLE = ["connection_id", "table_name"]

WINDOW_DDL = ("endpoint string, window_start timestamp, n_requests bigint, n_failed bigint, "
              "total_elapsed_ms bigint")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def writer(df: DataFrame, root: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return w.trigger(availableNow=True) if available_now else w


def request_log_dedup_stream(spark: SparkSession, log_stream: DataFrame, root: str,
                             available_now: bool = True) -> DataFrame:
    """Write the request log to a clean table with every request exactly once.

    A copy may arrive at any later point, so the deduplication state keeps every
    request id (a RocksDB state store keeps it on disk). The file sink appends each
    micro-batch once, guarded by the checkpoint's commit log.
    """
    q = (writer(log_stream.dropDuplicates(["request_id"]), root, available_now)
         .format("parquet").option("path", f"{root}/clean").outputMode("append").start())
    if not available_now:
        return q
    run_to_end(q)
    return spark.read.schema(log_stream.schema).parquet(f"{root}/clean")


def request_rate_windows(spark: SparkSession, log_stream: DataFrame, root: str,
                         available_now: bool = True) -> DataFrame:
    """Hourly requests, failures and time spent per endpoint, by event time.

    Rows may arrive in any order and any time after their event, and a copy of a
    request may come at any later point, so no watermark evicts state: the window
    state is one row per (endpoint, hour), and the deduplication state keeps request
    ids on disk in the RocksDB state store. Updated windows are merged into the
    result table by key in each micro-batch, with absolute counts.
    """
    events = log_stream.dropDuplicates(["request_id"])
    counts = events.groupBy(F.window("requested_at", "1 hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(failed(F.col("http_status")), 1)).alias("n_failed"),
        F.sum("elapsed_ms").alias("total_elapsed_ms"),
    ).select("endpoint", F.col("window.start").alias("window_start"), "n_requests",
             "n_failed", "total_elapsed_ms")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Written once, by one task a state partition; the merge reads only the updated windows.
        batch = materialize(batch, "window_updates")
        if batch.isEmpty():
            return
        current = latest_epoch(spark, root, "windows", WINDOW_DDL)
        kept = current.join(batch.select("endpoint", "window_start"),
                            ["endpoint", "window_start"], "left_anti")
        write_epoch(spark, root, "windows", kept.unionByName(batch).hint("rebalance"))

    q = writer(counts, root, available_now).outputMode("update").foreachBatch(merge).start()
    if not available_now:
        return q
    run_to_end(q)
    return latest_epoch(spark, root, "windows", WINDOW_DDL)


def payload_stream_validation(spark: SparkSession, payload_stream: DataFrame,
                              schema_docs: DataFrame, root: str,
                              available_now: bool = True) -> DataFrame:
    """Validate payloads as they arrive; failing reads go to a quarantine table.

    Each request is handled once (its id is kept in the deduplication state). The
    declared schemas are a static lookup joined to the stream. Quarantine rows are
    the conformance failures of decodable reads, plus one row for each body that is
    truncated or not Arrow at all.
    """
    # Copies decode to equal summaries: dropped after decoding, so no body is shuffled.
    summaries = with_schemas(payload_stream, schema_docs).mapInArrow(
        summarize_with_schema, SUMMARY_DDL).dropDuplicates(["request_id"])
    decodable = F.col("status").isin("ok", "empty")
    reasons = F.when(~decodable, F.array(F.struct(
        F.col("status").alias("reason"), F.lit(None).cast("string").alias("column_name")))
    ).otherwise(F.col("failures"))
    rows = (summaries.filter(~F.coalesce(F.col("conforms"), F.lit(False)))
            .select("request_id", F.explode(reasons).alias("f"))
            .select("request_id", "f.reason", "f.column_name"))
    q = (writer(rows, root, available_now).format("parquet")
         .option("path", f"{root}/quarantine").outputMode("append").start())
    if not available_now:
        return q
    run_to_end(q)
    return spark.read.schema("request_id bigint, reason string, column_name string").parquet(
        f"{root}/quarantine")


def snapshot_refresh(spark: SparkSession, payload_stream: DataFrame, schema_docs: DataFrame,
                     root: str, available_now: bool = True) -> DataFrame:
    """Keep each table's landed copy equal to its newest conforming read.

    Every micro-batch picks, per table, its newest conforming read and lands it when
    it is newer (fetched_at, request_id) than the landed version; older late reads,
    repeated deliveries and non-conforming reads leave the landed version in place.
    A replayed micro-batch finds its versions already landed and changes nothing.

    A micro-batch is written once and removed when it has landed. As files, its reads are chosen
    without their bodies, no body is shuffled, and only the newest are decoded.
    """
    landing_root = f"{root}/landed"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        folder = fresh_subdir(spark, "refresh_batches")
        batch.write.parquet(folder)
        try:
            reads = spark.read.schema(batch.schema).parquet(folder)
            chosen = current_reads(reads, schema_docs)
            recs = conformed_records(reads, schema_docs, chosen.select("request_id"))
            land_reads(spark, landing_root, chosen.drop("run_id"), recs, replace_only_newer=True)
        finally:
            remove_written(spark, folder)

    q = writer(payload_stream, root, available_now).foreachBatch(refresh).start()
    if not available_now:
        return q
    run_to_end(q)
    return current_pointers(spark, landing_root).select(
        *TABLE, "request_id", "fetched_at", "row_count")
