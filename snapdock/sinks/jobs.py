"""Landing jobs: one table's current snapshot, or a whole group from its listing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.catalog import (ORDER, latest_per, listed_tables, run_metadata,
                                        type_fallbacks, usable_listings)
from snapdock.operators.payloads import conformed_records, read_summaries
from snapdock.operators.snapshots import current_reads
from snapdock.session import materialize
from snapdock.sinks.landing import land_reads, landing_name, read_version

TABLE = ["connection_id", "table_name"]


def land_snapshot(spark: SparkSession, payloads: DataFrame, schema_docs: DataFrame,
                  connection_id: int, table_name: str, root: str) -> DataFrame:
    """Land one table's current snapshot as a new version and read the landed table back.

    The version is written first and the table's pointer switched after, in one
    pointer epoch; if writing fails, the previous version stays current. Reads that
    do not conform are never landed. Returns request_id and record per landed row.
    """
    mine = payloads.filter((F.col("connection_id") == connection_id)
                           & (F.col("table_name") == table_name))
    docs = schema_docs.filter(F.col("table_name") == table_name)
    chosen = current_reads(mine, docs)
    recs = conformed_records(mine, docs, chosen.select("request_id"))
    pointers = land_reads(spark, root, chosen, recs)
    mine_ptr = pointers.filter((F.col("connection_id") == connection_id)
                               & (F.col("table_name") == table_name))
    return read_version(spark, root, mine_ptr).select("request_id", "record")


def ingest_group(spark: SparkSession, listings: DataFrame, schema_docs: DataFrame,
                 metadata_docs: DataFrame, payloads: DataFrame, root: str) -> DataFrame:
    """Land every table each connection's latest listing names, from that listing's run.

    One status row per distinct listed name: ``landed`` with its row count when the
    run's payload conforms, else ``failed`` (the previous version stays current and
    the read is quarantined with its reasons). Landing is one partitioned write for
    all tables, then one pointer switch; a rerun skips tables already at their read.
    """
    listed = materialize(listed_tables(listings).select(*TABLE, "run_id").distinct(),
                         "ingest_listed")
    # Only the listing runs' payloads are decoded.
    in_runs = payloads.select("request_id", "run_id", "table_name").join(
        listed.select("run_id", "table_name"), ["run_id", "table_name"], "left_semi")
    reads = read_summaries(payloads, schema_docs, in_runs).select(
        "run_id", "table_name", "request_id", "fetched_at", "n_rows", "conforms", "status",
        "failures")
    per_run = latest_per(reads, ["run_id", "table_name"])
    keys = run_metadata(metadata_docs)
    status = (
        listed.join(per_run, ["run_id", "table_name"], "left")
        .join(keys, ["run_id", "table_name"], "left")
        .select(*TABLE, "run_id", "request_id", "fetched_at", "n_rows", "failures", "status",
                F.when(F.coalesce("conforms", F.lit(False)), "landed").otherwise("failed")
                .alias("outcome"), "primary_keys")
    )
    status = materialize(status, "ingest_status")
    ok = status.filter(F.col("outcome") == "landed")
    recs = conformed_records(payloads, schema_docs, ok.select("request_id"))
    land_reads(spark, root, ok.select(*TABLE, "request_id", "fetched_at", "n_rows"), recs,
               replace_only_newer=False)
    failed = status.filter(F.col("outcome") == "failed")
    reason = F.explode(F.coalesce(
        F.when(F.col("request_id").isNull(),
               F.array(F.struct(F.lit("no_payload").alias("reason"),
                                F.lit(None).cast("string").alias("column_name")))),
        F.when(F.col("status").isin("truncated", "not_arrow"),
               F.array(F.struct(F.col("status").alias("reason"),
                                F.lit(None).cast("string").alias("column_name")))),
        F.col("failures")))
    (failed.select(*TABLE, "run_id", "request_id", landing_name(F.col("table_name"))
                   .alias("landing_name"), reason.alias("r"))
     .select(*TABLE, "run_id", "request_id", "landing_name", "r.reason", "r.column_name")
     .write.mode("errorifexists").parquet(f"{root}/quarantine/attempt={uuid.uuid4().hex}"))
    return status.select(
        *TABLE, "request_id",
        F.col("outcome").alias("status"),
        F.when(F.col("outcome") == "landed", F.col("n_rows")).alias("row_count"),
        "primary_keys")


def consistent_group_snapshot(spark: SparkSession, listings: DataFrame, schema_docs: DataFrame,
                              payloads: DataFrame, root: str) -> DataFrame:
    """Publish each connection's tables together, from its newest run that read all of them.

    A run counts when every name in its listing has a conforming read, the newest of that
    name in the run. All versions are written before one pointer epoch makes them current, so
    readers never see tables of two runs, and tables that left the group are no longer published;
    a connection without a newer complete run keeps
    what it has. Declared types that fall back to string go to ``warnings/`` below ``root``.
    """
    listed = usable_listings(listings)
    reads = latest_per(read_summaries(payloads, schema_docs).select(
        "run_id", "table_name", *ORDER, "n_rows", "conforms"), ["run_id", "table_name"]).select(
        "run_id", "table_name", F.struct(*ORDER, "n_rows", "conforms").alias("read"))
    found = materialize(listed.join(reads, ["run_id", "table_name"], "left"), "group_reads")
    complete = found.groupBy("connection_id", *ORDER, "run_id").agg(
        F.min(F.coalesce("read.conforms", F.lit(False))).alias("complete")).filter("complete")
    newest = latest_per(complete.select("connection_id", *ORDER), ["connection_id"]).select("request_id")
    chosen = materialize(found.join(newest, "request_id", "left_semi").select(
        *TABLE, "run_id", "read.request_id", "read.fetched_at", "read.n_rows"), "group_snapshot")
    land_reads(spark, root, chosen.drop("run_id"),
               conformed_records(payloads, schema_docs, chosen.select("request_id")), replace_only_newer=False,
               whole_connections=True)
    type_fallbacks(schema_docs).join(chosen.select(*TABLE), TABLE, "left_semi").write.parquet(
        f"{root}/warnings/attempt={uuid.uuid4().hex}")
    return chosen.select(*TABLE, "run_id", "request_id", F.col("n_rows").alias("row_count"))
