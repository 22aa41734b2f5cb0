"""Current and past snapshots of served tables, and their row counts over time.

A table's *current snapshot* is its conforming read with the greatest
``fetched_at`` (ties: greatest ``request_id``). Every refresh brings a whole table
again, so bodies are tried from the newest on, and an older one only where all newer
ones of its table failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdock.operators.catalog import ORDER, catalog_tables, latest_per, run_metadata
from snapdock.session import materialize
from snapdock.operators.payloads import (SCHEMA_OK, conformed_records, declared_schemas,
                                         physical_records, read_summaries)

TABLE = ["connection_id", "table_name"]


def conforming_reads(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """One row per conforming read: its table, time, run and record count."""
    return read_summaries(payloads, schema_docs).filter("conforms").select(
        *TABLE, "request_id", "run_id", "fetched_at", "n_rows")


def newest_accepted(reads: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each table's newest read that ``judge`` accepts, as ``judge`` returns it.

    ``reads`` has one row a read and no body. ``judge`` gets reads and returns the accepted
    ones. First it gets each table's newest read, then, for tables without an accepted one,
    older reads, four times as many each round, so even a table whose reads all fail takes few
    rounds.
    """
    newest_first = Window.partitionBy(*TABLE).orderBy(*(F.col(c).desc() for c in ORDER))
    waiting = materialize(reads.withColumn("place", F.row_number().over(newest_first)), "reads_newest_first")
    found, tried, count = None, 0, 1
    while found is None or not waiting.filter(F.col("place") > tried).isEmpty():
        batch = waiting.filter((F.col("place") > tried) & (F.col("place") <= tried + count)).drop("place")
        accepted = materialize(latest_per(judge(batch), TABLE), "accepted_reads")
        found = accepted if found is None else found.unionByName(accepted)
        waiting = waiting.join(accepted.select(*TABLE), TABLE, "left_anti")
        tried, count = tried + count, count * 4
    return found


def current_reads(payloads: DataFrame, schema_docs: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Each table's newest conforming read, optionally not after ``as_of``.

    Reads whose run declared no landable schema cannot conform and are not decoded.
    """
    reads = payloads.select(*TABLE, "request_id", "run_id", "fetched_at").distinct()
    if as_of is not None:
        reads = reads.filter(F.col("fetched_at") <= F.lit(as_of))
    landable = declared_schemas(schema_docs).filter(F.col("schema_state") == SCHEMA_OK).select("run_id", "table_name")
    return newest_accepted(
        reads.join(landable, ["run_id", "table_name"], "left_semi"),
        lambda tried: read_summaries(payloads, schema_docs, tried).filter("conforms").select(
            *TABLE, "request_id", "run_id", "fetched_at", "n_rows"))


def records_of(payloads: DataFrame, schema_docs: DataFrame, reads: DataFrame) -> DataFrame:
    return conformed_records(payloads, schema_docs, reads.select("request_id"))


def current_snapshots(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Every record of every table's current snapshot, tagged with its table."""
    recs = records_of(payloads, schema_docs, current_reads(payloads, schema_docs))
    return recs.select(*TABLE, "request_id", "row_no", "record")


def snapshot_scan(payloads: DataFrame, schema_docs: DataFrame, connection_id: int,
                  table_name: str) -> DataFrame:
    """Every record of one table's current snapshot, as the source's table read gives it.

    The table filter reaches the Parquet scan, so only that table's payloads are read.
    """
    mine = payloads.filter((F.col("connection_id") == connection_id)
                           & (F.col("table_name") == table_name))
    docs = schema_docs.filter(F.col("table_name") == table_name)
    recs = records_of(mine, docs, current_reads(mine, docs))
    return recs.select("request_id", "row_no", "record")


def snapshot_as_of(payloads: DataFrame, schema_docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every table as it stood at ``as_of``, from its newest conforming read by then."""
    recs = records_of(payloads, schema_docs, current_reads(payloads, schema_docs, as_of))
    return recs.select(*TABLE, "request_id", "row_no", "record")


def largest_tables_topk(payloads: DataFrame, schema_docs: DataFrame, k: int = 20) -> DataFrame:
    """The k tables whose current snapshot holds the most rows (a top-k, not a full sort)."""
    top = current_reads(payloads, schema_docs).orderBy(
        F.col("n_rows").desc(), F.col("connection_id").asc(),
        F.encode("table_name", "UTF-8").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("connection_id").asc(),
                       F.encode("table_name", "UTF-8").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *TABLE, "request_id",
                      "n_rows")


def _profile_base(payloads: DataFrame, schema_docs: DataFrame):
    cur = current_reads(payloads, schema_docs)
    cols = declared_schemas(schema_docs).select("run_id", "table_name",
                                                F.explode("decl").alias("d"))
    declared = cur.join(cols, ["run_id", "table_name"]).select(
        *TABLE, "request_id", "n_rows", F.col("d.column_name").alias("column_name"))
    cells = records_of(payloads, schema_docs, cur).select(
        *TABLE, F.explode("record").alias("column_name", "value"))
    return declared, cells


def column_profile(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Exact per-column profile of each current snapshot: nulls, distinct values, extremes.

    Texts compare by UTF-8 bytes, Spark's ordering of strings.
    """
    declared, cells = _profile_base(payloads, schema_docs)
    stats = cells.groupBy(*TABLE, "column_name").agg(
        F.count("value").alias("n_values"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_text"),
        F.max("value").alias("max_text"),
    )
    return declared.join(stats, [*TABLE, "column_name"], "left").select(
        *TABLE, "column_name", "n_rows",
        (F.col("n_rows") - F.coalesce("n_values", F.lit(0))).alias("n_null"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_text", "max_text",
    )


def column_profile_approx(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Per-column profile with exact null counts and HyperLogLog distinct counts."""
    declared, cells = _profile_base(payloads, schema_docs)
    stats = cells.groupBy(*TABLE, "column_name").agg(
        F.count("value").alias("n_values"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", 15)).alias("n_est"))
    return (
        declared.join(stats, [*TABLE, "column_name"], "left")
        .select(*TABLE, "column_name", "n_rows",
                (F.col("n_rows") - F.coalesce("n_values", F.lit(0))).alias("n_null"),
                F.coalesce("n_est", F.lit(0)).cast("bigint").alias("n_distinct_est"))
    )


def empty_replacement_guard(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Conforming empty reads that would replace a non-empty table."""
    reads = conforming_reads(payloads, schema_docs)
    w = Window.partitionBy(*TABLE).orderBy(*ORDER)
    return (
        reads.withColumn("prev_request_id", F.lag("request_id").over(w))
        .withColumn("prev_rows", F.lag("n_rows").over(w))
        .filter((F.col("n_rows") == 0) & (F.col("prev_rows") > 0))
        .select(*TABLE, "request_id", "prev_request_id", "prev_rows")
    )


# Origin of the growth trend's day axis.
TREND_EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def table_growth_trend(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Least-squares growth in rows per day of each table's conforming reads."""
    reads = conforming_reads(payloads, schema_docs)
    x = ((F.unix_micros("fetched_at") - F.lit(int(TREND_EPOCH.timestamp() * 1_000_000)))
         / F.lit(86_400_000_000.0))
    pts = reads.select(*TABLE, *ORDER, x.alias("x"), F.col("n_rows").cast("double").alias("y"))
    return (
        pts.groupBy(*TABLE).agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.count_distinct("x").alias("n_x"),
            F.min(F.struct(*ORDER, "y")).alias("first"),
            F.max(F.struct(*ORDER, "y")).alias("last"),
            F.regr_slope("y", "x").alias("slope_rows_per_day"),
        )
        .filter(F.col("n_x") >= 2)
        .select(*TABLE, "n_reads", F.col("first.y").cast("bigint").alias("first_rows"),
                F.col("last.y").cast("bigint").alias("last_rows"), "slope_rows_per_day")
    )


def table_freshness(listings: DataFrame, payloads: DataFrame, schema_docs: DataFrame,
                    stale_hours: float = 48.0) -> DataFrame:
    """Age of each listed table's newest conforming snapshot, against the newest delivery."""
    ref = payloads.agg(F.max("fetched_at")).scalar()
    last = current_reads(payloads, schema_docs).select(*TABLE, F.col("fetched_at").alias("last_ok_at"))
    listed = catalog_tables(listings).select(*TABLE).distinct()
    age = (F.unix_micros(ref) - F.unix_micros("last_ok_at")) / F.lit(3_600_000_000.0)
    return (
        listed.join(last, TABLE, "left")
        .select(*TABLE, "last_ok_at", age.alias("age_hours"))
        .withColumn("stale", F.col("last_ok_at").isNull() | (F.col("age_hours") > stale_hours))
    )


def listing_vs_reads(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    listed = catalog_tables(listings).select(*TABLE).distinct().withColumn("listed", F.lit(True))
    read = (read_summaries(payloads).filter("decodable").select(*TABLE).distinct()
            .withColumn("read", F.lit(True)))
    j = listed.join(read, TABLE, "full_outer")
    return j.filter(F.col("listed").isNull() | F.col("read").isNull()).select(
        *TABLE, F.when(F.col("read").isNull(), "never_read").otherwise("unlisted").alias("issue"))


def group_summary(connections: DataFrame, listings: DataFrame, payloads: DataFrame,
                  schema_docs: DataFrame, request_log: DataFrame) -> DataFrame:
    conns = connections.select("connection_id", "group_name")
    listed = catalog_tables(listings).select(*TABLE).distinct()
    rows = current_reads(payloads, schema_docs).select(*TABLE, "n_rows")
    per_table = listed.join(rows, TABLE, "left").groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("n_tables"), F.sum(F.coalesce("n_rows", F.lit(0))).alias("n_rows"))
    reqs = request_log.select("connection_id", "request_id").distinct().groupBy(
        "connection_id").agg(F.count(F.lit(1)).alias("n_requests"))
    return (
        conns.join(per_table, "connection_id", "left").join(reqs, "connection_id", "left")
        .groupBy("group_name").agg(
            F.count(F.lit(1)).alias("n_connections"),
            F.sum(F.coalesce("n_tables", F.lit(0))).cast("bigint").alias("n_tables"),
            F.sum(F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
            F.sum(F.coalesce("n_requests", F.lit(0))).cast("bigint").alias("n_requests"),
        )
    )


def latest_decodable_reads(payloads: DataFrame, ok_only: bool = False) -> DataFrame:
    """Each table's newest read with a whole body; with ``ok_only`` not an empty one."""
    def judge(tried: DataFrame) -> DataFrame:
        s = read_summaries(payloads, request_ids=tried)
        return s.filter(F.col("status") == "ok" if ok_only else F.col("decodable")).select(
            *TABLE, *ORDER, "run_id", "status", "physical")

    return newest_accepted(payloads.select(*TABLE, *ORDER).distinct(), judge)


def duplicate_records(payloads: DataFrame) -> DataFrame:
    """Records repeated whole within each table's latest complete read."""
    reads = latest_decodable_reads(payloads, ok_only=True)
    recs = physical_records(payloads, reads.select("request_id"))
    entries = F.array_sort(F.map_entries("record"))
    return (
        recs.groupBy(*TABLE, "request_id", entries.alias("entries"))
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(*TABLE, "request_id", F.map_from_entries("entries").alias("record"), "n_copies")
    )


def primary_key_violations(payloads: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Key values that repeat or hold a null in each table's latest decodable read.

    The key comes from the metadata document of the read's own run; keys naming a
    column the payload lacks are not checked.
    """
    reads = latest_decodable_reads(payloads).join(run_metadata(metadata_docs),
                                                  ["run_id", "table_name"])
    reads = reads.filter(
        F.col("primary_keys").isNotNull() & (F.size("primary_keys") > 0)
        & F.forall("primary_keys", lambda k: F.exists(
            F.coalesce("physical", F.array().cast("array<struct<column_name:string,"
                                                  "arrow_type:string>>")),
            lambda p: p["column_name"] == k)))
    # Used twice below: written once, so bodies are summarized once.
    reads = materialize(reads.select("request_id", "primary_keys"), "keyed_latest_reads")
    recs = physical_records(payloads, reads).join(reads, "request_id")
    key_values = F.transform("primary_keys", lambda k: F.col("record")[k])
    return (
        recs.groupBy(*TABLE, "request_id", key_values.alias("key_values"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter((F.col("n_records") > 1) | F.exists("key_values", lambda v: v.isNull()))
    )
