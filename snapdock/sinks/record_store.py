"""Every version of every table, with each distinct record stored once.

Every refresh brings a whole table again, mostly rows that were there before. The store keeps

``records/``   each distinct record of a table, under a hash of its columns and texts;
``members/``   which records a version holds, and how often: a hash and a count each;
``versions/``  one row a version.

Each run adds an epoch to all three and writes ``versions`` last. Readers go by that one, so a
run that stops midway adds nothing, and the next one starts it over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.operators.payloads import conformed_records, headed_records
from snapdock.operators.snapshots import TABLE
from snapdock.session import materialize
from snapdock.sinks.landing import append_state, read_appended

RECORDS_DDL = "connection_id bigint, table_name string, record_id binary, record map<string,string>"
MEMBERS_DDL = ("connection_id bigint, table_name string, request_id bigint, fetched_at timestamp, "
               "record_id binary, copies bigint")
VERSIONS_DDL = "connection_id bigint, table_name string, request_id bigint, fetched_at timestamp"


def record_id(record: str) -> Column:
    """128 bits of a record's columns and texts, in any order of columns; null is no text."""
    return F.unhex(F.md5(F.to_json(F.array_sort(F.map_entries(record))).cast("binary")))


def store_versions(payloads: DataFrame, schema_docs: DataFrame, root: str) -> None:
    """Add every conforming read that the store lacks.

    New reads are decoded to hashes first. Those that hold a record never stored before are
    decoded again for the records alone; a read that brings nothing new is not.
    """
    spark = payloads.sparkSession
    stored = read_appended(spark, root, "versions", "versions", VERSIONS_DDL)
    unknown = payloads.select("request_id").distinct().join(stored, "request_id", "left_anti")
    rows = materialize(headed_records(payloads, schema_docs, unknown).select(
        *TABLE, "request_id", "fetched_at", "row_no",
        F.when(F.col("row_no") > 0, record_id("record")).alias("record_id")), "version_rows")
    versions = rows.filter("row_no = 0").select(*TABLE, "request_id", "fetched_at")
    if versions.isEmpty():
        return
    members = rows.filter("row_no > 0").groupBy(*TABLE, "request_id", "fetched_at", "record_id").agg(
        F.count("*").alias("copies"), F.min("row_no").alias("row_no"))
    known = read_appended(spark, root, "records", "versions", RECORDS_DDL).select(*TABLE, "record_id")
    news = materialize(members.groupBy(*TABLE, "record_id").agg(F.min(F.struct("request_id", "row_no")).alias("at"))
                       .join(known, [*TABLE, "record_id"], "left_anti")
                       .select("record_id", "at.request_id", "at.row_no"), "version_news")
    records = conformed_records(payloads, schema_docs, news.select("request_id").distinct()).join(
        news, ["request_id", "row_no"]).select(*TABLE, "record_id", "record")
    append_state(spark, root, {"records": records, "members": members.drop("row_no"), "versions": versions})


def read_version(spark: SparkSession, root: str, request_id: int) -> DataFrame:
    """The records of one version, each as often as its read held it, in any order."""
    members = read_appended(spark, root, "members", "versions", MEMBERS_DDL).filter(F.col("request_id") == request_id)
    records = read_appended(spark, root, "records", "versions", RECORDS_DDL)
    return members.join(records, [*TABLE, "record_id"]).select(
        *TABLE, "record", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def incremental_versions(payloads: DataFrame, schema_docs: DataFrame, root: str) -> DataFrame:
    """Store all versions; return each one's records and how many no earlier one of its table holds."""
    store_versions(payloads, schema_docs, root)
    spark = payloads.sparkSession
    versions = read_appended(spark, root, "versions", "versions", VERSIONS_DDL)
    members = read_appended(spark, root, "members", "versions", MEMBERS_DDL)
    sizes = members.groupBy("request_id").agg(F.sum("copies").alias("row_count"))
    news = members.groupBy(*TABLE, "record_id").agg(F.min(F.struct("fetched_at", "request_id")).alias("first")).groupBy(
        F.col("first.request_id").alias("request_id")).agg(F.count("*").alias("n_new"))
    return versions.join(sizes, "request_id", "left").join(news, "request_id", "left").select(
        *TABLE, "request_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"))
