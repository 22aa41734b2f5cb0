"""Readers for the service's recorded tables.

A refresh host records every answer the server gave it: table listings, schema and
metadata documents, Arrow payloads, and one request-log row per HTTP request. Each
table is a Parquet dataset below one folder, named after the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_TABLES = (
    "connections", "listings", "schema_docs", "metadata_docs", "payloads", "request_log",
)

# Declared schemas of the recorded tables; reading with them avoids inference and
# lets streams start without listing files first.
SCHEMAS = {
    "connections": (
        "connection_id bigint, group_name string, base_url string, token_fingerprint string, "
        "verify_ssl string, created_at timestamp, revoked_at timestamp"
    ),
    "listings": (
        "request_id bigint, connection_id bigint, run_id bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "schema_docs": (
        "request_id bigint, connection_id bigint, run_id bigint, table_name string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "metadata_docs": (
        "request_id bigint, connection_id bigint, run_id bigint, table_name string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "payloads": (
        "request_id bigint, connection_id bigint, run_id bigint, table_name string, "
        "fetched_at timestamp, content_type string, body binary"
    ),
    "request_log": (
        "request_id bigint, run_id bigint, connection_id bigint, endpoint string, "
        "table_name string, path string, requested_at timestamp, http_status int, "
        "elapsed_ms bigint, response_bytes bigint, error string, logged_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One recorded table as a DataFrame (Parquet, pruned and filtered by Catalyst)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One recorded table as a stream of appended Parquet files, in file order.

    The table is either a folder that receives new files, or a single file; a single
    file streams from its folder with a name filter, so new files of the same name
    pattern in other folders are not picked up.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


class ServiceTables:
    """Lazy access to the recorded tables below one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
