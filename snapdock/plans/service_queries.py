"""Ready-to-run jobs over a folder of recorded service tables.

Every function takes a SparkSession and the folder holding the tables
(``connections``, ``listings``, ``schema_docs``, ``metadata_docs``, ``payloads``,
``request_log``) and returns a DataFrame. Jobs that land tables or run streams keep
their state in ``root``, from which a later call goes on; without one, in a new folder
below the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapdock.operators import (catalog, connections, history, keys, payloads, read_duration,
                                 read_changes, requests, snapshots)
from snapdock.session import ENGINE_CONF, fresh_subdir, materialize
from snapdock.sinks import combined, jobs, record_store, version_log
from snapdock.sources.tables import ServiceTables, read_stream
from snapdock.streaming import jobs as streams
from snapdock.streaming import refresh_watch

# The table that single-table jobs serve by default: the busiest connection's
# order details (table names compare exactly).
DEFAULT_CONNECTION = 4242
DEFAULT_TABLE = "Order Details"

# The moment snapshot_as_of reconstructs.
AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

# Hours after which a landed table counts as stale.
STALE_HOURS = 48.0


# Session settings that decide results, where a stream keeps its state, or how much of the payloads
# a Python worker holds; they hold for every job here, also in a session that was not made by this
# package.
NEEDED = ("spark.sql.variant.allowDuplicateKeys", "spark.sql.streaming.stateStore.providerClass",
          "spark.sql.execution.arrow.maxBytesPerBatch")


def _t(spark: SparkSession, data_dir: str) -> ServiceTables:
    for key in NEEDED:
        spark.conf.set(key, ENGINE_CONF[key])
    return ServiceTables(spark, data_dir)


# ------------------------------------------------------------------------- catalog

def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_tables(_t(spark, data_dir).listings)


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_columns(_t(spark, data_dir).schema_docs)


def catalog_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_metadata(_t(spark, data_dir).metadata_docs)


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return catalog.catalog_overview(t.listings, t.schema_docs, t.metadata_docs)


def declared_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.declared_type_usage(_t(spark, data_dir).schema_docs)


def ingestion_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return catalog.ingestion_type_mismatch(t.listings, t.metadata_docs)


def missing_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return catalog.missing_key_columns(t.schema_docs, t.metadata_docs)


def type_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.type_fallbacks(_t(spark, data_dir).schema_docs)


def invalid_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.invalid_decimals(_t(spark, data_dir).schema_docs)


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listing_quarantine(_t(spark, data_dir).listings)


def schema_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.schema_doc_quarantine(_t(spark, data_dir).schema_docs)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.schema_drift(_t(spark, data_dir).schema_docs)


def merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.merged_schema(_t(spark, data_dir).schema_docs)


def landing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.landing_names(_t(spark, data_dir).listings)


def deletes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return catalog.deletes_scan(t.listings, t.metadata_docs)


# ------------------------------------------------------------------------ payloads

def payload_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_integrity(_t(spark, data_dir).payloads)


def arrow_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.arrow_payload_scan(_t(spark, data_dir).payloads)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return payloads.conform_to_schema(t.payloads, t.schema_docs)


def conform_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing reads with their reasons to a new quarantine table, and return it."""
    t = _t(spark, data_dir)
    return materialize(payloads.conform_failures(t.payloads, t.schema_docs), "quarantine")


def row_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return payloads.row_count_history(t.payloads, t.schema_docs)


def table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return payloads.table_quality(t.payloads, t.schema_docs)


def payload_schema_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return payloads.payload_schema_mismatch(t.payloads, t.schema_docs)


def transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.transfer_volume(_t(spark, data_dir).payloads)


# ----------------------------------------------------------------------- snapshots

def current_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.current_snapshots(t.payloads, t.schema_docs)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.snapshot_scan(t.payloads, t.schema_docs, DEFAULT_CONNECTION, DEFAULT_TABLE)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.snapshot_as_of(t.payloads, t.schema_docs, AS_OF)


def largest_tables_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.largest_tables_topk(t.payloads, t.schema_docs, 20)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.column_profile(t.payloads, t.schema_docs)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.column_profile_approx(t.payloads, t.schema_docs)


def empty_replacement_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.empty_replacement_guard(t.payloads, t.schema_docs)


def table_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.table_growth_trend(t.payloads, t.schema_docs)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.table_freshness(t.listings, t.payloads, t.schema_docs, STALE_HOURS)


def listing_vs_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.listing_vs_reads(t.listings, t.payloads)


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.group_summary(t.connections, t.listings, t.payloads, t.schema_docs,
                                   t.request_log)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.duplicate_records(_t(spark, data_dir).payloads)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return snapshots.primary_key_violations(t.payloads, t.metadata_docs)


# ------------------------------------------------------------------------- history

def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.snapshot_diff(t.payloads, t.schema_docs, t.metadata_docs)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.change_counts(t.payloads, t.schema_docs, t.metadata_docs)


def row_history(spark: SparkSession, data_dir: str,
                root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return history.row_history_into(t.payloads, t.schema_docs, t.metadata_docs,
                                    root or fresh_subdir(spark, "row_history"))


def keyed_upsert(spark: SparkSession, data_dir: str,
                 root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return history.keyed_upsert_into(t.payloads, t.schema_docs, t.metadata_docs,
                                     root or fresh_subdir(spark, "keyed_upsert"))


def reappearing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.reappearing_keys(t.payloads, t.schema_docs, t.metadata_docs)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return history.distinct_keys_approx(t.payloads, t.schema_docs, t.metadata_docs)


def redundant_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return read_changes.redundant_reads(t.payloads, t.schema_docs)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return read_changes.column_drift(t.payloads, t.schema_docs)


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return read_changes.renamed_columns(t.payloads, t.schema_docs)


# ---------------------------------------------------------------------------- keys

def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return keys.key_discovery(t.payloads, t.schema_docs, t.metadata_docs)


def joinable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return keys.joinable_columns(t.payloads, t.schema_docs, t.metadata_docs)


# ------------------------------------------------------------------------ requests

def refresh_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.refresh_cadence(_t(spark, data_dir).request_log)


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_errors(_t(spark, data_dir).request_log)


def endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.endpoint_latency(_t(spark, data_dir).request_log)


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.latency_quantiles_approx(_t(spark, data_dir).request_log)


def heavy_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.heavy_tables_approx(_t(spark, data_dir).request_log)


def timeout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.timeout_requests(_t(spark, data_dir).request_log)


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.late_log_rows(_t(spark, data_dir).request_log)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.run_outcomes(_t(spark, data_dir).request_log)


def auth_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.auth_failures(t.request_log, t.connections)


def requests_after_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.requests_after_revocation(t.request_log, t.connections)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.duplicate_deliveries(t.payloads, t.request_log)


def log_payload_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return requests.log_payload_reconcile(t.request_log, t.listings, t.schema_docs,
                                          t.metadata_docs, t.payloads)


# --------------------------------------------------------------------- connections

def connection_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.connection_options(_t(spark, data_dir).connections)


def read_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return connections.read_urls(t.connections, t.schema_docs)


def refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return connections.refresh_requests(t.connections, t.listings)


def refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return connections.refresh_schedule(t.connections, t.listings, t.request_log)


def connection_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.connection_clusters(_t(spark, data_dir).connections)


# ------------------------------------------------------------------------- landing

def land_snapshot(spark: SparkSession, data_dir: str,
                  root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return jobs.land_snapshot(spark, t.payloads, t.schema_docs, DEFAULT_CONNECTION,
                              DEFAULT_TABLE, root or fresh_subdir(spark, "land_snapshot"))


def ingest_group(spark: SparkSession, data_dir: str,
                 root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return jobs.ingest_group(spark, t.listings, t.schema_docs, t.metadata_docs, t.payloads,
                             root or fresh_subdir(spark, "ingest_group"))


def consistent_group_snapshot(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return jobs.consistent_group_snapshot(spark, t.listings, t.schema_docs, t.payloads,
                                          root or fresh_subdir(spark, "group_snapshot"))


def landing_history(spark: SparkSession, data_dir: str,
                    root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return version_log.landing_history(spark, t.payloads, t.schema_docs,
                                       root or fresh_subdir(spark, "landing_history"))


def landing_cleanup(spark: SparkSession, data_dir: str,
                    root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return version_log.landing_cleanup(spark, t.payloads, t.schema_docs,
                                       root or fresh_subdir(spark, "landing_cleanup"))


def combined_tables(spark: SparkSession, data_dir: str,
                    root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return combined.combined_tables(spark, t.payloads, t.schema_docs,
                                    root or fresh_subdir(spark, "combined_tables"))


def incremental_versions(spark: SparkSession, data_dir: str,
                         root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return record_store.incremental_versions(t.payloads, t.schema_docs,
                                             root or fresh_subdir(spark, "incremental_versions"))


# ----------------------------------------------------------------------- streaming

def snapshot_refresh(spark: SparkSession, data_dir: str,
                     root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return streams.snapshot_refresh(spark, read_stream(spark, data_dir, "payloads"),
                                    t.schema_docs, root or fresh_subdir(spark, "snapshot_refresh"))


def request_rate_windows(spark: SparkSession, data_dir: str,
                         root: str | None = None) -> DataFrame:
    _t(spark, data_dir)
    return streams.request_rate_windows(spark, read_stream(spark, data_dir, "request_log"),
                                        root or fresh_subdir(spark, "request_rate_windows"))


def request_log_dedup_stream(spark: SparkSession, data_dir: str,
                             root: str | None = None) -> DataFrame:
    _t(spark, data_dir)
    return streams.request_log_dedup_stream(spark, read_stream(spark, data_dir, "request_log"),
                                            root or fresh_subdir(spark, "request_log_dedup"))


def silent_connections(spark: SparkSession, data_dir: str,
                       root: str | None = None) -> DataFrame:
    _t(spark, data_dir)
    return refresh_watch.silent_connections(spark, read_stream(spark, data_dir, "request_log"),
                                            root or fresh_subdir(spark, "silent_connections"))


def payload_stream_validation(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    return streams.payload_stream_validation(spark, read_stream(spark, data_dir, "payloads"),
                                             t.schema_docs,
                                             root or fresh_subdir(spark, "payload_validation"))


# -------------------------------------------------------------------------- models

def read_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return read_duration.read_duration_model(t.request_log, t.payloads)
