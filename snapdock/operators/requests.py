"""Operational analytics over the request log and the stored answers.

The request log can carry the same request twice (identical rows); every job
counts a request once by reducing the columns it needs with ``distinct`` on
``request_id`` plus those columns. That is a hash aggregation with map-side
combining, so copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdock.functions.types import utc_date

# The client's limits: connect and read timeouts, in milliseconds.
CONNECT_TIMEOUT_MS = 30_000
READ_TIMEOUT_MS = 600_000


def once(log: DataFrame, *cols: str) -> DataFrame:
    """The request log projected to ``cols``, each request once."""
    return log.select("request_id", *cols).distinct()


def failed(status: Column) -> Column:
    return status.isNull() | (status >= 400)


def day(ts: str) -> Column:
    """UTC day of a timestamp column, independent of the session time zone."""
    return utc_date(ts).alias("day")


def refresh_cadence(log: DataFrame) -> DataFrame:
    """How often each connection is refreshed: gaps between run starts, in minutes.

    Runs are put in order a day at a time, and each day's first follows the last of the day
    with runs before it, so a busy connection is spread over tasks.
    """
    runs = log.groupBy("connection_id", "run_id").agg(F.min("requested_at").alias("start")).withColumn(
        "day", utc_date("start"))
    days = runs.groupBy("connection_id", "day").agg(F.max("start").alias("last"))
    before = days.select("connection_id", "day", F.lag("last").over(
        Window.partitionBy("connection_id").orderBy("day")).alias("last_before"))
    within = F.lag("start").over(Window.partitionBy("connection_id", "day").orderBy("start", "run_id"))
    gaps = runs.withColumn("previous", within).join(before, ["connection_id", "day"]).withColumn(
        "gap", (F.unix_micros("start") - F.unix_micros(F.coalesce("previous", "last_before"))) / 60_000_000.0)
    return gaps.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.median("gap").alias("median_gap_minutes"),
        F.max("gap").alias("max_gap_minutes"),
    ).filter(F.col("n_runs") >= 2)


def error_class(status: Column) -> Column:
    """404 is how the server reports a bad token; the rest split by status family."""
    return (F.when(status.isNull(), "no_response").when(status == 404, "not_found_or_auth")
            .when(status < 500, "client").otherwise("server"))


def request_errors(log: DataFrame) -> DataFrame:
    r = once(log, "connection_id", "endpoint", "requested_at", "http_status")
    return (r.filter(failed(F.col("http_status")))
            .groupBy("connection_id", "endpoint", day("requested_at"),
                     error_class(F.col("http_status")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("n_requests")))


def _nearest_rank(p: float) -> Column:
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY elapsed_ms)")


def endpoint_latency(log: DataFrame) -> DataFrame:
    """Daily counts, nearest-rank latency percentiles and failures per endpoint."""
    r = once(log, "endpoint", "requested_at", "http_status", "elapsed_ms").filter(
        F.col("http_status").isNotNull())
    return r.groupBy("endpoint", day("requested_at")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        _nearest_rank(0.5).cast("bigint").alias("p50_ms"),
        _nearest_rank(0.95).cast("bigint").alias("p95_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.count(F.when(F.col("http_status") >= 400, 1)).alias("n_failed"),
    )


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile latency per connection and endpoint.

    ``percentile_approx`` merges mergeable quantile summaries map-side; its rank
    error is at most n / accuracy, far inside one percent of n.
    """
    r = once(log, "connection_id", "endpoint", "http_status", "elapsed_ms").filter(
        F.col("http_status").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("connection_id", "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"), q.alias("q")).select(
        "connection_id", "endpoint", "n_requests",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"))


def heavy_tables_approx(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Tables taking more than ``share`` of all read requests.

    The per-table counts are exact: a grouped count combines map-side into one row
    per table per task, so it is as cheap as a sketch and has no error.
    """
    reads = once(log, "endpoint", "connection_id", "table_name").filter(
        F.col("endpoint") == "read")
    total = reads.agg(F.count(F.lit(1))).scalar()
    counts = reads.groupBy("connection_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_reads_est"))
    return counts.filter(F.col("n_reads_est") > total * F.lit(share))


def timeout_requests(log: DataFrame) -> DataFrame:
    r = once(log, "connection_id", "endpoint", "table_name", "http_status", "elapsed_ms")
    return r.filter(F.col("http_status").isNull()
                    & (F.col("elapsed_ms") >= CONNECT_TIMEOUT_MS)).select(
        "request_id", "connection_id", "endpoint", "table_name", "elapsed_ms",
        F.when(F.col("elapsed_ms") >= READ_TIMEOUT_MS, "read").otherwise("connect")
        .alias("kind"))


def late_log_rows(log: DataFrame, threshold_s: int = 3600) -> DataFrame:
    r = once(log, "connection_id", "requested_at", "elapsed_ms", "logged_at")
    lag_us = (F.unix_micros("logged_at") - F.unix_micros("requested_at")
              - F.col("elapsed_ms") * 1000)
    return r.filter(lag_us > threshold_s * 1_000_000).select(
        "request_id", "connection_id", "requested_at", "logged_at",
        F.floor(lag_us / 1_000_000).cast("bigint").alias("delay_s"))


def run_outcomes(log: DataFrame) -> DataFrame:
    """Each refresh run: start, tables attempted and read, failures, and outcome."""
    r = once(log, "run_id", "connection_id", "endpoint", "table_name", "requested_at",
             "http_status")
    ok = F.col("http_status") == 200
    runs = r.groupBy("run_id").agg(
        F.first("connection_id").alias("connection_id"),
        F.min("requested_at").alias("started_at"),
        F.count(F.when((F.col("endpoint") == "read") & ok, 1)).alias("n_reads_ok"),
        F.count(F.when(failed(F.col("http_status")), 1)).alias("n_failed"),
        F.max((F.col("endpoint") == "tables") & F.coalesce(ok, F.lit(False))).alias("listed"),
    )
    per_table = r.filter(F.col("table_name").isNotNull()).groupBy("run_id", "table_name").agg(
        F.max(F.col("endpoint") == "schema").alias("has_schema"),
        F.max((F.col("endpoint") == "read") & F.coalesce(ok, F.lit(False))).alias("read_ok"))
    tables = per_table.groupBy("run_id").agg(
        F.count(F.when(F.col("has_schema"), 1)).alias("n_tables"),
        F.count(F.when(F.col("has_schema") & ~F.col("read_ok"), 1)).alias("n_unread"))
    j = runs.join(tables, "run_id", "left")
    outcome = (F.when(~F.col("listed"), "listing_failed")
               .when(F.coalesce("n_unread", F.lit(0)) == 0, "complete").otherwise("partial"))
    return j.select("run_id", "connection_id", "started_at",
                    F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
                    "n_reads_ok", "n_failed", outcome.alias("outcome"))


def auth_failures(log: DataFrame, connections: DataFrame) -> DataFrame:
    """Connections refused with 404, next to their last success and any revocation."""
    r = once(log, "connection_id", "requested_at", "http_status")
    s = r.groupBy("connection_id").agg(
        F.count(F.when(F.col("http_status") == 404, 1)).alias("n_404"),
        F.min(F.when(F.col("http_status") == 404, F.col("requested_at"))).alias("first_404_at"),
        F.max(F.when(F.col("http_status") == 404, F.col("requested_at"))).alias("last_404_at"),
        F.max(F.when(F.col("http_status") == 200, F.col("requested_at"))).alias("last_ok_at"),
    ).filter(F.col("n_404") > 0)
    c = connections.select("connection_id", "revoked_at")
    return s.join(c, "connection_id", "left").select(
        "connection_id", "n_404", "first_404_at", "last_404_at", "last_ok_at", "revoked_at",
        F.coalesce(F.col("first_404_at") >= F.col("revoked_at"), F.lit(False))
        .alias("after_revocation"))


def requests_after_revocation(log: DataFrame, connections: DataFrame) -> DataFrame:
    r = once(log, "connection_id", "endpoint", "requested_at", "http_status")
    c = connections.filter(F.col("revoked_at").isNotNull()).select("connection_id", "revoked_at")
    return r.join(c, "connection_id").filter(F.col("requested_at") >= F.col("revoked_at")).select(
        "request_id", "connection_id", "endpoint", "requested_at", "http_status",
        F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("answered"))


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 over a row's columns, binary ones by their own digest."""
    parts = [F.sha2(F.col(f.name), 256).alias(f.name) if f.dataType.typeName() == "binary"
             else F.col(f.name) for f in df.schema.fields]
    return F.sha2(F.to_json(F.struct(*parts), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def duplicate_deliveries(payloads: DataFrame, log: DataFrame) -> DataFrame:
    """Requests stored on more than one row, and whether the copies are identical.

    Repeated ids are found from the id column alone; only their rows are hashed.
    """
    def repeated(df: DataFrame, source: str) -> DataFrame:
        counts = (df.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_copies"))
                  .filter(F.col("n_copies") > 1))
        rows = df.join(counts.select("request_id"), "request_id", "left_semi")
        digests = rows.select("request_id", _row_digest(df).alias("digest")).groupBy(
            "request_id").agg((F.count_distinct("digest") == 1).alias("identical"))
        return counts.join(digests, "request_id").select(
            F.lit(source).alias("source"), "request_id", "n_copies", "identical")
    return repeated(payloads, "payloads").unionByName(repeated(log, "request_log"))


def log_payload_reconcile(log: DataFrame, listings: DataFrame, schema_docs: DataFrame,
                          metadata_docs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requests whose log row and stored answer disagree, one row per issue."""
    stored = (
        listings.select("request_id", F.lit("tables").alias("source"), "connection_id",
                        "http_status")
        .unionByName(schema_docs.select("request_id", F.lit("schema").alias("source"),
                                        "connection_id", "http_status"))
        .unionByName(metadata_docs.select("request_id", F.lit("metadata").alias("source"),
                                          "connection_id", "http_status"))
        .unionByName(payloads.select("request_id", F.lit("read").alias("source"),
                                     "connection_id",
                                     F.lit(None).cast("int").alias("http_status")))
        .distinct()
    )
    logged = once(log, "endpoint", "connection_id", "http_status")
    j = logged.alias("l").join(stored.alias("d"), "request_id", "full_outer")
    l_st, d_st = F.col("l.http_status"), F.col("d.http_status")
    in_log, in_store = F.col("l.endpoint").isNotNull(), F.col("d.source").isNotNull()
    issue = F.explode(F.array_compact(F.array(
        F.when(in_log & ~in_store & (F.col("l.endpoint") == "read") & (l_st == 200),
               F.lit("missing_payload")),
        F.when(in_log & ~in_store & F.col("l.endpoint").isin("tables", "schema", "metadata")
               & l_st.isNotNull(), F.lit("missing_doc")),
        F.when(in_store & ~in_log, F.lit("unlogged")),
        F.when(in_store & in_log & (F.col("d.source") != "read") & ~l_st.eqNullSafe(d_st),
               F.lit("status_differs")),
        F.when(in_store & in_log & ~F.col("l.connection_id").eqNullSafe(F.col("d.connection_id")),
               F.lit("connection_differs")),
    )))
    return j.select("request_id", issue.alias("issue")).distinct()


# ----------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a query's result over the recorded tables, registered as
# views under their own names; tests compare the Spark jobs with them.

_LOG_ONCE = "(SELECT DISTINCT * FROM request_log)"

REFRESH_CADENCE_SQL = f"""
WITH runs AS (
  SELECT connection_id, run_id, min(requested_at) AS start
  FROM {_LOG_ONCE} GROUP BY connection_id, run_id),
gaps AS (
  SELECT connection_id,
         (epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY connection_id
                                                       ORDER BY start, run_id))) / 60e6 AS gap
  FROM runs)
SELECT connection_id, count(*) AS n_runs, median(gap) AS median_gap_minutes,
       max(gap) AS max_gap_minutes
FROM gaps GROUP BY connection_id HAVING count(*) >= 2
"""

REQUEST_ERRORS_SQL = f"""
SELECT connection_id, endpoint, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status = 404 THEN 'not_found_or_auth'
            WHEN http_status < 500 THEN 'client' ELSE 'server' END AS error_class,
       count(*) AS n_requests
FROM {_LOG_ONCE}
WHERE http_status IS NULL OR http_status >= 400
GROUP BY ALL
"""

ENDPOINT_LATENCY_SQL = f"""
SELECT endpoint, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests,
       CAST(quantile_disc(elapsed_ms, 0.5) AS BIGINT) AS p50_ms,
       CAST(quantile_disc(elapsed_ms, 0.95) AS BIGINT) AS p95_ms,
       max(elapsed_ms) AS max_ms, count(*) FILTER (WHERE http_status >= 400) AS n_failed
FROM {_LOG_ONCE} WHERE http_status IS NOT NULL
GROUP BY ALL
"""

TIMEOUT_REQUESTS_SQL = f"""
SELECT request_id, connection_id, endpoint, table_name, elapsed_ms,
       CASE WHEN elapsed_ms >= 600000 THEN 'read' ELSE 'connect' END AS kind
FROM {_LOG_ONCE} WHERE http_status IS NULL AND elapsed_ms >= 30000
"""

LATE_LOG_ROWS_SQL = f"""
SELECT request_id, connection_id, requested_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(requested_at) - elapsed_ms * 1000) / 1e6)
            AS BIGINT) AS delay_s
FROM {_LOG_ONCE}
WHERE epoch_us(logged_at) - epoch_us(requested_at) - elapsed_ms * 1000 > CAST(3600000000 AS BIGINT)
"""

RUN_OUTCOMES_SQL = f"""
WITH l AS {_LOG_ONCE},
per_table AS (
  SELECT run_id, table_name, bool_or(endpoint = 'schema') AS has_schema,
         bool_or(endpoint = 'read' AND http_status = 200) AS read_ok
  FROM l WHERE table_name IS NOT NULL GROUP BY run_id, table_name),
t AS (
  SELECT run_id, count(*) FILTER (WHERE has_schema) AS n_tables,
         count(*) FILTER (WHERE has_schema AND NOT read_ok) AS n_unread
  FROM per_table GROUP BY run_id),
r AS (
  SELECT run_id, any_value(connection_id) AS connection_id, min(requested_at) AS started_at,
         count(*) FILTER (WHERE endpoint = 'read' AND http_status = 200) AS n_reads_ok,
         count(*) FILTER (WHERE http_status IS NULL OR http_status >= 400) AS n_failed,
         bool_or(endpoint = 'tables' AND coalesce(http_status = 200, false)) AS listed
  FROM l GROUP BY run_id)
SELECT r.run_id, connection_id, started_at, coalesce(n_tables, 0) AS n_tables, n_reads_ok,
       n_failed,
       CASE WHEN NOT listed THEN 'listing_failed'
            WHEN coalesce(n_unread, 0) = 0 THEN 'complete' ELSE 'partial' END AS outcome
FROM r LEFT JOIN t USING (run_id)
"""

AUTH_FAILURES_SQL = f"""
WITH s AS (
  SELECT connection_id, count(*) FILTER (WHERE http_status = 404) AS n_404,
         min(requested_at) FILTER (WHERE http_status = 404) AS first_404_at,
         max(requested_at) FILTER (WHERE http_status = 404) AS last_404_at,
         max(requested_at) FILTER (WHERE http_status = 200) AS last_ok_at
  FROM {_LOG_ONCE} GROUP BY connection_id HAVING count(*) FILTER (WHERE http_status = 404) > 0)
SELECT s.connection_id, n_404, first_404_at, last_404_at, last_ok_at, c.revoked_at,
       coalesce(first_404_at >= c.revoked_at, false) AS after_revocation
FROM s LEFT JOIN connections c USING (connection_id)
"""

REQUESTS_AFTER_REVOCATION_SQL = f"""
SELECT l.request_id, l.connection_id, l.endpoint, l.requested_at, l.http_status,
       coalesce(l.http_status = 200, false) AS answered
FROM {_LOG_ONCE} l JOIN connections c USING (connection_id)
WHERE c.revoked_at IS NOT NULL AND l.requested_at >= c.revoked_at
"""

LATENCY_REQUEST_COUNTS_SQL = f"""
SELECT connection_id, endpoint, count(*) AS n_requests
FROM {_LOG_ONCE} WHERE http_status IS NOT NULL GROUP BY ALL
"""

HEAVY_TABLES_SQL = f"""
WITH r AS (SELECT * FROM {_LOG_ONCE} WHERE endpoint = 'read'),
c AS (SELECT connection_id, table_name, count(*) AS n FROM r GROUP BY ALL)
SELECT connection_id, table_name, n AS n_reads_est FROM c
WHERE n > 0.01 * (SELECT count(*) FROM r)
"""

LOG_PAYLOAD_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT request_id, endpoint, connection_id, http_status FROM request_log),
s AS (SELECT DISTINCT * FROM (
        SELECT request_id, 'tables' AS source, connection_id, http_status FROM listings
        UNION ALL SELECT request_id, 'schema', connection_id, http_status FROM schema_docs
        UNION ALL SELECT request_id, 'metadata', connection_id, http_status FROM metadata_docs
        UNION ALL SELECT request_id, 'read', connection_id, CAST(NULL AS INTEGER)
        FROM payloads)),
j AS (
  SELECT coalesce(l.request_id, s.request_id) AS request_id, l.endpoint,
         l.connection_id AS log_conn, l.http_status AS log_status, s.source,
         s.connection_id AS doc_conn, s.http_status AS doc_status
  FROM l FULL OUTER JOIN s ON l.request_id = s.request_id)
SELECT DISTINCT request_id, issue FROM (
  SELECT request_id, 'missing_payload' AS issue FROM j
  WHERE endpoint = 'read' AND log_status = 200 AND source IS NULL
  UNION ALL SELECT request_id, 'missing_doc' FROM j
  WHERE endpoint IN ('tables', 'schema', 'metadata') AND log_status IS NOT NULL
        AND source IS NULL
  UNION ALL SELECT request_id, 'unlogged' FROM j WHERE endpoint IS NULL AND source IS NOT NULL
  UNION ALL SELECT request_id, 'status_differs' FROM j
  WHERE endpoint IS NOT NULL AND source IS NOT NULL AND source <> 'read'
        AND log_status IS DISTINCT FROM doc_status
  UNION ALL SELECT request_id, 'connection_differs' FROM j
  WHERE endpoint IS NOT NULL AND source IS NOT NULL AND log_conn IS DISTINCT FROM doc_conn)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'payloads' AS source, request_id, count(*) AS n_copies,
       count(DISTINCT hash(connection_id, run_id, table_name, fetched_at, content_type,
                           body)) = 1 AS identical
FROM payloads GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'request_log', request_id, count(*),
       count(DISTINCT hash(run_id, connection_id, endpoint, table_name, path, requested_at,
                           http_status, elapsed_ms, response_bytes, error, logged_at)) = 1
FROM request_log GROUP BY request_id HAVING count(*) > 1
"""
