"""Alerts for connections that miss their usual refresh, from the request log as a stream.

A connection that stops refreshing makes no error: its landed tables just grow old. What is
usual is learned from each connection's own runs. The time that counts is the newest request
in the whole log, so an alert comes up although its connection sends nothing more.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.functions.shipping import ship
from snapdock.sinks.landing import latest_epoch, write_epoch
from snapdock.streaming.jobs import run_to_end, writer

RUNS_DDL = "connection_id bigint, run_id bigint, started_at timestamp, last_at timestamp"
ALERTS_DDL = "connection_id bigint, last_run_at timestamp, alert_at timestamp, resumed_at timestamp"


def alert_times(starts: list[int]) -> list[int | None]:
    """When each run's successor is overdue: one and a half usual gaps after its start.

    The usual gap is the median of all gaps up to the run. The first two runs have none yet.
    """
    low, high, out = [], [], [None]  # the smaller half of the gaps, negated, and the larger half
    for before, now in pairwise(starts):
        heapq.heappush(high, -heapq.heappushpop(low, before - now))
        if len(high) > len(low):
            heapq.heappush(low, -heapq.heappop(high))
        middle = high[0] - low[0] if len(low) == len(high) else -2 * low[0]
        out.append(now + 3 * middle // 4)
    return [None, None, *out[2:]][:len(starts)]


def _silences(runs: pa.Table) -> pa.Table:
    """The runs of one connection that were not followed in time, or by none so far."""
    runs = runs.sort_by([("start", "ascending"), ("run_id", "ascending")])
    starts = runs["start"].to_pylist()
    found = [(start, alert, after) for start, alert, after in zip(starts, alert_times(starts), [*starts[1:], None])
             if alert is not None and (after is None or after > alert)]
    start, alert, after = zip(*found) if found else ((), (), ())
    return pa.table([runs["connection_id"].slice(0, 1).take(pa.array([0] * len(found), pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (start, alert, after))],
                    ["connection_id", "start", "alert", "after"])


def silences(runs: DataFrame) -> DataFrame:
    """One row for each time that a connection's next run was, or is, overdue.

    A task holds the start times of one connection's runs, eight bytes each.
    """
    ship(runs.sparkSession)
    now = runs.agg(F.max(F.unix_micros("last_at"))).first()[0]
    found = (runs.filter("started_at IS NOT NULL").select("connection_id", "run_id", F.unix_micros("started_at").alias("start"))
             .groupBy("connection_id").applyInArrow(_silences, "connection_id bigint, start bigint, alert bigint, after bigint"))
    return found.filter(F.coalesce("after", F.lit(now).cast("bigint")) > F.col("alert")).select(
        "connection_id", F.timestamp_micros("start").alias("last_run_at"),
        F.timestamp_micros("alert").alias("alert_at"), F.timestamp_micros("after").alias("resumed_at"))


def silent_connections(spark: SparkSession, log_stream: DataFrame, root: str,
                       available_now: bool = True) -> DataFrame:
    """Keep a table of alerts for connections that miss their usual refresh.

    The stream's state is one row a run, so a request that is delivered again changes nothing.
    After each micro-batch the alerts are drawn from all runs anew: rows that arrive late
    withdraw those they disprove. Runs and alerts are written as whole epochs with absolute
    values, so a batch that is repeated after a stop neither loses nor repeats an alert.
    """
    runs = log_stream.groupBy("connection_id", "run_id").agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("last_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = latest_epoch(spark, root, "runs", RUNS_DDL)
        batch = batch.persist()
        try:
            write_epoch(spark, root, "runs", known.join(
                batch, ["connection_id", "run_id"], "left_anti").unionByName(batch))
        finally:
            batch.unpersist()
        write_epoch(spark, root, "alerts", silences(latest_epoch(spark, root, "runs", RUNS_DDL)))

    query = writer(runs, root, available_now).outputMode("update").foreachBatch(merge).start()
    if not available_now:
        return query
    run_to_end(query)
    return latest_epoch(spark, root, "alerts", ALERTS_DDL)


# Reference SQL (DuckDB): the same alerts from the whole log at once.
SILENT_CONNECTIONS_SQL = """
WITH runs AS (SELECT connection_id, run_id, min(epoch_us(requested_at)) AS start FROM request_log GROUP BY ALL),
gaps AS (
  SELECT *, start - lag(start) OVER w AS gap, lead(start) OVER w AS after, row_number() OVER w AS n
  FROM runs WINDOW w AS (PARTITION BY connection_id ORDER BY start, run_id)),
usual AS (SELECT *, median(gap) OVER (PARTITION BY connection_id ORDER BY n) AS usual FROM gaps),
alerts AS (SELECT *, start + CAST(floor(1.5 * usual) AS BIGINT) AS alert FROM usual WHERE n >= 3)
SELECT connection_id, make_timestamp(start) AS last_run_at, make_timestamp(alert) AS alert_at,
       make_timestamp(after) AS resumed_at
FROM alerts WHERE coalesce(after, (SELECT max(epoch_us(requested_at)) FROM request_log)) > alert
"""
