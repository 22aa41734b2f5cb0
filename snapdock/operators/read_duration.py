"""Predicting how long a table read will take, to plan refresh schedules.

Schedules need two numbers per table: a typical duration and a bound that most
reads stay under. The model learns both from past answered reads, as quantiles of
log duration at three levels (the table, its connection, all reads). A table's
estimate is its own quantile shrunk toward its connection's, and that toward the
global one, by how many reads back each level (``n / (n + PRIOR_READS)``), so a
table with few reads borrows from its neighbours instead of trusting noise.

Training uses the reads before a time cut; the reads after it are held out and
returned with the prediction, the bound, and the error of a single global median,
so a scheduler can see whether the per-table estimates beat the constant guess and
whether the bound covers about nine reads in ten.

Quantiles are mergeable sketches (``percentile_approx``) grouped by table and by
connection, so training is a pair of partial aggregations, whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdock.operators.requests import once

# Share of reads, oldest first, that train the model; the rest are held out.
TRAIN_SHARE = 0.8

# Reads a level must have before its own quantiles outweigh the level above.
PRIOR_READS = 20.0

UPPER_QUANTILE = 0.9


def answered_reads(log: DataFrame) -> DataFrame:
    return once(log, "connection_id", "table_name", "endpoint", "requested_at", "http_status",
                "elapsed_ms").filter((F.col("endpoint") == "read") & (F.col("http_status") == 200)) \
        .withColumn("log_ms", F.log1p(F.col("elapsed_ms").cast("double")))


def _quantiles(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    q = F.percentile_approx("log_ms", [0.5, UPPER_QUANTILE], 10_000)
    return df.groupBy(*keys).agg(q.alias("q"), F.count(F.lit(1)).alias(f"{prefix}_n")).select(
        *keys, F.col("q")[0].alias(f"{prefix}_mid"), F.col("q")[1].alias(f"{prefix}_hi"),
        f"{prefix}_n")


def _shrink(own: Column, n: Column, prior: Column) -> Column:
    w = F.coalesce(n, F.lit(0)).cast("double")
    return F.when(own.isNull(), prior).otherwise((own * w + prior * PRIOR_READS)
                                                  / (w + PRIOR_READS))


def read_duration_model(log: DataFrame, payloads: DataFrame | None = None) -> DataFrame:
    """Held-out reads with predicted duration, upper bound and errors.

    Columns: request_id, connection_id, table_name, requested_at, actual_ms,
    predicted_ms, upper_ms, within_upper, abs_log_error, baseline_ms,
    baseline_abs_log_error. ``payloads`` is accepted for symmetry with other jobs;
    delivered sizes showed no relation to duration, so they are not used.
    """
    reads = answered_reads(log)
    cut = reads.agg(F.percentile_approx(F.unix_micros("requested_at"), TRAIN_SHARE, 10_000)
                    ).scalar()
    train = reads.filter(F.unix_micros("requested_at") <= cut)
    test = reads.filter(F.unix_micros("requested_at") > cut)
    glob = train.agg(F.percentile_approx("log_ms", [0.5, UPPER_QUANTILE], 10_000).alias("q"))
    g_mid, g_hi = glob.select(F.col("q")[0]).scalar(), glob.select(F.col("q")[1]).scalar()
    per_table = _quantiles(train, ["connection_id", "table_name"], "t")
    per_conn = _quantiles(train, ["connection_id"], "c")
    j = test.join(per_table, ["connection_id", "table_name"], "left") \
        .join(per_conn, ["connection_id"], "left")
    conn_mid = _shrink(F.col("c_mid"), F.col("c_n"), g_mid)
    conn_hi = _shrink(F.col("c_hi"), F.col("c_n"), g_hi)
    mid = _shrink(F.col("t_mid"), F.col("t_n"), conn_mid)
    hi = _shrink(F.col("t_hi"), F.col("t_n"), conn_hi)
    return j.select(
        "request_id", "connection_id", "table_name", "requested_at",
        F.col("elapsed_ms").alias("actual_ms"),
        F.round(F.expm1(mid)).cast("bigint").alias("predicted_ms"),
        F.round(F.expm1(hi)).cast("bigint").alias("upper_ms"),
        (F.col("log_ms") <= hi).alias("within_upper"),
        F.abs(mid - F.col("log_ms")).alias("abs_log_error"),
        F.round(F.expm1(g_mid)).cast("bigint").alias("baseline_ms"),
        F.abs(g_mid - F.col("log_ms")).alias("baseline_abs_log_error"),
    )
