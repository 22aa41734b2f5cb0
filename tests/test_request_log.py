"""Request-log and connection jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from snapdock.operators import requests as R
from snapdock.sources.tables import ServiceTables

TABLES = ["request_log", "connections", "payloads", "listings", "schema_docs",
          "metadata_docs"]


def test_latency_quantiles_within_rank_error(spark, sf001):
    t = ServiceTables(spark, sf001)
    got = R.latency_quantiles_approx(t.request_log).collect()
    log = t.request_log.dropDuplicates(["request_id"]).filter("http_status is not null") \
        .select("connection_id", "endpoint", "elapsed_ms").collect()
    groups: dict = {}
    for r in log:
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.connection_id, r.endpoint)])
        n = len(vals)
        assert r.n_requests == n
        for p, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = -(-int(p * n * 1000) // 1000) if p * n != int(p * n) else int(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
