"""Missed refreshes: late and repeated rows, a stop between batches, and the SQL statement."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from helpers import duck, rows
from snapdock.sources.tables import SCHEMAS
from snapdock.streaming import refresh_watch as W

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_alert_times_by_plain_medians():
    rng = random.Random(5)
    for n in range(40):
        starts, at = [], 0
        for _ in range(n):
            at += rng.choice([0, 1, 2, 3, 7, 50, 51])
            starts.append(at)
        gaps = [b - a for a, b in zip(starts, starts[1:])]
        want = [None if i < 2 else int(starts[i] + 1.5 * statistics.median(gaps[:i])) for i in range(n)]
        assert W.alert_times(starts) == want


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_stream_equals_sql(spark, request, tmp_path, name):
    folder = request.getfixturevalue(name)
    log = spark.readStream.schema(SCHEMAS["request_log"]).option("pathGlobFilter", "request_log.parquet").parquet(folder)
    got = rows(W.silent_connections(spark, log, str(tmp_path)))
    assert got == duck(folder, W.SILENT_CONNECTIONS_SQL, ["request_log"]) and got


def test_alerts_come_go_and_survive_a_stop(spark, tmp_path, monkeypatch):
    """Made-up requests: connection 1 runs daily and stops, 2 goes on; a lost run turns up late."""
    folder, root = str(tmp_path / "log"), str(tmp_path / "job")

    def arrive(*requests):
        spark.createDataFrame([(c, day, START + dt.timedelta(days=day)) for c, day in requests],
                              "connection_id long, run_id long, requested_at timestamp").coalesce(1).write.mode(
            "append").parquet(folder)

    def alerts():
        log = spark.readStream.schema("connection_id long, run_id long, requested_at timestamp").parquet(folder)
        return sorted((r.connection_id, (r.last_run_at.astimezone(dt.timezone.utc) - START).days,
                       r.resumed_at and (r.resumed_at.astimezone(dt.timezone.utc) - START).days)
                      for r in W.silent_connections(spark, log, root).collect())

    arrive((1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (2, 2), (3, 0))
    assert alerts() == []
    arrive((2, 3), (2, 4))
    with monkeypatch.context() as m:  # stopped after the runs are written, before the alerts are
        m.setattr(W, "silences", lambda runs: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception):
            alerts()
    assert alerts() == [(1, 2, None)]
    arrive((1, 5))
    assert alerts() == [(1, 2, 5)]
    arrive((1, 3), (1, 4), (1, 0))
    assert alerts() == [] == alerts()
