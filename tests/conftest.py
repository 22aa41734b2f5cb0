"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from snapdock.session import local_session
    session = local_session(app_name="snapdock-tests", cores="4", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="snapdock-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    root = data_root()
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


@pytest.fixture(scope="session")
def service(spark, odd):
    """The tables, each conforming read in order with its records, and declared types by run."""
    from collections import defaultdict

    from snapdock.operators import payloads as P
    from snapdock.sources.tables import ServiceTables
    t = ServiceTables(spark, odd)
    reads = [r.asDict() for r in P.read_summaries(t.payloads, t.schema_docs).filter("conforms").collect()]
    records = defaultdict(list)
    for r in P.conform_to_schema(t.payloads, t.schema_docs).collect():
        records[r.request_id].append(r.record)
    types = {(r.run_id, r.table_name): {d.column_name: d.spark_type for d in r.decl or []}
             for r in P.declared_schemas(t.schema_docs).collect()}
    tables = defaultdict(list)
    for r in sorted(reads, key=lambda r: (r["fetched_at"], r["request_id"])):
        tables[r["connection_id"], r["table_name"]].append(r)
    return t, tables, records, types
