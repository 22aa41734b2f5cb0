"""Rules that only odd inputs reach; all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from snapdock.operators import catalog, requests

AT = dt.datetime(2026, 3, 1)
DOCS = ("request_id long, connection_id long, run_id long, table_name string, fetched_at timestamp, "
        "http_status int, body string")


def docs(spark, *columns):
    return spark.createDataFrame(
        [(i, 1, i, "t", AT + dt.timedelta(days=i), 200, json.dumps({"table": "t", "columns": c}))
         for i, c in enumerate(columns)], DOCS)


def test_document_without_columns_makes_all_nullable(spark):
    got = catalog.merged_schema(docs(spark, [{"name": "a", "type": "long", "nullable": False}], [])).collect()
    assert [(r.column_name, r.nullable) for r in got] == [("a", True)]


def test_nameless_column_hides_no_other_issue(spark):
    columns = [{"type": "long"}, {"name": "a", "type": "decimal(50,1)"}, {"name": "a"}]
    got = {r.issue for r in catalog.schema_doc_quarantine(docs(spark, columns)).collect()}
    assert got == {"nameless_column", "duplicate_column", "bad_decimal"}


def test_huge_precision_is_invalid(spark):
    columns = [{"name": "a", "type": "decimal(99999999999, 0)"}, {"name": "b", "type": "decimal(38,0)"}]
    assert [r.column_name for r in catalog.invalid_decimals(docs(spark, columns)).collect()] == ["a"]


def test_name_of_a_tab_is_rejected(spark):
    listing = json.dumps({"tables": [{"table": "\t"}, {"table": "ok"}]})
    rows = [(1, 1, 1, AT, 200, listing)]
    got = catalog.landing_names(spark.createDataFrame(
        rows, "request_id long, connection_id long, run_id long, fetched_at timestamp, http_status int, body string"))
    assert {r.table_name: r.status for r in got.collect()} == {"\t": "rejected", "ok": "ok"}


def test_copies_a_microsecond_apart_differ(spark):
    rows = [(1, AT), (1, AT + dt.timedelta(microseconds=1)), (2, AT), (2, AT)]
    frame = spark.createDataFrame(rows, "request_id long, fetched_at timestamp")
    got = requests.duplicate_deliveries(frame, frame.limit(0)).collect()
    assert {r.request_id: r.identical for r in got} == {1: False, 2: True}
