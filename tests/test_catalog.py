"""Catalog views against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from helpers import norm, rows
from snapdock.operators import catalog as C
from snapdock.sources.tables import ServiceTables

SCALARS = {"boolean": "boolean", "byte": "tinyint", "short": "smallint", "integer": "int",
           "long": "bigint", "float": "float", "double": "double", "date": "date",
           "timestamp": "timestamp", "binary": "binary", "string": "string"}


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def latest(docs, key):
    best = {}
    for d in docs:
        if d["http_status"] != 200:
            continue
        k = key(d)
        if k not in best or (d["fetched_at"], d["request_id"]) > (best[k]["fetched_at"],
                                                                   best[k]["request_id"]):
            best[k] = d
    return best


def loads(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def truthy(doc, key, default):
    if key not in doc:
        return default
    v = doc[key]
    if isinstance(v, bool):
        return v
    if v is None or v == 0 or v == "":
        return False
    return True


def resolve(t):
    if not isinstance(t, str):
        return "string"
    n = t.strip().lower()
    if n in SCALARS:
        return SCALARS[n]
    m = re.fullmatch(r"decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)", n)
    return f"decimal({int(m.group(1))},{int(m.group(2))})" if m else "string"


def py_catalog_tables(data_dir):
    out = []
    for cid, d in latest(load(data_dir, "listings"), lambda d: d["connection_id"]).items():
        doc = loads(d["body"])
        if not isinstance(doc, dict):
            continue
        tables = doc.get("tables", [])
        if not isinstance(tables, list):
            continue
        kept = [e for e in tables if isinstance(e, dict) and "table" in e]
        for i, e in enumerate(kept, 1):
            out.append((cid, i, text(e["table"]), text(e.get("ingestion_type"))))
    return sorted(out, key=repr)


def py_catalog_columns(data_dir):
    out = []
    docs = latest(load(data_dir, "schema_docs"), lambda d: (d["connection_id"], d["table_name"]))
    for (cid, tname), d in docs.items():
        doc = loads(d["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("columns"), list):
            continue
        cols = doc["columns"]
        if not all(isinstance(c, dict) and "name" in c for c in cols):
            continue
        for i, c in enumerate(cols, 1):
            declared = text(c.get("type"))
            out.append((cid, tname, i, text(c["name"]), declared, resolve(c.get("type")
                                                                       if isinstance(c.get("type"), str) else declared),
                        truthy(c, "nullable", True)))
    return sorted(out, key=repr)


def py_catalog_metadata(data_dir):
    out = []
    docs = latest(load(data_dir, "metadata_docs"), lambda d: (d["connection_id"], d["table_name"]))
    for (cid, tname), d in docs.items():
        doc = loads(d["body"])
        if not isinstance(doc, dict):
            continue
        pk = doc.get("primary_keys", [])
        pk = None if pk is None else (tuple(text(k) for k in pk) if isinstance(pk, list) else None)
        it = doc["ingestion_type"] if "ingestion_type" in doc else "snapshot"
        out.append((cid, tname, pk, (), text(it), truthy(doc, "supports_deletes", False)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_tables(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(C.catalog_tables(ServiceTables(spark, d).listings)) == \
        [tuple(norm(x) for x in r) for r in py_catalog_tables(d)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_columns(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(C.catalog_columns(ServiceTables(spark, d).schema_docs)) == py_catalog_columns(d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_metadata(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert rows(C.catalog_metadata(ServiceTables(spark, d).metadata_docs)) == \
        py_catalog_metadata(d)


def test_document_edge_cases(spark):
    # made-up listing and schema documents covering the loose rules
    listings = spark.createDataFrame([
        (1, 10, 100, "2026-03-01 00:00:00", 200,
         '{"tables": [{"table": "a b", "ingestion_type": "snapshot"}, {"x": 1}, 5, '
         '{"table": "a b"}, {"table": "G\\u00f6"}]}'),
        (2, 20, 200, "2026-03-01 00:00:00", 200, '{"tables": null}'),
        (3, 30, 300, "2026-03-01 00:00:00", 200, '{}'),
        (4, 40, 400, "2026-03-01 00:00:00", 200, '<html>'),
        (5, 10, 500, "2026-02-01 00:00:00", 200, '{"tables": [{"table": "old"}]}'),
    ], "request_id long, connection_id long, run_id long, fetched_at string, http_status int, "
       "body string").withColumn("fetched_at", C.F.to_timestamp("fetched_at"))
    got = rows(C.catalog_tables(listings))
    assert got == [(10, 1, "a b", "snapshot"), (10, 2, "a b", None), (10, 3, "Gö", None)]
    issues = {(r.request_id, r.issue, r.detail, r.n)
              for r in C.listing_quarantine(listings).collect()}
    assert issues == {(1, "nameless_descriptor", None, 2), (1, "duplicate_name", "a b", 2),
                      (2, "tables_not_list", None, 1), (3, "no_tables", None, 1),
                      (4, "not_json", None, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_names(spark, request, folder):
    import unicodedata
    d = request.getfixturevalue(folder)
    listed = {(c, n) for c, _, n, _ in py_catalog_tables(d)}
    folded: dict = {}
    for c, n in listed:
        if n is not None:
            key = (c, unicodedata.normalize("NFC", n.strip()).casefold())
            folded.setdefault(key, set()).add(n)
    got = {(r.connection_id, r.table_name): (r.status, r.landing_name)
           for r in C.landing_names(ServiceTables(spark, d).listings).collect()}
    assert set(got) == listed
    per_conn: dict = {}
    for (c, n), (status, name) in got.items():
        bad = (n is None or n.strip() in ("", ".", "..")
               or len(folded[(c, unicodedata.normalize("NFC", n.strip()).casefold())]) > 1)
        assert status == ("rejected" if bad else "ok")
        if bad:
            assert name is None
        else:
            assert re.fullmatch(r"[A-Za-z0-9_]+", name)
            per_conn.setdefault(c, []).append(name.lower())
    for names in per_conn.values():
        assert len(names) == len(set(names))


def test_landing_name_rules_on_made_up_listing(spark):
    # made-up listing: collisions after trimming, case folding and NFC, dot names
    body = json.dumps({"tables": [{"table": t} for t in
                                  ["Orders", " orders", "Straße", "STRASSE", ".", "..", "  ",
                                   "Café", "Café", "a/b", "a b"]]})
    df = spark.createDataFrame([(1, 9, 1, "2026-03-01 00:00:00", 200, body)],
                               "request_id long, connection_id long, run_id long, "
                               "fetched_at string, http_status int, body string") \
        .withColumn("fetched_at", C.F.to_timestamp("fetched_at"))
    got = {r.table_name: r.status for r in C.landing_names(df).collect()}
    assert got == {"Orders": "rejected", " orders": "rejected", "Straße": "rejected",
                   "STRASSE": "rejected", ".": "rejected", "..": "rejected", "  ": "rejected",
                   "Café": "rejected", "Café": "rejected", "a/b": "ok", "a b": "ok"}
