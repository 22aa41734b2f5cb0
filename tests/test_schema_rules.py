"""Conformance failures, physical-schema differences and schema history, against a
plain-Python reading of the same documents and bodies."""

from __future__ import annotations


import pyarrow as pa
import pyarrow.ipc as ipc
import pyarrow.parquet as pq
import pytest

from test_catalog import latest, loads, resolve, text, truthy
from snapdock.operators import catalog as C
from snapdock.operators import payloads as P
from snapdock.sources.tables import ServiceTables

INT_RANGE = {"tinyint": 2 ** 7, "smallint": 2 ** 15, "int": 2 ** 31, "bigint": 2 ** 63}
OWN_TYPE = {"boolean": "bool", "tinyint": "int8", "smallint": "int16", "int": "int32",
            "bigint": "int64", "float": "float", "double": "double", "date": "date32[day]",
            "timestamp": "timestamp[us, tz=UTC]", "binary": "binary", "string": "string"}


def usable_columns(body):
    doc = loads(body)
    if not isinstance(doc, dict) or not isinstance(doc.get("columns"), list):
        return None
    cols = doc["columns"]
    if not all(isinstance(c, dict) and "name" in c for c in cols):
        return None
    return [(text(c["name"]), resolve(c.get("type") if isinstance(c.get("type"), str)
                                      else text(c.get("type"))),
             truthy(c, "nullable", True)) for c in cols]


def landable(cols):
    if not cols or len({c[0] for c in cols}) != len(cols):
        return False
    for _, t, _ in cols:
        if t.startswith("decimal("):
            p, s = (int(x) for x in t[8:-1].split(","))
            if not (1 <= p <= 38 and s <= p):
                return False
    return True


def py_failures(data_dir):
    docs = latest(pq.read_table(f"{data_dir}/schema_docs.parquet").to_pylist(),
                  lambda d: (d["run_id"], d["table_name"]))
    out = set()
    seen = set()
    for p in pq.read_table(f"{data_dir}/payloads.parquet").to_pylist():
        if p["request_id"] in seen:
            continue
        seen.add(p["request_id"])
        body = p["body"]
        if len(body):
            if body[:4] != b"\xff\xff\xff\xff":
                continue
            try:
                reader = ipc.open_stream(body)
                table = pa.Table.from_batches(list(reader), reader.schema)
            except Exception:
                continue
        else:
            table = None
        doc = docs.get((p["run_id"], p["table_name"]))
        if doc is None:
            out.add((p["request_id"], "no_schema", None))
            continue
        cols = usable_columns(doc["body"])
        if cols is None or not landable(cols):
            out.add((p["request_id"], "invalid_schema", None))
            continue
        if table is None:
            continue
        names = table.column_names
        for name, t, nullable in cols:
            if name not in names:
                if not nullable:
                    out.add((p["request_id"], "missing_required", name))
                continue
            values = table.column(names.index(name)).to_pylist()
            if not nullable and any(v is None for v in values):
                out.add((p["request_id"], "null_in_required", name))
            if t in INT_RANGE and any(isinstance(v, int) and not -INT_RANGE[t] <= v < INT_RANGE[t]
                                      for v in values):
                out.add((p["request_id"], "out_of_range", name))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_conform_failures(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = ServiceTables(spark, d)
    got = sorted(((r.request_id, r.reason, r.column_name)
                  for r in P.conform_failures(t.payloads, t.schema_docs).collect()), key=repr)
    assert got == py_failures(d)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_schema_mismatch(spark, request, folder):
    d = request.getfixturevalue(folder)
    docs = latest(pq.read_table(f"{d}/schema_docs.parquet").to_pylist(),
                  lambda x: (x["run_id"], x["table_name"]))
    want = set()
    for p in pq.read_table(f"{d}/payloads.parquet").to_pylist():
        body = p["body"]
        if not len(body) or body[:4] != b"\xff\xff\xff\xff":
            continue
        try:
            reader = ipc.open_stream(body)
            list(reader)
        except Exception:
            continue
        doc = docs.get((p["run_id"], p["table_name"]))
        cols = usable_columns(doc["body"]) if doc else None
        if cols is None:
            continue
        phys = {}
        for f in reader.schema:
            phys.setdefault(f.name, str(f.type))
        declared = {}
        for n, t, _ in cols:
            declared.setdefault(n, t)
        rid = p["request_id"]
        for n, t in declared.items():
            if n not in phys:
                want.add((rid, n, "missing", None))
            else:
                own = OWN_TYPE.get(t) or "decimal128({}, {})".format(*t[8:-1].split(","))
                if phys[n] != own:
                    want.add((rid, n, "type", phys[n]))
        for n in phys:
            if n not in declared:
                want.add((rid, n, "extra", phys[n]))
        common_p = [n for n in dict.fromkeys(reader.schema.names) if n in declared]
        common_d = [n for n in declared if n in phys]
        if common_p != common_d:
            want.add((rid, None, "order", None))
    t = ServiceTables(spark, d)
    got = {(r.request_id, r.column_name, r.issue, r.physical_type)
           for r in P.payload_schema_mismatch(t.payloads, t.schema_docs).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schema_drift_and_merged_schema(spark, request, folder):
    d = request.getfixturevalue(folder)
    docs = [x for x in pq.read_table(f"{d}/schema_docs.parquet").to_pylist()
            if x["http_status"] == 200 and usable_columns(x["body"]) is not None]
    by_table: dict = {}
    for x in docs:
        by_table.setdefault((x["connection_id"], x["table_name"]), []).append(x)
    drift, merged = set(), set()
    for key, rows in by_table.items():
        rows.sort(key=lambda x: (x["fetched_at"], x["request_id"]))
        prev = None
        seen: dict = {}
        for x in rows:
            cols = {}
            for n, t, nl in usable_columns(x["body"]):
                cols.setdefault(n, (t, nl))
            for n, (t, nl) in cols.items():
                seen.setdefault(n, []).append((t, nl, x["fetched_at"]))
            if prev is not None:
                for n in cols.keys() - prev.keys():
                    drift.add((x["request_id"], n, "added", None, cols[n][0]))
                for n in prev.keys() - cols.keys():
                    drift.add((x["request_id"], n, "removed", prev[n][0], None))
                for n in cols.keys() & prev.keys():
                    if cols[n][0] != prev[n][0]:
                        drift.add((x["request_id"], n, "retyped", prev[n][0], cols[n][0]))
                    if cols[n][1] != prev[n][1]:
                        drift.add((x["request_id"], n, "nullability", prev[n][0], cols[n][0]))
            prev = cols
        widths = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}
        for n, decls in seen.items():
            types = {t for t, _, _ in decls}
            if len(types) == 1:
                st = types.pop()
            elif all(t in widths for t in types):
                st = max(types, key=widths.get)
            else:
                st = "string"
            nullable = any(nl for _, nl, _ in decls) or len(decls) < len(rows)
            times = [a for _, _, a in decls]
            merged.add((*key, n, st, nullable, min(times).replace(tzinfo=None),
                        max(times).replace(tzinfo=None)))
    t = ServiceTables(spark, d)
    got = {(r.request_id, r.column_name, r.change, r.old_type, r.new_type)
           for r in C.schema_drift(t.schema_docs).collect()}
    assert got == drift
    got_m = {(r.connection_id, r.table_name, r.column_name, r.spark_type, r.nullable,
              r.first_seen_at, r.last_seen_at) for r in C.merged_schema(t.schema_docs).collect()}
    assert got_m == merged


def py_listing_quarantine(d):
    out = set()
    for x in pq.read_table(f"{d}/listings.parquet").to_pylist():
        if x["http_status"] != 200:
            continue
        rid, cid = x["request_id"], x["connection_id"]
        doc = loads(x["body"])
        if not isinstance(doc, dict):
            out.add((rid, cid, "not_json", None, 1))
            continue
        if "tables" not in doc:
            out.add((rid, cid, "no_tables", None, 1))
            continue
        if not isinstance(doc["tables"], list):
            out.add((rid, cid, "tables_not_list", None, 1))
            continue
        els = doc["tables"]
        nameless = sum(1 for e in els if not (isinstance(e, dict) and "table" in e))
        if nameless:
            out.add((rid, cid, "nameless_descriptor", None, nameless))
        counts: dict = {}
        for e in els:
            if isinstance(e, dict) and "table" in e:
                counts[text(e["table"])] = counts.get(text(e["table"]), 0) + 1
        for n, c in counts.items():
            if c > 1:
                out.add((rid, cid, "duplicate_name", n, c))
    return out


def py_schema_quarantine(d):
    out = set()
    for x in pq.read_table(f"{d}/schema_docs.parquet").to_pylist():
        key = (x["request_id"], x["connection_id"], x["table_name"])
        if x["http_status"] != 200:
            out.add((*key, "http_error"))
            continue
        doc = loads(x["body"])
        if not isinstance(doc, dict):
            out.add((*key, "not_json"))
            continue
        if "columns" not in doc:
            out.add((*key, "no_columns"))
            continue
        cols = doc["columns"]
        if not isinstance(cols, list):
            out.add((*key, "columns_not_list"))
            continue
        if not cols:
            out.add((*key, "empty_columns"))
        if not all(isinstance(c, dict) and "name" in c for c in cols):
            out.add((*key, "nameless_column"))
            continue
        parsed = usable_columns(x["body"])
        if len({c[0] for c in parsed}) != len(parsed):
            out.add((*key, "duplicate_column"))
        for _, t, _ in parsed:
            if t.startswith("decimal("):
                p, s = (int(v) for v in t[8:-1].split(","))
                if not (1 <= p <= 38 and s <= p):
                    out.add((*key, "bad_decimal"))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantines(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = ServiceTables(spark, d)
    got = {(r.request_id, r.connection_id, r.issue, r.detail, r.n)
           for r in C.listing_quarantine(t.listings).collect()}
    assert got == py_listing_quarantine(d)
    got = {(r.request_id, r.connection_id, r.table_name, r.issue)
           for r in C.schema_doc_quarantine(t.schema_docs).collect()}
    assert got == py_schema_quarantine(d)
