"""Keys found in the data, and columns that changed their name, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

from snapdock.operators import catalog, keys, read_changes
from test_round_trips import ipc_body, payload_df, schema_df

DAY = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def made_up(spark, tables: dict[str, list[dict]], meta: str = "{}"):
    """Payloads, schema and metadata documents of tables with one read a day; columns of strings."""
    payloads, docs = [], []
    for name, reads in tables.items():
        for i, columns in enumerate(reads):
            at, n = DAY + dt.timedelta(days=i), 100 + len(payloads)
            table = pa.table({k: pa.array(v, pa.string()) for k, v in columns.items()})
            payloads.append((n, n, name, at, ipc_body(table)))
            docs.append((n + 100, n, name, at, {"table": name, "columns": [{"name": k, "type": "string"} for k in columns]}))
    documents = schema_df(spark, docs)
    return payload_df(spark, payloads + payloads[:1]), documents, documents.withColumn("body", keys.F.lit(meta))


def find_keys(tables, records, types, primary) -> set[tuple]:
    out = set()
    for table, reads in tables.items():
        names = {r["request_id"]: list(types[r["run_id"], r["table_name"]]) for r in reads}
        latest = names[reads[-1]["request_id"]]
        if primary.get(table) and set(primary[table]) <= set(latest):
            continue
        single = set()
        for chosen in [(c,) for c in latest] + list(combinations(latest, 2)):
            if set(chosen) & single:
                continue
            tested = [r["request_id"] for r in reads if set(chosen) <= set(names[r["request_id"]])]
            different = [{tuple(sorted(x.items())) for x in records[r]} for r in tested]
            values = [[tuple(dict(x)[c] for c in chosen) for x in rows] for rows in different]
            if (any(len(rows) > 1 for rows in different) and all(len(set(v)) == len(v) for v in values)
                    and not any(None in x for v in values for x in v)):
                out.add((*table, chosen, len(tested)))
                single |= set(chosen) if len(chosen) == 1 else set()
    return out


def test_key_discovery(service):
    t, tables, records, types = service
    primary = {(r.connection_id, r.table_name): r.primary_keys for r in catalog.catalog_metadata(t.metadata_docs).collect()}
    found = keys.key_discovery(t.payloads, t.schema_docs, t.metadata_docs).collect()
    got = {(r.connection_id, r.table_name, tuple(r.key_columns), r.n_reads) for r in found}
    want = find_keys(tables, records, {k: v for k, v in types.items()}, primary)
    assert len(found) == len(got) and got == want and want


def test_keys_of_made_up_reads(spark):
    tables = {
        # A pair that only holds in reads with both columns; equal records count once.
        "pair": [{"a": ["1", "1", "2"], "b": ["x", "y", "x"], "c": ["q"] * 3}, {"a": ["1", "1"], "c": ["q", "q"]},
                 {"a": [], "b": [], "c": []}],
        "null": [{"a": ["1", "2"], "b": ["x", "y"]}, {"b": ["x", None], "a": ["1", "2"]}],
        "one record": [{"a": ["1"], "b": ["2"]}],
        "order": [{"b": ["1", "1", "2", "2"], "a": ["1", "2", "1", "2"]}],
        "has a key": [{"gone": ["1", "2"]}]}
    got = keys.key_discovery(*made_up(spark, tables, '{"primary_keys": ["gone"]}')).collect()
    assert {(r.table_name, *r.key_columns, r.n_reads) for r in got} == {
        ("pair", "a", "b", 2), ("null", "a", 2), ("order", "b", "a", 1)}


def test_joinable_columns(service):
    t, tables, records, types = service
    primary = {(r.connection_id, r.table_name): r.primary_keys for r in catalog.catalog_metadata(t.metadata_docs).collect()}
    values = defaultdict(lambda: defaultdict(set))
    for table, reads in tables.items():
        for record in records[reads[-1]["request_id"]]:
            for name, value in record.items():
                if value is not None:
                    values[table][name].add(value)
    want = set()
    for (connection, target), key in primary.items():
        held = values[connection, target].get(key[0], set()) if key and len(key) == 1 else set()
        for (other, table), columns in values.items():
            if other == connection and table != target:
                want |= {(connection, table, name, target, key[0], len(v), len(v & held))
                         for name, v in columns.items() if held and len(v & held) * 10 >= len(v) * 9}
    got = keys.joinable_columns(t.payloads, t.schema_docs, t.metadata_docs).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def distance(old: list, new: list) -> Fraction | None:
    a, b = (Counter(x for x in side if x is not None) for side in (old, new))
    if not a or not b:
        return None
    return sum(abs(Fraction(a[v], a.total()) - Fraction(b[v], b.total())) for v in a | b) / 2


def test_renamed_columns(spark):
    # Made-up reads: a rename, a change of case, two equal candidates, and one too far off.
    v = [str(i % 7) for i in range(20)]
    reads = [{"id": v, "Name": v, "empty": [None] * 20, "x": ["p"] * 20}, {"id": [], "label": []},
             {"id": v, "name": v[:19] + [None], "full": [None] * 20, "y": ["p"] * 15 + ["q"] * 5},
             {"id": v, "n1": v[:19] + ["0"], "n2": v[:19] + ["0"], "z": ["p"] * 16 + ["q"] * 4}]
    want, full = set(), [(100 + i, r) for i, r in enumerate(reads) if r["id"]]
    for (old_id, old), (new_id, new) in zip(full, full[1:]):
        pairs = {(a, b): d for a in old.keys() - new.keys() for b in new.keys() - old.keys()
                 if (d := distance(old[a], new[b])) is not None}
        want |= {(1, "T", old_id, new_id, a, b, float(d)) for (a, b), d in pairs.items() if d <= Fraction(1, 5)
                 and all(d < e for (x, y), e in pairs.items() if (x == a) != (y == b))}
    payloads, docs, _ = made_up(spark, {"T": reads})
    assert {tuple(r) for r in read_changes.renamed_columns(payloads, docs).collect()} == want
    assert {r[4:6] for r in want} == {("Name", "name"), ("y", "z")}
