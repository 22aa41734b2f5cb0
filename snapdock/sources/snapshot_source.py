"""The ``snapshot`` data source: live tables of a snapshot server as DataFrames.

::

    from snapdock.sources.snapshot_source import register
    register(spark)
    df = (spark.read.format("snapshot")
          .options(base_url="https://host", token=token, table="Order Details").load())

Options: ``base_url`` and ``token`` (required), ``verify_ssl`` (on unless ``false``,
``0``, ``no``, ``off`` or empty), and either ``table`` or ``view``:

* ``table``: every row of the table's current snapshot, typed by its declared schema;
* ``view=tables``: the group's table listing (position, table_name, ingestion_type);
* ``view=columns``: every listed table's declared columns and resolved types;
* ``view=metadata``: every listed table's keys and ingestion capabilities;
* ``view=deletes`` with ``table``: the table's deletes, which a snapshot server never
  reports, so no request is made and no row returned.

The schema is resolved when the DataFrame is defined (one schema request; passing
``.schema(...)`` skips it). Each read runs on an executor: one request per table,
decoded and conformed one Arrow batch at a time, so no row passes through the
driver. As a stream (``readStream``), every micro-batch re-reads the whole table; a
clock-based offset makes each trigger, and each restart, take a fresh snapshot.
"""

from __future__ import annotations

import time
import warnings

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from snapdock.functions import arrow_codec as codec
from snapdock.functions.types import (MAX_DECIMAL_PRECISION, parse_decimal_name,
                                      resolve_type_name, to_spark_type)
from snapdock.sources.transport import SnapshotSourceError, answer, document, server

VIEW_SCHEMAS = {
    "tables": "position int, table_name string, ingestion_type string",
    "columns": ("table_name string, position int, column_name string, declared_type string, "
                "spark_type string, nullable boolean"),
    "metadata": ("table_name string, primary_keys array<string>, cursor_fields array<string>, "
                 "ingestion_type string, supports_deletes boolean"),
}


def _flag(doc: dict, key: str, default: bool) -> bool:
    """Loose boolean: absent gives the default; null, 0 and "" are false; else truthy."""
    if key not in doc:
        return default
    v = doc[key]
    if isinstance(v, bool):
        return v
    return not (v is None or v == 0 or v == "")


def declared_columns(doc) -> list[tuple[str, str | None, str, bool]]:
    """(name, declared type, resolved type, nullable) of every column of a schema document."""
    if not isinstance(doc, dict):
        raise SnapshotSourceError("schema document is not a JSON object")
    cols = doc.get("columns", [])
    if not isinstance(cols, list):
        raise SnapshotSourceError("schema document's 'columns' is not a list")
    out = []
    for c in cols:
        if not isinstance(c, dict) or "name" not in c:
            raise SnapshotSourceError("schema document has a column without a name")
        declared = c.get("type")
        resolved = resolve_type_name(declared)
        parts = parse_decimal_name(resolved)
        if parts and not (1 <= parts[0] <= MAX_DECIMAL_PRECISION and parts[1] <= parts[0]):
            raise SnapshotSourceError(
                f"column {c['name']!r} declares {declared!r}, which no table can hold")
        if resolved == "string" and str(declared).strip().lower() != "string":
            warnings.warn(f"column {c['name']!r} declares {declared!r}; it is read as string", stacklevel=2)
        out.append((str(c["name"]), declared, resolved, _flag(c, "nullable", True)))
    return out


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, to_spark_type(t), nullable)
                         for n, _, t, nullable in columns])


def conform_batch(batch: pa.RecordBatch, columns, index: dict[str, int]) -> pa.RecordBatch:
    """One decoded batch in declared order and types; errors name the offending column."""
    arrays = []
    for name, _, spark_type, nullable in columns:
        target = codec.arrow_target(spark_type)
        i = index.get(name)
        if i is None:
            if not nullable:
                raise SnapshotSourceError(f"required column {name!r} is missing from the read")
            arrays.append(pa.nulls(batch.num_rows, target))
            continue
        arr = batch.column(i)
        if not nullable and arr.null_count:
            raise SnapshotSourceError(f"required column {name!r} holds nulls")
        conformed = codec.conform_array(arr, spark_type)
        if conformed is None:
            raise SnapshotSourceError(f"column {name!r} holds values outside {spark_type}")
        arrays.append(conformed.cast(target))
    return pa.RecordBatch.from_arrays(arrays, names=[c[0] for c in columns])


def listed_tables(options: dict) -> list[dict]:
    """The listing's descriptors that name a table."""
    listing = document(server(options))
    tables = listing.get("tables", []) if isinstance(listing, dict) else None
    if not isinstance(tables, list):
        raise SnapshotSourceError("table listing has no usable 'tables' list")
    return [d for d in tables if isinstance(d, dict) and "table" in d]


class TablePartition(InputPartition):
    def __init__(self, table: str):
        super().__init__(table)
        self.table = table


def _read_table(options: dict, table: str, columns) -> object:
    """Batches of one table, each decoded as it arrives; a body of no bytes has none."""
    with answer(server(options), table, "read") as body:
        if not body.peek(1):
            return
        try:
            stream = pa.ipc.open_stream(body)
            index = codec._first_index(stream.schema)
            for batch in stream:
                if batch.num_rows:
                    yield conform_batch(batch, columns, index)
        except pa.ArrowInvalid as e:
            raise SnapshotSourceError(f"read of {table!r} is not a complete Arrow stream: {e}") from None


class SnapshotReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = dict(options)
        self.schema = schema
        self.view = self.options.get("view")

    def _columns(self):
        return [(f.name, None, f.dataType.simpleString(), f.nullable) for f in self.schema.fields]

    def partitions(self):
        if self.view in ("columns", "metadata"):
            names = [d["table"] for d in listed_tables(self.options)]
            return [TablePartition(n) for n in dict.fromkeys(names)]
        return [TablePartition(self.options.get("table") or "")]

    def read(self, partition):
        view = self.view
        if view == "deletes":
            return
        if view == "tables":
            for pos, d in enumerate(listed_tables(self.options), 1):
                yield (pos, d["table"], d.get("ingestion_type"))
        elif view == "columns":
            for pos, (name, declared, resolved, nullable) in enumerate(
                    declared_columns(document(server(self.options), partition.table, "schema")), 1):
                yield (partition.table, pos, name, declared, resolved, nullable)
        elif view == "metadata":
            doc = document(server(self.options), partition.table, "metadata")
            if isinstance(doc, dict):
                keys = doc.get("primary_keys", [])
                yield (partition.table, None if keys is None else [str(k) for k in keys], [],
                       doc.get("ingestion_type", "snapshot"),
                       _flag(doc, "supports_deletes", False))
        else:
            yield from _read_table(self.options, partition.table, self._columns())


class SnapshotStreamReader(DataSourceStreamReader):
    """Each micro-batch is a fresh snapshot; the offset is the trigger's clock time."""

    def __init__(self, options: dict, schema: T.StructType):
        self.options = dict(options)
        self.schema = schema

    def initialOffset(self) -> dict:
        return {"epoch_ms": 0}

    def latestOffset(self) -> dict:
        return {"epoch_ms": int(time.time() * 1000)}

    def partitions(self, start: dict, end: dict):
        return [TablePartition(self.options["table"])]

    def read(self, partition):
        columns = [(f.name, None, f.dataType.simpleString(), f.nullable)
                   for f in self.schema.fields]
        yield from _read_table(self.options, partition.table, columns)

    def commit(self, end: dict) -> None:
        return None


class SnapshotSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "snapshot"

    def schema(self):
        view = self.options.get("view")
        if view in VIEW_SCHEMAS:
            return VIEW_SCHEMAS[view]
        table = self.options.get("table")
        if not table:
            raise ValueError("option 'table' or 'view' is required")
        return struct_of(declared_columns(document(server(self.options), table, "schema")))

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SnapshotReader(self.options, schema)

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return SnapshotStreamReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make ``format("snapshot")`` available in this session."""
    from snapdock.functions.shipping import ship
    ship(spark)
    spark.dataSource.register(SnapshotSource)
