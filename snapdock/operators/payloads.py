"""Delivered read payloads: integrity, conformance and typed records.

A payload row carries one whole table snapshot as an Arrow IPC stream. Decoding is
the only step that needs Python: ``mapInArrow`` hands each executor task a batch of
payload rows (bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``), and the
task yields either one summary row per payload or record rows a chunk at a time.
Everything around it (choosing reads, joining declared schemas, aggregating) is
DataFrame work that Catalyst plans.

Repeated deliveries of one request are identical copies. :func:`distinct_payloads` chooses
one of them, and the schema that applies, before any body is read. Summaries that need no
schema are computed on every copy and then reduced, which moves only small rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.functions import arrow_codec as codec
from snapdock.functions.shipping import ship
from snapdock.functions.types import utc_date
from snapdock.operators.catalog import ORDER, answered, latest_per, parse_schema_docs
from snapdock.session import materialize

READ_COLUMNS = ["request_id", "connection_id", "run_id", "table_name", "fetched_at"]

SUMMARY_DDL = (
    "request_id bigint, connection_id bigint, run_id bigint, table_name string, "
    "fetched_at timestamp, status string, body_bytes bigint, n_batches int, n_rows bigint, "
    "n_columns int, schema_state string, conforms boolean, "
    "failures array<struct<reason:string,column_name:string>>, "
    "physical array<struct<column_name:string,arrow_type:string>>"
)

RECORDS_DDL = (
    "request_id bigint, connection_id bigint, run_id bigint, table_name string, "
    "fetched_at timestamp, row_no bigint, record map<string,string>"
)

# Records plus one header row per conforming read (row_no 0, its record count).
HEADED_DDL = RECORDS_DDL + ", n_rows bigint"

# How often each column of a conforming read holds each text; one row without a column leads
# each read and holds its record count.
COUNTS_DDL = ("request_id bigint, connection_id bigint, run_id bigint, table_name string, "
              "fetched_at timestamp, column_name string, value string, n bigint")

SCHEMA_OK, SCHEMA_MISSING, SCHEMA_INVALID = "ok", "no_schema", "invalid_schema"

_FAILURE_TYPE = pa.list_(pa.struct([("reason", pa.string()), ("column_name", pa.string())]))
_PHYSICAL_TYPE = pa.list_(pa.struct([("column_name", pa.string()), ("arrow_type", pa.string())]))


# ------------------------------------------------------------------------ inputs

def _placed(payloads: DataFrame) -> DataFrame | None:
    """Payloads with the file and row each comes from; None where they are not a file scan."""
    try:
        return payloads.select("*", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def distinct_payloads(payloads: DataFrame, schema_docs: DataFrame | None = None,
                      request_ids: DataFrame | None = None, by_position: bool = True,
                      landable_only: bool = False) -> DataFrame:
    """The input of a decoder: each chosen request once, with the schema its run declared.

    Everything is settled on light columns first (the Parquet scan skips the bodies): which
    copy of a repeated delivery counts, which reads are chosen, which schema applies. That
    table, one small row a read, is written once. Its size is then known, so bodies are not
    shuffled while it fits a broadcast, and are shuffled once beyond that.

    Payloads that are no file scan have no positions (``by_position=False`` says so without
    a trial). There only requests delivered more than once are shuffled to drop their copies.
    ``landable_only`` leaves out reads without a landable schema.
    """
    placed = _placed(payloads) if by_position else None
    if placed is None:
        repeated = (payloads.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1).select("request_id"))
        single = payloads.join(repeated, "request_id", "left_anti")
        copies = payloads.join(repeated, "request_id", "left_semi").dropDuplicates(["request_id"])
        chosen = single.unionByName(copies)
        if request_ids is not None:
            chosen = chosen.join(request_ids.select("request_id").distinct(), "request_id",
                                 "left_semi")
        found = with_schemas(chosen, schema_docs)
        return found.filter(F.col("schema_state") == SCHEMA_OK) if landable_only else found
    ship(payloads.sparkSession)
    first = placed.groupBy("request_id").agg(F.min(F.struct(
        "_file", "_row", "run_id", "table_name")).alias("at")).select("request_id", "at.*")
    if request_ids is not None:
        first = first.join(request_ids.select("request_id").distinct(), "request_id", "left_semi")
    keep = _declare(first, schema_docs)
    if landable_only:
        keep = keep.filter(F.col("schema_state") == SCHEMA_OK)
    keep = materialize(keep.select("_file", "_row", "schema_state", "decl"), "chosen_reads")
    return placed.join(keep, ["_file", "_row"]).select(*READ_COLUMNS, "body", "schema_state", "decl")


def declared_schemas(schema_docs: DataFrame) -> DataFrame:
    """The declared schema each run used for each table, and whether it can land.

    A read uses the answered schema document of its own run and table. ``schema_state``
    is ``ok`` when that schema is landable, ``invalid_schema`` otherwise. What this returned
    may be given in place of the documents, so that a job with many steps parses them once.
    """
    if "schema_state" in schema_docs.columns:
        return schema_docs
    docs = latest_per(
        answered(schema_docs).select("run_id", "table_name", *ORDER, "connection_id",
                                     "http_status", "body"),
        ["run_id", "table_name"])
    parsed = parse_schema_docs(docs)
    decl = F.transform("columns", lambda c: F.struct(
        c["column_name"].alias("column_name"), c["spark_type"].alias("spark_type"),
        c["nullable"].alias("nullable")))
    return parsed.select(
        "run_id", "table_name", "usable",
        F.when(F.col("landable"), F.lit(SCHEMA_OK)).otherwise(F.lit(SCHEMA_INVALID))
        .alias("schema_state"),
        F.when(F.col("usable"), decl).alias("decl"),
    )


def _declare(reads: DataFrame, schema_docs: DataFrame | None) -> DataFrame:
    """``reads`` with ``schema_state`` and ``decl`` of their run's schema; null without documents."""
    if schema_docs is None:
        return reads.withColumns({
            "schema_state": F.lit(None).cast("string"),
            "decl": F.lit(None).cast("array<struct<column_name:string,spark_type:string,nullable:boolean>>")})
    schemas = declared_schemas(schema_docs).select("run_id", "table_name", "schema_state", "decl")
    return reads.join(schemas, ["run_id", "table_name"], "left").withColumn(
        "schema_state", F.coalesce("schema_state", F.lit(SCHEMA_MISSING)))


def with_schemas(payloads: DataFrame, schema_docs: DataFrame | None) -> DataFrame:
    """Every payload, copies too, with the schema its run declared, in one plan; streams too."""
    ship(payloads.sparkSession)
    return _declare(payloads.select(*READ_COLUMNS, "body"), schema_docs).select(
        *READ_COLUMNS, "body", "schema_state", "decl")


# ------------------------------------------------------------- executor functions

def _declared(value) -> list[codec.DeclaredColumn]:
    return [codec.DeclaredColumn(c["column_name"], c["spark_type"], bool(c["nullable"]))
            for c in (value or [])]


def _summaries(batches: Iterator[pa.RecordBatch], check: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = batch.column("body")
        states = batch.column("schema_state").to_pylist()
        decls = batch.column("decl").to_pylist()
        out = {k: [] for k in ("status", "body_bytes", "n_batches", "n_rows", "n_columns",
                               "conforms", "failures", "physical")}
        for i in range(batch.num_rows):
            body = bodies[i].as_buffer() if bodies[i].is_valid else None
            d = codec.decode(body)
            decodable = d.status in (codec.STATUS_OK, codec.STATUS_EMPTY)
            out["status"].append(d.status)
            out["body_bytes"].append(d.body_bytes)
            out["n_batches"].append(len(d.batches) if decodable else None)
            out["n_rows"].append(d.n_rows if decodable else None)
            out["n_columns"].append(len(d.schema) if d.schema is not None else
                                    (0 if d.status == codec.STATUS_EMPTY else None))
            out["physical"].append(
                [{"column_name": f.name, "arrow_type": codec.type_text(f.type)}
                 for f in d.schema] if d.schema is not None else None)
            failures = None
            conforms = None
            if check:
                if not decodable:
                    conforms = False
                elif states[i] != SCHEMA_OK:
                    failures = [{"reason": states[i], "column_name": None}]
                    conforms = False
                else:
                    found = codec.check_conformance(d, _declared(decls[i]))
                    failures = [{"reason": r, "column_name": c} for r, c in found]
                    conforms = not found
            out["conforms"].append(conforms)
            out["failures"].append(failures)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in READ_COLUMNS] + [
                pa.array(out["status"], pa.string()),
                pa.array(out["body_bytes"], pa.int64()),
                pa.array(out["n_batches"], pa.int32()),
                pa.array(out["n_rows"], pa.int64()),
                pa.array(out["n_columns"], pa.int32()),
                batch.column("schema_state"),
                pa.array(out["conforms"], pa.bool_()),
                pa.array(out["failures"], _FAILURE_TYPE),
                pa.array(out["physical"], _PHYSICAL_TYPE),
            ],
            names=READ_COLUMNS + ["status", "body_bytes", "n_batches", "n_rows", "n_columns",
                                  "schema_state", "conforms", "failures", "physical"],
        )


def summarize_with_schema(batches):
    return _summaries(batches, True)


def summarize_only(batches):
    return _summaries(batches, False)


def _record_batch(batch: pa.RecordBatch, i: int, first_row: int, n: int,
                  records: pa.MapArray, n_rows: int | None = None,
                  headed: bool = False) -> pa.RecordBatch:
    idx = pa.array(np.full(n, i, dtype=np.int64))
    arrays = ([batch.column(c).take(idx) for c in READ_COLUMNS]
              + [pa.array(np.arange(first_row, first_row + n, dtype=np.int64)), records])
    names = READ_COLUMNS + ["row_no", "record"]
    if headed:
        arrays.append(pa.array([n_rows] * n, pa.int64()))
        names.append("n_rows")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _records(batches: Iterator[pa.RecordBatch], declared_mode: bool, headed: bool = False,
             checked: bool = False):
    for batch in batches:
        bodies = batch.column("body")
        states = batch.column("schema_state").to_pylist()
        decls = batch.column("decl").to_pylist()
        for i in range(batch.num_rows):
            body = bodies[i].as_buffer() if bodies[i].is_valid else None
            d = codec.decode(body)
            if d.status not in (codec.STATUS_OK, codec.STATUS_EMPTY):
                continue
            if declared_mode:
                if states[i] != SCHEMA_OK:
                    continue
                declared = _declared(decls[i])
                if not checked and codec.check_conformance(d, declared):
                    continue
                names = [c.name for c in declared]
                index = codec._first_index(d.schema) if d.schema is not None else {}
            else:
                if d.status != codec.STATUS_OK:
                    continue
                names = list(d.schema.names)
            if headed:
                empty_map = codec.build_records([], [], 1)
                yield _record_batch(batch, i, 0, 1, empty_map, d.n_rows, headed=True)
            row = 1
            for part in d.batches:
                for chunk in codec.iter_chunks(part):
                    n = chunk.num_rows
                    if n == 0:
                        continue
                    texts = (codec.declared_texts(chunk, index, declared) if declared_mode
                             else codec.physical_texts(chunk))
                    yield _record_batch(batch, i, row, n, codec.build_records(names, texts, n),
                                        None, headed)
                    row += n


def emit_headed_records(batches):
    return _records(batches, True, headed=True)


def emit_declared_records(batches):
    return _records(batches, True)


def emit_checked_records(batches):
    return _records(batches, True, checked=True)


def emit_physical_records(batches):
    return _records(batches, False)


def _own_columns(batch: pa.RecordBatch, i: int) -> tuple[codec.Decoded, dict[str, codec.DeclaredColumn]]:
    """A conforming read's body, and those of its declared columns that the body has, by name."""
    body = batch.column("body")[i]
    d = codec.decode(body.as_buffer() if body.is_valid else None)
    present = codec._first_index(d.schema) if d.schema is not None else {}
    own = {c.name: c for c in reversed(_declared(batch.column("decl")[i].as_py())) if c.name in present}
    return d, own


def _column_values(chunk: pa.RecordBatch, column: codec.DeclaredColumn) -> pa.Array:
    return codec.conform_array(chunk.column(chunk.schema.names.index(column.name)), column.spark_type)


def emit_widened_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of conforming reads with all columns that ``names`` lists, null where a read has none."""
    for batch in batches:
        for i in range(batch.num_rows):
            (d, own), names, row = _own_columns(batch, i), batch.column("names")[i].as_py(), 1
            for part in d.batches:
                for chunk in codec.iter_chunks(part, codec.chunk_rows(len(names))):
                    n = chunk.num_rows
                    absent = pa.nulls(n, pa.string())
                    texts = [codec.canonical_text(_column_values(chunk, own[name])) if name in own else absent
                             for name in names]
                    yield _record_batch(batch, i, row, n, codec.build_records(names, texts, n))
                    row += n


def emit_typed_rows(batches: Iterator[pa.RecordBatch], labels: list[str],
                    columns: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Rows of conforming reads: ``connection_id``, then each (name, Spark type) of ``columns``.

    A column that a read declares with another type is widened, or turned to text.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            d, own = _own_columns(batch, i)
            for part in d.batches:
                for chunk in codec.iter_chunks(part, codec.chunk_rows(len(columns))):
                    arrays = [pa.repeat(batch.column("connection_id")[i], chunk.num_rows)]
                    for name, kind in columns:
                        if name not in own:
                            arrays.append(pa.nulls(chunk.num_rows, codec.arrow_target(kind)))
                            continue
                        values = _column_values(chunk, own[name])
                        arrays.append(codec.canonical_text(values) if kind == "string"
                                      else values.cast(codec.arrow_target(kind)))
                    yield pa.RecordBatch.from_arrays(arrays, names=labels)


def emit_value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies, decls = batch.column("body"), batch.column("decl").to_pylist()
        for i in range(batch.num_rows):
            d = codec.decode(bodies[i].as_buffer() if bodies[i].is_valid else None)
            declared = _declared(decls[i])
            if d.status not in (codec.STATUS_OK, codec.STATUS_EMPTY) or codec.check_conformance(d, declared):
                continue
            index = codec._first_index(d.schema) if d.schema is not None else {}
            names, values, counts, size = [None], [pa.nulls(1, pa.string())], [pa.array([d.n_rows], pa.int64())], [1]
            for column in declared if d.n_rows else []:
                texts = pa.chunked_array([codec.declared_texts(part, index, [column])[0] for part in d.batches], pa.string())
                found = texts.value_counts()
                names.append(column.name)
                values.append(found.field("values"))
                counts.append(found.field("counts"))
                size.append(len(found))
                if sum(size) >= codec.CHUNK_ROWS:
                    yield _count_batch(batch, i, names, values, counts, size)
                    names, values, counts, size = [], [], [], []
            if size:
                yield _count_batch(batch, i, names, values, counts, size)


def _count_batch(batch: pa.RecordBatch, i: int, names: list[str | None], values: list[pa.Array],
                 counts: list[pa.Array], size: list[int]) -> pa.RecordBatch:
    read = pa.array(np.full(sum(size), i, dtype=np.int64))
    column = pa.array(names, pa.string()).take(pa.array(np.repeat(np.arange(len(size)), size)))
    return pa.RecordBatch.from_arrays(
        [batch.column(c).take(read) for c in READ_COLUMNS] + [column, pa.concat_arrays(values), pa.concat_arrays(counts)],
        names=READ_COLUMNS + ["column_name", "value", "n"])


# --------------------------------------------------------------------- DataFrames

def read_summaries(payloads: DataFrame, schema_docs: DataFrame | None = None,
                   request_ids: DataFrame | None = None, by_position: bool = True) -> DataFrame:
    """One row per distinct request: body status, counts and, given schemas, conformance.

    ``request_ids`` restricts the reads decoded.

    ``decodable`` is true for ``ok`` and ``empty`` bodies. ``conforms`` (only with
    schemas) requires a decodable body, a landable schema of the same run, and every
    declared column to fit: non-nullable ones present without nulls, values castable.
    """
    if schema_docs is None and request_ids is not None:
        found = distinct_payloads(payloads, None, request_ids, by_position).mapInArrow(summarize_only, SUMMARY_DDL)
    elif schema_docs is None:
        # Copies of a request decode to identical summaries: a hash distinct drops them.
        found = with_schemas(payloads, None).mapInArrow(summarize_only, SUMMARY_DDL).distinct()
    else:
        found = distinct_payloads(payloads, schema_docs, request_ids, by_position).mapInArrow(
            summarize_with_schema, SUMMARY_DDL)
    return found.withColumn("decodable", F.col("status").isin(codec.STATUS_OK, codec.STATUS_EMPTY))


def conformed_records(payloads: DataFrame, schema_docs: DataFrame,
                      conforming: DataFrame | None = None,
                      by_position: bool = True) -> DataFrame:
    """Records of conforming reads: declared columns to canonical text, stream order.

    ``conforming`` (request_id) optionally names the reads to decode; they are known to
    conform and are not checked again.
    """
    chosen = distinct_payloads(payloads, schema_docs, conforming, by_position, landable_only=True)
    return chosen.mapInArrow(emit_declared_records if conforming is None else emit_checked_records,
                             RECORDS_DDL)


def headed_records(payloads: DataFrame, schema_docs: DataFrame,
                   request_ids: DataFrame | None = None) -> DataFrame:
    """Records of conforming reads, each read led by a header row (row_no 0) holding
    its record count, so one decode gives both the reads and their records.

    ``request_ids`` optionally restricts the reads decoded.
    """
    chosen = distinct_payloads(payloads, schema_docs, request_ids, landable_only=True)
    return chosen.mapInArrow(emit_headed_records, HEADED_DDL)


def value_counts(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """How often each column of each conforming read holds each text, null among them.

    One task decodes a read, so it counts all of it and nothing is shuffled. A row without a
    column holds the read's record count.
    """
    return distinct_payloads(payloads, schema_docs, landable_only=True).mapInArrow(emit_value_counts, COUNTS_DDL)


def physical_records(payloads: DataFrame, request_ids: DataFrame | None = None) -> DataFrame:
    """Records of every complete Arrow payload, keyed by its own physical columns."""
    return distinct_payloads(payloads, request_ids=request_ids).mapInArrow(
        emit_physical_records, RECORDS_DDL)


# ------------------------------------------------------------------------ queries

def payload_integrity(payloads: DataFrame) -> DataFrame:
    s = read_summaries(payloads)
    return s.select("request_id", "status", "n_batches", "n_rows", "n_columns", "body_bytes")


def arrow_payload_scan(payloads: DataFrame) -> DataFrame:
    return physical_records(payloads).select("request_id", "row_no", "record")


def conform_to_schema(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    return conformed_records(payloads, schema_docs).select("request_id", "row_no", "record")


def conform_failures(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Why each decodable read fails its declared schema: one row per reason and column."""
    s = read_summaries(payloads, schema_docs).filter(F.col("decodable") & ~F.col("conforms"))
    return s.select("request_id", F.explode("failures").alias("f")).select(
        "request_id", "f.reason", "f.column_name")


def row_count_history(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    s = read_summaries(payloads, schema_docs).filter("decodable")
    return s.select("request_id", "connection_id", "table_name", "fetched_at", "n_rows",
                    "conforms")


def table_quality(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    s = read_summaries(payloads, schema_docs)
    state = (F.when(F.col("conforms"), "conforming")
             .when(F.col("decodable"), "nonconforming").otherwise(F.col("status")))
    return s.groupBy("connection_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count(F.when(F.col("decodable"), 1)).alias("n_decodable"),
        F.count(F.when(F.col("conforms"), 1)).alias("n_conforming"),
        F.max(F.struct(*ORDER, state.alias("state"))).alias("last"),
    ).select("connection_id", "table_name", "n_reads", "n_decodable", "n_conforming",
             F.col("last.request_id").alias("last_request_id"),
             F.col("last.state").alias("last_state"))


def payload_schema_mismatch(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """Column-level differences between each decoded payload and its declared schema."""
    s = read_summaries(payloads, None).filter(F.col("status") == codec.STATUS_OK).select(
        "request_id", "run_id", "table_name", "physical")
    schemas = declared_schemas(schema_docs).filter("usable").select("run_id", "table_name",
                                                                   "decl")
    j = s.join(schemas, ["run_id", "table_name"])
    phys = j.select("request_id", F.posexplode("physical").alias("ppos", "p")).select(
        "request_id", "ppos", F.col("p.column_name").alias("column_name"),
        F.col("p.arrow_type").alias("physical_type"))
    phys = phys.groupBy("request_id", "column_name").agg(
        F.min(F.struct("ppos", "physical_type")).alias("p"))
    decl = j.select("request_id", F.posexplode("decl").alias("dpos", "d")).select(
        "request_id", "dpos", F.col("d.column_name").alias("column_name"),
        F.col("d.spark_type").alias("spark_type"))
    decl = decl.groupBy("request_id", "column_name").agg(
        F.min(F.struct("dpos", "spark_type")).alias("d"))
    both = phys.join(decl, ["request_id", "column_name"], "full_outer")
    expected = _expected_arrow_text(F.col("d.spark_type"))
    issue = (F.when(F.col("p").isNull(), "missing").when(F.col("d").isNull(), "extra")
             .when(F.col("p.physical_type") != expected, "type"))
    per_column = both.select("request_id", "column_name", issue.alias("issue"),
                             F.col("p.physical_type").alias("physical_type")) \
        .filter(F.col("issue").isNotNull())
    common = both.filter(F.col("p").isNotNull() & F.col("d").isNotNull()).groupBy(
        "request_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("p.ppos").alias("a"),
                                             F.col("d.dpos").alias("b")))).alias("pairs"))
    order_issue = common.filter(
        F.exists(F.arrays_zip(
            F.transform("pairs", lambda x: x["b"]),
            F.array_sort(F.transform("pairs", lambda x: x["b"]))),
            lambda z: z["0"] != z["1"])
    ).select("request_id", F.lit(None).cast("string").alias("column_name"),
             F.lit("order").alias("issue"), F.lit(None).cast("string").alias("physical_type"))
    return per_column.unionByName(order_issue)


def _expected_arrow_text(spark_type) -> F.Column:
    mapping = {k: codec.type_text(v) for k, v in codec.ARROW_TARGETS.items()}
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    dec = F.regexp_extract(spark_type, r"^decimal\((\d+),(\d+)\)$", 0)
    return F.coalesce(
        m[spark_type],
        F.when(dec != "", F.concat(F.lit("decimal128("),
                                    F.regexp_extract(spark_type, r"^decimal\((\d+),", 1),
                                    F.lit(", "),
                                    F.regexp_extract(spark_type, r",(\d+)\)$", 1),
                                    F.lit(")"))),
        F.lit(codec.type_text(pa.string())),
    )


def transfer_volume(payloads: DataFrame) -> DataFrame:
    """Daily bytes moved per connection by table reads (lengths only, no decoding)."""
    p = payloads.select("request_id", "connection_id", "fetched_at",
                        F.length("body").cast("bigint").alias("n")).dropDuplicates(["request_id"])
    return p.groupBy("connection_id", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum("n").alias("body_bytes"),
        F.count(F.when(F.col("n") == 0, 1)).alias("n_empty"),
        F.max("n").alias("max_body_bytes"),
    )


# Reference SQL (DuckDB): daily transfer per connection, from body lengths alone.
TRANSFER_VOLUME_SQL = """
WITH p AS (SELECT DISTINCT request_id, connection_id, fetched_at, octet_length(body) AS n
           FROM payloads)
SELECT connection_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_reads,
       sum(n) AS body_bytes, count(*) FILTER (WHERE n = 0) AS n_empty, max(n) AS max_body_bytes
FROM p GROUP BY ALL
"""
