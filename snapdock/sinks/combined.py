"""Equally named tables of all connections as one table per name.

Companies and plants are served apart, each by its own connection, but their tables have the
same names. Combined, they can be analysed together; ``connection_id`` tells whose a row is.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from snapdock.operators.catalog import common_type
from snapdock.operators.payloads import (RECORDS_DDL, declared_schemas, distinct_payloads, emit_typed_rows,
                                         emit_widened_records)
from snapdock.operators.snapshots import current_reads
from snapdock.session import materialize
from snapdock.sinks.landing import landing_name

#: Tables written at the same time; each write is a Spark job of its own.
WRITERS = 8


def column_labels(names: list[str]) -> list[str]:
    """Names that differ by more than case: later ones that don't get a number."""
    taken, out = set(), []
    for name in names:
        label, n = name, 1
        while label.lower() in taken:
            n += 1
            label = f"{name}_{n}"
        taken.add(label.lower())
        out.append(label)
    return out


def _write_typed(bodies: DataFrame, root: str, table: Row) -> None:
    """Write one combined table with a typed column for each that a member declares."""
    columns = [(c["column_name"], c["spark_type"]) for c in table["columns"] or []]
    labels = column_labels(["connection_id", *(name for name, _ in columns)])
    kinds = ["bigint", *(kind for _, kind in columns)]
    types = {kind: DataType.fromDDL(kind) for kind in set(kinds)}
    schema = StructType([StructField(label, types[kind]) for label, kind in zip(labels, kinds)])
    (bodies.filter(F.col("landing_name") == table["landing_name"]).select("connection_id", "body", "decl")
     .mapInArrow(lambda batches: emit_typed_rows(batches, labels, columns), schema)
     .write.parquet(f"{root}/tables/{table['landing_name']}"))


def combined_tables(spark: SparkSession, payloads: DataFrame, schema_docs: DataFrame, root: str) -> DataFrame:
    """Combine the current snapshots of equally named tables, and write one typed table per name.

    Every record gets all columns that any member declares, null where its own table lacks one.
    A column that members declare with different types gets the widest integer type, or else
    string. The typed tables go to ``root/attempt=ID/tables/LANDING_NAME``; there, a column whose
    name differs from an earlier one (``connection_id`` is the first) by case alone gets a number.
    Returns the records, as canonical texts.

    The more members a table has, the more columns it gets, most of them null in most records.
    So the snapshots are kept as they were served (``root/attempt=ID/snapshots``), and a record
    gets its full width only where it is decoded, for a typed table or for the result.
    """
    root = f"{root}/attempt={uuid.uuid4().hex}"
    reads = current_reads(payloads, schema_docs)
    declared = declared_schemas(schema_docs).select("run_id", "table_name", F.explode("decl").alias("d"))
    columns = reads.join(declared, ["run_id", "table_name"]).groupBy("table_name", "d.column_name").agg(
        common_type(F.collect_set("d.spark_type")).alias("spark_type")).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("column_name", "spark_type"))).alias("columns"))
    # One row a name, written first so that its size is known to the join with all snapshots.
    shapes = materialize(reads.groupBy("table_name").agg(F.max("n_rows").alias("most_rows")).join(
        columns, "table_name", "left").filter("most_rows > 0").select(
        "table_name", landing_name(F.col("table_name")).alias("landing_name"), "columns"), "combined_columns")
    chosen = distinct_payloads(payloads, schema_docs, reads.filter("n_rows > 0"), landable_only=True).withColumn(
        "landing_name", landing_name(F.col("table_name")))
    chosen.write.partitionBy("landing_name").parquet(f"{root}/snapshots")
    bodies = spark.read.schema(chosen.schema).parquet(f"{root}/snapshots")
    with ThreadPoolExecutor(WRITERS) as pool:
        for done in [pool.submit(_write_typed, bodies, root, table) for table in shapes.toLocalIterator()]:
            done.result()
    names = F.coalesce(F.transform("columns", lambda c: c["column_name"]), F.array().cast("array<string>"))
    return bodies.join(shapes.select("table_name", names.alias("names")), "table_name").mapInArrow(
        emit_widened_records, RECORDS_DDL).select("table_name", "connection_id", "row_no", "record")
