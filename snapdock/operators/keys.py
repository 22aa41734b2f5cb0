"""Keys that the source does not report: of tables without any, and between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.operators.catalog import ORDER, catalog_metadata, latest_per
from snapdock.operators.payloads import declared_schemas, headed_records
from snapdock.operators.snapshots import TABLE, current_reads, records_of
from snapdock.session import materialize


def _declared_names(schema_docs: DataFrame) -> DataFrame:
    return declared_schemas(schema_docs).select(
        "run_id", "table_name", F.transform("decl", lambda d: d["column_name"]).alias("names"))


def key_discovery(payloads: DataFrame, schema_docs: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Keys of one or two columns for tables whose metadata names no usable one.

    A set of columns is a key when, in every conforming read that declares them all, none of its
    values is null and no two different records share them, and one such read holds two
    different records. Pairs with a column that is a key by itself are left out.

    Each read is decoded once. Single columns are settled by counting; a pair is only tried
    where the counts of its columns' values, multiplied, can reach the number of records.
    """
    keys = catalog_metadata(metadata_docs).select(*TABLE, "primary_keys")
    # A table is out for good if its key is usable, which the newest conforming read decides.
    # So tables with an empty or absent key are decoded whole, and others up to that read.
    newest = current_reads(payloads, schema_docs).join(_declared_names(schema_docs), ["run_id", "table_name"])
    usable = (F.size("primary_keys") > 0) & F.forall("primary_keys", lambda k: F.array_contains("names", k))
    keyless = materialize(newest.join(keys, TABLE, "left").filter(~F.coalesce(usable, F.lit(False)))
                          .select(*TABLE, F.col("names").alias("latest")), "keyless_tables")
    mine = payloads.select("request_id", *TABLE).join(keyless, TABLE, "left_semi")
    entries = F.array_sort(F.map_entries("record"))
    # Equal records of a read count once; the header row of a read stands for an empty one too.
    records = materialize(
        headed_records(payloads, schema_docs, mine)
        .select(*TABLE, "request_id", "run_id", (F.col("row_no") == 0).alias("header"), entries.alias("entries")).distinct()
        .select("*", F.map_from_entries("entries").alias("record")).drop("entries"), "keyless_records")
    body = records.filter("NOT header")
    sizes = body.groupBy("request_id").agg(F.count("*").alias("n_records"))
    reads = materialize(
        records.filter("header").select(*TABLE, "request_id", "run_id").join(sizes, "request_id", "left")
        .join(_declared_names(schema_docs), ["run_id", "table_name"]).join(keyless, TABLE)
        .select(*TABLE, "request_id", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                F.array_intersect("latest", "names").alias("names"), "latest"), "keyless_reads")
    values = body.select("request_id", F.explode("record").alias("name", "value")).groupBy("request_id", "name").agg(
        F.count_distinct("value").alias("n_values"), F.count_if(F.col("value").isNull()).alias("n_null"))
    columns = materialize(
        reads.select(*TABLE, "request_id", "n_records", F.explode("names").alias("name"))
        .join(values, ["request_id", "name"], "left").select(
            *TABLE, "request_id", "n_records", "name",
            F.when(F.coalesce("n_null", F.lit(0)) == 0, F.coalesce("n_values", F.lit(0))).alias("n_values")),
        "keyless_columns")  # n_values is null for a column with nulls, which no key can hold
    tested = lambda rows, by, fits: rows.groupBy(*TABLE, *by).agg(
        F.count("*").alias("n_reads"), F.min(F.coalesce(fits, F.lit(False))).alias("fits"),
        F.max("n_records").alias("most")).filter("fits AND most >= 2")
    single = materialize(tested(columns, ["name"], F.col("n_values") == F.col("n_records")), "single_keys")
    others = columns.join(single, [*TABLE, "name"], "left_anti")
    second = others.select("request_id", F.col("name").alias("other"), F.col("n_values").alias("n_other"))
    pairs = tested(others.join(second, "request_id").filter("name < other"), ["name", "other"],
                   F.col("n_values").cast("decimal(19,0)") * F.col("n_other") >= F.col("n_records"))
    pairs = materialize(pairs.select(*TABLE, "name", "other", "n_reads"), "likely_pairs")
    asked = pairs.groupBy(*TABLE).agg(F.collect_list(F.struct("name", "other")).alias("pairs"))
    tried = body.join(asked, TABLE).select(*TABLE, "request_id", "record", F.explode("pairs").alias("pair")).filter(
        F.map_contains_key("record", F.col("pair.name")) & F.map_contains_key("record", F.col("pair.other")))
    shared = (tried.groupBy(*TABLE, "request_id", "pair", F.col("record")[F.col("pair.name")].alias("a"),
                            F.col("record")[F.col("pair.other")].alias("b")).agg(F.count("*").alias("n"))
              .filter("n > 1").select(*TABLE, "pair.*").distinct())
    double = pairs.join(shared, [*TABLE, "name", "other"], "left_anti")
    found = single.select(*TABLE, F.array("name").alias("chosen"), "n_reads").unionByName(
        double.select(*TABLE, F.array("name", "other").alias("chosen"), "n_reads"))
    return found.join(keyless, TABLE).select(
        *TABLE, F.filter("latest", lambda c: F.array_contains("chosen", c)).alias("key_columns"), "n_reads")


def joinable_columns(payloads: DataFrame, schema_docs: DataFrame, metadata_docs: DataFrame,
                     percent: int = 90) -> DataFrame:
    """Columns whose values are keys of another table of their connection.

    A column refers to a table with a one-column key when at least ``percent`` of its different
    values occur there; the rest allows for tables read at different moments. Values meet by
    connection and value, so a large connection is spread over its values.
    """
    cells = materialize(
        records_of(payloads, schema_docs, current_reads(payloads, schema_docs))
        .select(*TABLE, F.explode("record").alias("column_name", "value")).filter("value IS NOT NULL").distinct(),
        "current_values")
    keys = catalog_metadata(metadata_docs).filter(F.size("primary_keys") == 1).select(
        "connection_id", F.col("table_name").alias("key_table"), F.col("primary_keys")[0].alias("key_column"))
    held = cells.withColumnsRenamed({"table_name": "key_table", "column_name": "key_column"}).join(
        keys, ["connection_id", "key_table", "key_column"])
    matched = (cells.join(held, ["connection_id", "value"]).filter("table_name <> key_table")
               .groupBy(*TABLE, "column_name", "key_table", "key_column").agg(F.count("*").alias("n_matched")))
    sizes = cells.groupBy(*TABLE, "column_name").agg(F.count("*").alias("n_values"))
    return matched.join(sizes, [*TABLE, "column_name"]).filter(
        F.col("n_matched") * 100 >= F.col("n_values") * percent).select(
        *TABLE, "column_name", "key_table", "key_column", "n_values", "n_matched")
