"""Catalog views of a group: its tables, their declared columns and their keys.

Every view is built from the recorded control documents. The latest answered
document wins: greatest ``fetched_at``, ties broken by greatest ``request_id``.
The rules mirror what a snapshot source reports to its host:

* a listing that is not a JSON object, or whose ``tables`` is not a list, is unusable;
  a missing ``tables`` key lists nothing; descriptors without a ``table`` key drop out;
* a schema document gives no columns when it is not an object, ``columns`` is not a
  list, or any column lacks a name; types resolve by :mod:`snapdock.functions.types`;
* metadata defaults: no keys, ``snapshot`` ingestion, no deletes; cursor fields are
  always empty.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdock.functions import documents as J
from snapdock.functions.shipping import ship
from snapdock.functions.types import (INTEGER_WIDTH, decimal_is_valid, decimal_parts,
                                      normalized_type, spark_type_name)

ORDER = ("fetched_at", "request_id")


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with greatest (fetched_at, request_id) for each key."""
    rest = [c for c in df.columns if c not in keys and c not in ORDER]
    best = F.max(F.struct(*ORDER, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def answered(df: DataFrame) -> DataFrame:
    return df.filter(F.col("http_status") == 200)


# --------------------------------------------------------------------------- listings

def _listing_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each listing body once: is it an object, has it ``tables``, its elements."""
    parsed = df.select(*keep, J.parse(F.col("body")).alias("v"))
    raw = parsed.select(*keep, J.is_object(F.col("v")).alias("obj"),
                        J.field(F.col("v"), "tables").alias("tables"))
    return raw.select(
        *keep, "obj", F.col("tables").isNotNull().alias("has_tables"),
        (F.col("obj") & (F.col("tables").isNull() | J.as_array(F.col("tables")).isNotNull()))
        .alias("usable"),
        F.coalesce(J.as_array(F.col("tables")), F.array().cast("array<variant>")).alias("els"))


def _named(e: Column) -> Column:
    return J.is_object(e) & J.has(e, "table")


def listed_tables(listings: DataFrame) -> DataFrame:
    """Descriptors of each connection's latest answered, usable listing, with its run."""
    latest = latest_per(answered(listings).select("connection_id", *ORDER, "run_id", "body"),
                        ["connection_id"])
    fields = _listing_fields(latest, ["connection_id", "run_id"])
    return (
        fields.filter("usable")
        .select("connection_id", "run_id", F.posexplode(F.filter("els", _named)).alias("pos", "d"))
        .select(
            "connection_id", "run_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            J.as_text(J.field(F.col("d"), "table")).alias("table_name"),
            J.as_text(J.field(F.col("d"), "ingestion_type")).alias("ingestion_type"),
        )
    )


def catalog_tables(listings: DataFrame) -> DataFrame:
    """Tables each connection's group serves, from its latest answered listing."""
    return listed_tables(listings).drop("run_id")


def listing_quarantine(listings: DataFrame) -> DataFrame:
    """Answered listings that are unusable or dirty, one row per issue."""
    base = _listing_fields(answered(listings), ["request_id", "connection_id"])
    not_json = base.filter(~F.col("obj")).select(
        "request_id", "connection_id", F.lit("not_json").alias("issue"),
        F.lit(None).cast("string").alias("detail"), F.lit(1).cast("bigint").alias("n"))
    not_list = base.filter(F.col("obj") & F.col("has_tables") & ~F.col("usable")).select(
        "request_id", "connection_id", F.lit("tables_not_list").alias("issue"),
        F.lit(None).cast("string").alias("detail"), F.lit(1).cast("bigint").alias("n"))
    no_tables = base.filter(F.col("obj") & ~F.col("has_tables")).select(
        "request_id", "connection_id", F.lit("no_tables").alias("issue"),
        F.lit(None).cast("string").alias("detail"), F.lit(1).cast("bigint").alias("n"))
    ok = base.filter(F.col("usable"))
    nameless = ok.select(
        "request_id", "connection_id", F.lit("nameless_descriptor").alias("issue"),
        F.lit(None).cast("string").alias("detail"),
        F.size(F.filter("els", lambda e: ~_named(e))).cast("bigint").alias("n"),
    ).filter(F.col("n") > 0)
    dup = (
        ok.select("request_id", "connection_id",
                  F.explode(F.filter("els", _named)).alias("d"))
        .select("request_id", "connection_id",
                J.as_text(J.field(F.col("d"), "table")).alias("detail"))
        .groupBy("request_id", "connection_id", "detail")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("request_id", "connection_id", F.lit("duplicate_name").alias("issue"),
                "detail", "n")
    )
    return not_json.unionByName(not_list).unionByName(no_tables).unionByName(nameless) \
        .unionByName(dup)


# ----------------------------------------------------------------------- schema docs

def _column_structs(cols: Column, is_obj: Column) -> tuple[Column, Column]:
    """(usable, elements-as-structs) from a document's ``columns`` elements.

    Each element is read once into raw fields; a second pass derives the resolved
    type from those plain strings, so no JSON value is decoded twice.
    """
    usable = is_obj & cols.isNotNull() & F.forall(
        cols, lambda c: J.is_object(c) & J.has(c, "name"))

    def raw(c: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).cast("int").alias("position"),
            J.as_text(J.field(c, "name")).alias("column_name"),
            J.as_text(J.field(c, "type")).alias("declared_type"),
            J.truthiness(J.field(c, "nullable"), True).alias("nullable"),
        )

    def describe(r: Column) -> Column:
        precision, scale = decimal_parts(r["declared_type"])
        return F.struct(
            r["position"].alias("position"),
            r["column_name"].alias("column_name"),
            r["declared_type"].alias("declared_type"),
            spark_type_name(r["declared_type"]).alias("spark_type"),
            r["nullable"].alias("nullable"),
            precision.alias("precision"),
            scale.alias("scale"),
        )

    structs = F.when(is_obj & cols.isNotNull(), F.transform(F.transform(cols, raw), describe))
    return usable, structs


def parse_schema_docs(schema_docs: DataFrame) -> DataFrame:
    """Every schema document with its parsed columns and its fitness for landing.

    ``usable`` follows the catalog rules; ``landable`` further needs at least one
    column, distinct names, and decimals that a landed table can hold.
    """
    keep = ["request_id", "connection_id", "run_id", "table_name", "fetched_at",
            "http_status"]
    parsed = schema_docs.select(*keep, J.parse(F.col("body")).alias("v"))
    fields = parsed.select(*keep, J.is_object(F.col("v")).alias("is_object"),
                           J.field(F.col("v"), "columns").alias("cols_raw"))
    fields = fields.select(*keep, "is_object", "cols_raw",
                           J.as_array(F.col("cols_raw")).alias("cols"))
    usable, structs = _column_structs(F.col("cols"), F.col("is_object"))
    df = fields.select(
        *keep, "is_object",
        F.col("cols_raw").isNotNull().alias("has_columns"),
        F.col("cols").isNotNull().alias("columns_is_list"),
        F.size("cols").alias("n_entries"),
        (F.col("http_status") == 200).alias("answered"),
        usable.alias("usable"),
        structs.alias("entries"),
    ).withColumn("columns", F.when(F.col("usable"), F.col("entries")))
    # Judged on all entries: one without a name does not hide what is wrong with others.
    names = F.filter(F.transform("entries", lambda c: c["column_name"]), lambda n: n.isNotNull())
    bad_decimal = F.exists("entries", lambda c: c["precision"].isNotNull() & ~decimal_is_valid(
        c["precision"], c["scale"]))
    return (
        df.withColumn("n_columns", F.size("columns"))
        .withColumn("duplicate_names", F.size(F.array_distinct(names)) < F.size(names))
        .withColumn("bad_decimal", F.coalesce(bad_decimal, F.lit(False)))
        .withColumn("landable", F.col("answered") & F.col("usable") & (F.col("n_columns") > 0)
                    & ~F.col("duplicate_names") & ~F.col("bad_decimal"))
    )


def latest_schema_docs(schema_docs: DataFrame) -> DataFrame:
    latest = latest_per(
        answered(schema_docs).select("connection_id", "table_name", *ORDER, "run_id",
                                     "http_status", "body"),
        ["connection_id", "table_name"])
    return parse_schema_docs(latest)


def catalog_columns(schema_docs: DataFrame) -> DataFrame:
    """Declared columns of every table's latest answered schema document."""
    return (
        latest_schema_docs(schema_docs).filter("usable")
        .select("connection_id", "table_name", F.explode("columns").alias("c"))
        .select("connection_id", "table_name", "c.position", "c.column_name",
                "c.declared_type", "c.spark_type", "c.nullable")
    )


def schema_doc_quarantine(schema_docs: DataFrame) -> DataFrame:
    """Schema documents that cannot give a landable schema, one row per issue."""
    p = parse_schema_docs(schema_docs)
    issue = F.explode(F.array_compact(F.array(
        F.when(~F.col("answered"), F.lit("http_error")),
        F.when(F.col("answered") & ~F.col("is_object"), F.lit("not_json")),
        F.when(F.col("answered") & F.col("is_object") & ~F.col("has_columns"),
               F.lit("no_columns")),
        F.when(F.col("answered") & F.col("is_object") & F.col("has_columns")
               & ~F.col("columns_is_list"), F.lit("columns_not_list")),
        F.when(F.col("answered") & F.col("columns_is_list") & F.col("is_object")
               & (F.col("n_entries") == 0), F.lit("empty_columns")),
        F.when(F.col("answered") & F.col("is_object") & F.col("columns_is_list")
               & ~F.col("usable"), F.lit("nameless_column")),
        F.when(F.col("answered") & F.col("duplicate_names"),
               F.lit("duplicate_column")),
        F.when(F.col("answered") & F.col("bad_decimal"),
               F.lit("bad_decimal")),
    )))
    return p.select("request_id", "connection_id", "table_name", issue.alias("issue"))


def invalid_decimals(schema_docs: DataFrame) -> DataFrame:
    """Declared decimal types no landed table can hold, over every usable document."""
    p = parse_schema_docs(schema_docs).filter(F.col("answered") & F.col("usable"))
    return (
        p.select("request_id", "connection_id", "table_name", F.explode("columns").alias("c"))
        .filter(F.col("c.precision").isNotNull()
                & ~decimal_is_valid(F.col("c.precision"), F.col("c.scale")))
        .select("request_id", "connection_id", "table_name", "c.position", "c.column_name",
                F.col("c.precision").alias("precision"), F.col("c.scale").alias("scale"))
    )


def type_fallbacks(schema_docs: DataFrame) -> DataFrame:
    """Declared types that silently fall back to string."""
    cols = catalog_columns(schema_docs)
    return cols.filter(
        (F.col("spark_type") == "string")
        & (F.col("declared_type").isNull() | (normalized_type(F.col("declared_type")) != "string"))
    ).select(
        "connection_id", "table_name", "column_name", "declared_type",
        F.when(F.col("declared_type").isNull(), "missing").otherwise("unknown").alias("reason"),
    )


def declared_type_usage(schema_docs: DataFrame) -> DataFrame:
    """Which resolved types current schemas use, and how many spellings lead to each."""
    cols = catalog_columns(schema_docs)
    return cols.groupBy("spark_type").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_distinct("connection_id", "table_name").alias("n_tables"),
        # a null spelling counts as one more spelling
        (F.count_distinct("declared_type")
         + F.max(F.col("declared_type").isNull().cast("int"))).cast("bigint").alias("n_spellings"),
    )


def _usable_doc_columns(schema_docs: DataFrame) -> DataFrame:
    p = parse_schema_docs(schema_docs).filter(F.col("answered") & F.col("usable"))
    return p.select("connection_id", "table_name", "request_id", "fetched_at",
                    F.explode("columns").alias("c")).select(
        "connection_id", "table_name", "request_id", "fetched_at", "c.position",
        "c.column_name", "c.spark_type", "c.nullable")


def schema_drift(schema_docs: DataFrame) -> DataFrame:
    """Column changes between successive usable schema documents of each table."""
    docs = parse_schema_docs(schema_docs).filter(F.col("answered") & F.col("usable")).select(
        "connection_id", "table_name", "request_id", "fetched_at", "columns")
    w = Window.partitionBy("connection_id", "table_name").orderBy(*ORDER)
    docs = docs.withColumn("next_request_id", F.lead("request_id").over(w)) \
        .withColumn("next_fetched_at", F.lead("fetched_at").over(w)) \
        .withColumn("prev_request_id", F.lag("request_id").over(w))

    def first_per_name(df: DataFrame) -> DataFrame:
        return df.groupBy(*[c for c in df.columns if c not in ("position", "spark_type",
                                                                 "nullable")]).agg(
            F.min(F.struct("position", "spark_type", "nullable")).alias("s"))

    newer = first_per_name(
        docs.filter(F.col("prev_request_id").isNotNull())
        .select("connection_id", "table_name", "request_id", "fetched_at",
                F.explode("columns").alias("c"))
        .select("connection_id", "table_name", "request_id", "fetched_at", "c.position",
                "c.column_name", "c.spark_type", "c.nullable"))
    older = first_per_name(
        docs.filter(F.col("next_request_id").isNotNull())
        .select("connection_id", "table_name",
                F.col("next_request_id").alias("request_id"),
                F.col("next_fetched_at").alias("fetched_at"),
                F.explode("columns").alias("c"))
        .select("connection_id", "table_name", "request_id", "fetched_at", "c.position",
                "c.column_name", "c.spark_type", "c.nullable"))
    keys = ["connection_id", "table_name", "request_id", "fetched_at", "column_name"]
    j = newer.alias("n").join(older.alias("o"), keys, "full_outer")
    change = F.explode(F.array_compact(F.array(
        F.when(F.col("o.s").isNull(), F.lit("added")),
        F.when(F.col("n.s").isNull(), F.lit("removed")),
        F.when(F.col("o.s").isNotNull() & F.col("n.s").isNotNull()
               & (F.col("o.s.spark_type") != F.col("n.s.spark_type")), F.lit("retyped")),
        F.when(F.col("o.s").isNotNull() & F.col("n.s").isNotNull()
               & (F.col("o.s.nullable") != F.col("n.s.nullable")), F.lit("nullability")),
    )))
    return j.select(
        "connection_id", "table_name", "request_id", "column_name", change.alias("change"),
        F.col("o.s.spark_type").alias("old_type"), F.col("n.s.spark_type").alias("new_type"),
        F.col("fetched_at").alias("changed_at"),
    )


def common_type(types: Column) -> Column:
    """One type for a column declared with several: the widest integer type, or string."""
    width = F.create_map(*[x for k, v in INTEGER_WIDTH.items() for x in (F.lit(k), F.lit(v))])
    widest = F.array_max(F.transform(types, lambda t: F.struct(width[t].alias("w"), t.alias("t"))))["t"]
    return (F.when(F.size(types) == 1, types[0])
            .when(F.forall(types, lambda t: width[t].isNotNull()), widest).otherwise(F.lit("string")))


def merged_schema(schema_docs: DataFrame) -> DataFrame:
    """One landing schema per table holding every column it has ever declared."""
    cols = _usable_doc_columns(schema_docs)
    # Counted before columns are taken apart: a document without columns lacks them all.
    n_docs = (parse_schema_docs(schema_docs).filter(F.col("answered") & F.col("usable"))
              .groupBy("connection_id", "table_name").agg(F.count_distinct("request_id").alias("n_docs")))
    per_doc = cols.groupBy("connection_id", "table_name", "column_name", "request_id").agg(
        F.first("spark_type").alias("spark_type"), F.max("nullable").alias("nullable"),
        F.first("fetched_at").alias("fetched_at"))
    agg = per_doc.groupBy("connection_id", "table_name", "column_name").agg(
        F.collect_set("spark_type").alias("types"),
        F.max("nullable").alias("any_nullable"),
        F.count(F.lit(1)).alias("n_declaring"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    ).join(n_docs, ["connection_id", "table_name"])
    return agg.select(
        "connection_id", "table_name", "column_name",
        common_type(F.col("types")).alias("spark_type"),
        (F.col("any_nullable") | (F.col("n_declaring") < F.col("n_docs"))).alias("nullable"),
        "first_seen_at", "last_seen_at",
    )


# --------------------------------------------------------------------- metadata docs

def parse_metadata_body(v: Column) -> dict[str, Column]:
    """Metadata fields of a parsed (variant) metadata document."""
    pk = J.field(v, "primary_keys")
    it = J.field(v, "ingestion_type")
    return {
        "is_object": J.is_object(v),
        "primary_keys": F.when(pk.isNull(), F.array().cast("array<string>"))
        .when(J.is_json_null(pk), F.lit(None).cast("array<string>"))
        .otherwise(F.try_variant_get(pk, "$", "array<string>")),
        "cursor_fields": F.array().cast("array<string>"),
        "ingestion_type": F.when(it.isNull(), F.lit("snapshot")).otherwise(J.as_text(it)),
        "supports_deletes": J.truthiness(J.field(v, "supports_deletes"), False),
    }


def metadata_fields(df: DataFrame) -> DataFrame:
    keep = [c for c in df.columns if c != "body"]
    parsed = df.select(*keep, J.parse(F.col("body")).alias("v"))
    parts = parse_metadata_body(F.col("v"))
    return parsed.select(*keep, *[v.alias(k) for k, v in parts.items()]) \
        .filter("is_object").drop("is_object")


def catalog_metadata(metadata_docs: DataFrame) -> DataFrame:
    """Keys and ingestion capabilities from each table's latest metadata document."""
    latest = latest_per(
        answered(metadata_docs).select("connection_id", "table_name", *ORDER, "body"),
        ["connection_id", "table_name"])
    return metadata_fields(latest).select(
        "connection_id", "table_name", "primary_keys", "cursor_fields", "ingestion_type",
        "supports_deletes")


def run_metadata(metadata_docs: DataFrame) -> DataFrame:
    """Metadata of each (run_id, table_name), from that run's answered document."""
    docs = latest_per(answered(metadata_docs).select("run_id", "table_name", *ORDER, "body"),
                      ["run_id", "table_name"])
    return metadata_fields(docs).select("run_id", "table_name", "primary_keys")


# ------------------------------------------------------------------ derived catalogs

def catalog_overview(listings: DataFrame, schema_docs: DataFrame,
                     metadata_docs: DataFrame) -> DataFrame:
    tables = catalog_tables(listings).withColumnRenamed("ingestion_type", "listed_type")
    ncols = catalog_columns(schema_docs).groupBy("connection_id", "table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"))
    meta = catalog_metadata(metadata_docs)
    return (
        tables.join(ncols, ["connection_id", "table_name"], "left")
        .join(meta, ["connection_id", "table_name"], "left")
        .select("connection_id", "position", "table_name",
                "listed_type", "n_columns", "primary_keys", "ingestion_type", "supports_deletes")
    )


def deletes_scan(listings: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """The deletes that the source reports for each listed table: none.

    A snapshot source has no delete stream, whatever a table's metadata claims, so this
    makes no request. Deleted records show only when two snapshots are compared.
    """
    tables = catalog_tables(listings).select("connection_id", "table_name").distinct()
    claims = catalog_metadata(metadata_docs).select("connection_id", "table_name", "supports_deletes")
    return tables.join(claims, ["connection_id", "table_name"], "left").withColumn(
        "n_deletes", F.lit(0).cast("bigint"))


def usable_listings(listings: DataFrame) -> DataFrame:
    """The distinct names in every answered, usable listing that names any table."""
    fields = _listing_fields(answered(listings), ["connection_id", *ORDER, "run_id"])
    return fields.filter("usable").select(
        "connection_id", *ORDER, "run_id", F.explode(F.array_distinct(F.transform(
            F.filter("els", _named), lambda d: J.as_text(J.field(d, "table"))))).alias("table_name"))


def ingestion_type_mismatch(listings: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    listed = catalog_tables(listings).groupBy("connection_id", "table_name").agg(
        F.min_by("ingestion_type", "position").alias("listed_type"))
    meta = catalog_metadata(metadata_docs).select(
        "connection_id", "table_name", F.col("ingestion_type").alias("metadata_type"))
    j = listed.join(meta, ["connection_id", "table_name"], "left")
    lt, mt = F.col("listed_type"), F.col("metadata_type")
    flag = (~lt.eqNullSafe(mt)) | (lt.isNotNull() & (lt != "snapshot")) \
        | (mt.isNotNull() & (mt != "snapshot"))
    return j.filter(flag).select("connection_id", "table_name", "listed_type", "metadata_type")


def missing_key_columns(schema_docs: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    cols = catalog_columns(schema_docs).groupBy("connection_id", "table_name").agg(
        F.collect_set("column_name").alias("names"),
        F.collect_set(F.lower("column_name")).alias("lower_names"))
    meta = catalog_metadata(metadata_docs).select(
        "connection_id", "table_name", F.explode("primary_keys").alias("key_name"))
    return (
        meta.join(cols, ["connection_id", "table_name"])
        .filter(F.col("key_name").isNull() | ~F.array_contains("names", F.col("key_name")))
        .select("connection_id", "table_name", "key_name",
                F.coalesce(F.array_contains("lower_names", F.lower("key_name")),
                           F.lit(False)).alias("case_only_match"))
        .dropDuplicates(["connection_id", "table_name", "key_name"])
    )


@F.pandas_udf(T.StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    """Trimmed, NFC-normalized, case-folded form of a table name."""
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFC", s.strip()).casefold())


def landing_names(listings: DataFrame) -> DataFrame:
    """A safe, stable destination name for every listed table, or a rejection."""
    ship(listings.sparkSession)
    listed = catalog_tables(listings).select("connection_id", "table_name").distinct()
    folded = listed.withColumn("folded", _fold_name("table_name"))
    w = Window.partitionBy("connection_id", "folded")
    trimmed = F.trim("table_name")
    bad = (F.col("table_name").isNull() | (F.col("folded") == "") | F.col("folded").isin(".", "..")
           | (F.count(F.lit(1)).over(w) > 1))
    stem = F.lower(F.regexp_replace(trimmed, "[^A-Za-z0-9]+", "_"))
    name = F.concat(F.lit("t_"), stem, F.lit("_"), F.lower(F.hex(F.xxhash64("table_name"))))
    return folded.select(
        "connection_id", "table_name",
        F.when(bad, "rejected").otherwise("ok").alias("status"),
        F.when(~bad, F.regexp_replace(name, "_+", "_")).alias("landing_name"),
    )
