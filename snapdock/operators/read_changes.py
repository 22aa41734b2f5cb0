"""How successive reads of a table differ as a whole: not at all, or in how values are spread.

Neither job needs a primary key. Both follow a table's conforming reads in the order of
``fetched_at``, then ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdock.operators.catalog import ORDER
from snapdock.operators.payloads import conformed_records, declared_schemas, headed_records, value_counts
from snapdock.operators.snapshots import TABLE, conforming_reads
from snapdock.session import materialize


def _typed_columns(schema_docs: DataFrame) -> DataFrame:
    """The declared names and types of each run's tables, in the order of their names."""
    return declared_schemas(schema_docs).select("run_id", "table_name", F.array_sort(F.transform(
        "decl", lambda d: F.struct(d["column_name"].alias("column_name"), d["spark_type"].alias("spark_type"))))
        .alias("typed"))


def _record_hash(seed: int) -> Column:
    """A hash of a record, wide enough to be summed; null counts apart from every text."""
    cells = F.transform(F.array_sort(F.map_entries("record")), lambda e: F.struct(
        e["key"], e["value"].isNull(), e["value"]))
    return F.xxhash64(F.lit(seed), cells).cast("decimal(20,0)")


def redundant_reads(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """How many of each table's reads brought only what the read before had brought.

    Reads are equal when they declare the same names and types and hold the same records,
    each equally often, in any order. Records are compared by their number and by two sums of
    64-bit hashes, so a read of any size is compared as one row.
    """
    headed = headed_records(payloads, schema_docs)
    body = F.col("row_no") > 0
    reads = headed.groupBy(*TABLE, *ORDER, "run_id").agg(F.struct(
        F.max("n_rows"), *(F.coalesce(F.sum(F.when(body, _record_hash(seed))), F.lit(0)) for seed in (1, 2)))
        .alias("content"))
    reads = reads.join(_typed_columns(schema_docs), ["run_id", "table_name"])
    before = Window.partitionBy(*TABLE).orderBy(*ORDER)
    same = ((F.col("content") == F.lag("content").over(before)) & (F.col("typed") == F.lag("typed").over(before)))
    judged = reads.withColumn("redundant", F.coalesce(same, F.lit(False)))
    sizes = payloads.select("request_id", F.octet_length("body").cast("bigint").alias("bytes")).distinct()
    return judged.join(sizes, "request_id").groupBy(*TABLE).agg(
        F.count("*").alias("n_reads"), F.count_if("redundant").alias("n_redundant"),
        F.sum(F.when(F.col("redundant"), F.col("bytes")).otherwise(0)).alias("redundant_bytes"),
        F.max(F.when(~F.col("redundant"), F.col("fetched_at"))).alias("last_change_at"))


def column_drift(payloads: DataFrame, schema_docs: DataFrame) -> DataFrame:
    """How far each column's values shift from one non-empty read to the next, from 0 to 1.

    The drift is the total variation distance between the shares that each distinct value,
    null among them, has of the two reads' records. Columns are compared where both reads
    declare them with one type. The counts of a value in all reads of a table meet once, in
    the order of the reads, so each count is shuffled a single time.
    """
    counts = materialize(value_counts(payloads, schema_docs), "value_counts")
    order = Window.partitionBy(*TABLE).orderBy(*ORDER)
    reads = materialize(
        counts.filter("column_name IS NULL AND n > 0").join(_typed_columns(schema_docs), ["run_id", "table_name"])
        .select(*TABLE, "request_id", F.col("n").alias("n_rows"), F.row_number().over(order).alias("seq"),
                F.first("request_id").over(order).alias("first_id"), F.lag("request_id").over(order).alias("old_request_id"),
                F.lag("n").over(order).alias("old_rows"), F.lead("n").over(order).alias("next_rows"),
                F.array_intersect("typed", F.lag("typed").over(order)).alias("both")), "filled_reads")
    # A table is named by its first read here, which is shorter.
    placed = counts.filter("column_name IS NOT NULL").select("request_id", "column_name", "value", "n").join(
        reads.select("request_id", "first_id", "seq", "n_rows", "old_rows", "next_rows"), "request_id").drop("request_id")
    same = Window.partitionBy("first_id", "column_name", "value").orderBy("seq")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    met = placed.withColumns({
        "old_n": F.when(F.lag("seq").over(same) == F.col("seq") - 1, F.lag("n").over(same)).otherwise(0),
        "stays": F.coalesce(F.lead("seq").over(same) == F.col("seq") + 1, F.lit(False))})
    # Whole numbers up to the last step: equal shares give exactly 0. A value that the next read
    # lacks counts there too.
    parts = F.array(
        F.struct("seq", F.abs(wide("n") * wide("old_rows") - wide("old_n") * wide("n_rows")).alias("apart")),
        F.struct((F.col("seq") + 1).alias("seq"), F.when(~F.col("stays"), wide("n") * wide("next_rows")).alias("apart")))
    apart = met.select("first_id", "column_name", F.explode(parts).alias("p")).filter("p.apart IS NOT NULL").groupBy(
        "first_id", "p.seq", "column_name").agg(F.sum("p.apart").cast("double").alias("apart"))
    pairs = reads.filter("old_request_id IS NOT NULL").select(
        *TABLE, "first_id", "seq", "old_request_id", F.col("request_id").alias("new_request_id"), "old_rows", "n_rows",
        F.explode("both.column_name").alias("column_name"))
    return pairs.join(apart, ["first_id", "seq", "column_name"]).select(
        *TABLE, "old_request_id", "new_request_id", "column_name",
        (F.col("apart") / (F.col("old_rows").cast("double") * F.col("n_rows") * 2)).alias("drift"))


def renamed_columns(payloads: DataFrame, schema_docs: DataFrame, most: float = 0.2) -> DataFrame:
    """Pairs of a column that vanishes from one non-empty read to the next and the new column
    that holds its values.

    ``distance`` is the total variation distance between the shares that each value has of the
    two columns' non-null values. A pair counts if it is at most ``most`` and below that of every
    other pair with one of its columns. Only reads around such a change of columns are decoded
    into records, and columns without a common value never meet.
    """
    names = _typed_columns(schema_docs).select("run_id", "table_name", F.col("typed.column_name").alias("names"))
    order = Window.partitionBy(*TABLE).orderBy(*ORDER)
    reads = conforming_reads(payloads, schema_docs).filter("n_rows > 0").join(names, ["run_id", "table_name"])
    changed = materialize(
        reads.select(*TABLE, F.lag("request_id").over(order).alias("old_request_id"),
                     F.col("request_id").alias("new_request_id"),
                     F.array_except(F.lag("names").over(order), "names").alias("gone"),
                     F.array_except("names", F.lag("names").over(order)).alias("come"))
        .filter((F.size("gone") > 0) & (F.size("come") > 0)), "changed_columns")
    sides = changed.select("new_request_id", F.explode(F.array(
        F.struct(F.col("old_request_id").alias("request_id"), F.lit(True).alias("old"), F.col("gone").alias("names")),
        F.struct(F.col("new_request_id").alias("request_id"), F.lit(False).alias("old"), F.col("come").alias("names"))))
        .alias("side")).select("new_request_id", "side.*")
    counts = materialize(
        conformed_records(payloads, schema_docs, sides.select("request_id"))
        .select("request_id", F.explode("record").alias("column_name", "value")).filter("value IS NOT NULL")
        .join(sides.select("new_request_id", "request_id", "old", F.explode("names").alias("column_name")),
              ["request_id", "column_name"])
        .groupBy("new_request_id", "old", "column_name", "value").agg(F.count("*").alias("n")), "changed_values")
    totals = counts.groupBy("new_request_id", "old", "column_name").agg(F.sum("n").alias("total"))
    counts = counts.join(totals, ["new_request_id", "old", "column_name"])
    side = lambda old, name: counts.filter(F.col("old") == old).select(
        "new_request_id", "value", F.col("column_name").alias(f"{name}_column"),
        F.col("n").cast("decimal(19,0)").alias(f"{name}_n"), F.col("total").cast("decimal(19,0)").alias(f"{name}_total"))
    # What two columns have in common, in parts of the product of their sizes: whole numbers.
    common = (side(True, "old").join(side(False, "new"), ["new_request_id", "value"])
              .groupBy("new_request_id", "old_column", "new_column", "old_total", "new_total")
              .agg(F.sum(F.least(F.col("old_n") * F.col("new_total"), F.col("new_n") * F.col("old_total")))
                   .cast("decimal(38,0)").alias("shared")))
    whole = F.col("old_total") * F.col("new_total")
    near = materialize(common.select(
        "new_request_id", "old_column", "new_column", (whole - F.col("shared")).cast("decimal(38,0)").alias("apart"),
        whole.cast("decimal(38,0)").alias("whole")).filter(
        F.col("apart").cast("double") / F.col("whole").cast("double") <= most), "near_columns")
    rival = near.toDF(*(f"r_{c}" for c in near.columns))
    beaten = near.join(rival, (F.col("new_request_id") == F.col("r_new_request_id")) & (
        (F.col("old_column") == F.col("r_old_column")) != (F.col("new_column") == F.col("r_new_column")))
        & (F.col("r_apart") * F.col("whole") <= F.col("apart") * F.col("r_whole")), "left_anti")
    return changed.select(*TABLE, "old_request_id", "new_request_id").join(beaten, "new_request_id").select(
        *TABLE, "old_request_id", "new_request_id", "old_column", "new_column",
        (F.col("apart").cast("double") / F.col("whole").cast("double")).alias("distance"))
