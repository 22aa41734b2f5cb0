"""Token counts of the documents in flat token files that have no index.

A token file is a run of little-endian token ids, with a separator id after each document.
Files are read in blocks of a fixed size by many tasks. Each block is searched for separators
as one array. A document may span blocks, so a prefix scan over the blocks of a file carries
on the last separator and the number of separators before each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdock.session import materialize

BLOCK_TOKENS = 4 << 20


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document of all files in a folder.

    Returns ``path``, ``document`` (from 0 in its file), ``start`` (its first token), and
    ``n_tokens`` without the separator; two separators in a row hold an empty document.
    Tokens after the last separator are a document with ``closed`` false. ``width`` is the
    bytes of a token id: 1, 2, 4 or 8. A file whose size is no multiple of it is refused.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", (F.col("length") / width).alias("tokens"), F.col("length").alias("bytes"))
    sized = files.withColumn("tokens", F.when(F.col("bytes") % width == 0, F.col("tokens").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path")).cast("long")))
    spans = sized.where("tokens > 0").select("path", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_path(row["path"])
                count = min(block_tokens, row["tokens"] - row["first"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(count * width, row["first"] * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + row["first"]
                last = int(ends[-1]) if len(ends) else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), *(pa.array([x], pa.int64()) for x in (
                        row["tokens"], row["first"], len(ends), last)), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "tokens", "first", "n", "last", "ends"])

    spread = spans.repartition(F.col("path"), F.col("first"))
    found = materialize(spread.mapInArrow(
        scan, "path string, tokens long, first long, n long, last long, ends array<long>"), "token_files")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "first", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"))
    closed = (found.join(carried, ["path", "first"])
              .select("path", "documents", "previous", "ends", F.posexplode("ends").alias("i", "end"))
              .withColumn("start", F.coalesce(F.get("ends", F.col("i") - 1), "previous") + 1)
              .select("path", (F.col("documents") + F.col("i")).alias("document"), "start",
                      (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("closed")))
    tails = found.groupBy("path").agg(F.max("tokens").alias("tokens"), F.sum("n").alias("document"),
                                      (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    return closed.union(tails.where("start < tokens").select(
        "path", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False)))
