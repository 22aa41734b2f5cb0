"""From raw documents to a sharded training corpus.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables, and returns a DataFrame. Stages are written to the session's shared folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.llm import decontaminate, mixing, quality, queries, sharding, simhash
from snapdock.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    score = quality.quality_score(docs, queries.fitted_quality(spark, folder))
    return docs.withColumn("_score", score).where(F.col("_score") >= queries.GOOD).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id."""
    return simhash.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    found = decontaminate.find_passages(docs, items, into="_passages")
    return found.where("_passages.n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target, in repeated passes where that exceeds its size."""
    return mixing.mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0] * queries.SHARDS))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
