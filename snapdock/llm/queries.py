"""Corpus jobs over a folder with the tables ``documents``, ``labels``, ``benchmark`` and
``pages``; each takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.llm import (byte_repeats, decontaminate, filter_audit, host_rules, language, mixing, quality, sharding,
                          simhash, substrings, warc)
from snapdock.session import fresh_subdir

#: A text is kept when it is good with at least this probability.
GOOD = 0.7
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, from the checksum of its id; a null id reads as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def text_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its text alone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(_fold(F.col("doc_id"), 5) != 0))
    found = language.detect_language(docs, model)
    return docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def fitted_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder's labels, without those held out for evaluation."""
    labels = _table(spark, folder, "labels").where(_fold(F.col("doc_id"), 4) != 2)
    return quality.fit_quality(_table(spark, folder, "documents").select("doc_id", "text"),
                               labels.select("doc_id", "quality"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         quality.quality_score(docs, fitted_quality(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place in it, and its shard once there is one more."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in benchmark passages, and the items they are from.

    ``n_items`` counts different item ids. Words of items without an id count in ``n_hit``
    and make a document contaminated, but add nothing to ``n_items`` and ``items_sha256``.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, folder, "benchmark").select("item_id", "text"))
    names = F.array_sort(F.array_distinct(F.array_compact("passages.matches.id")))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule measures, and whether it and its source pass."""
    return host_rules.judge_texts(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "failure_rate")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it is in."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages that occur elsewhere, and a digest of the rest."""
    left = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive and report on each record read back from it."""
    archive = fresh_subdir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), archive)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return warc.read_warc(spark, archive).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
        .alias("payload_digest"), "record_type", page(F.col("refers_to")).alias("refers_to"), "complete")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of every order of five filters removes, for each language."""
    return filter_audit.audit_documents(_table(spark, folder, "documents").select("doc_id", "text", "lang"),
                                        _table(spark, folder, "labels"))


def earlier_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document an earlier one holds, and a digest of the rest."""
    left = byte_repeats.remove_later_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
