"""Mixing the sources of a corpus to target weights.

Texts get a random key from a hash, which orders each source. Prefix sums of word counts
along that order say where a source's budget ends: whole passes (epochs) over the source
first, then texts up to the cut. Sums are taken in two levels. First over ranges of the
key, then over the texts of the one range that holds the cut, so a source of any size is
summed by many tasks. Only the cut of each source is joined back to the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdock.session import materialize

SEED = 29
RANGE_BITS = 12
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2


def count_words(text: Column) -> Column:
    """The number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code point order, null last, take the weights in turn and share ``share``
    times the total by weight. A target ends at ``most`` times its source's size, and the
    others share the excess by weight: sources fill up in the order of limit by weight, so
    the common rate follows from running sums. This table has one row a source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                               (F.pmod(rank, F.lit(len(weights))) + 1).cast("int")),
        "limit": F.col("source_size") * F.lit(float(most))})
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    done = fill.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    rate = ((F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(done), F.lit(0.0)))
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(done), F.lit(0.0))))
    rated = weighted.withColumn("rate", rate)
    # The first source that stays below its limit sets the rate of all after it.
    free = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("order"), "rate"))).over(every)["rate"]
    return rated.select("source", "source_size", F.coalesce(
        F.least(free * F.col("weight"), "limit"), "limit").alias("target"))


def mix_key(doc_id: Column, text: Column) -> Column:
    """The random key of a text; equal rows share it."""
    return F.xxhash64(doc_id, text, F.lit(SEED))


def source_cuts(sized: DataFrame, **how) -> DataFrame:
    """Where each source's budget ends, from ``source``, ``key`` and ``size`` of every text.

    ``epochs`` whole passes, then all texts with a key below ``cut_key`` and ``cut_words``
    words of each text with that very key.
    """
    bucket = F.shiftright(F.col("key"), 64 - RANGE_BITS)
    ranges = materialize(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")), "mixing")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), **how)
    budget = targets.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)})
    budget = budget.withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))

    def crossing(steps: DataFrame, order: str) -> DataFrame:
        """The step of each source in which its running sum passes the rest."""
        along = Window.partitionBy("source").orderBy(order)
        run = steps.withColumn("before", F.sum("size").over(along) - F.col("size"))
        return run.where("before <= rest AND rest < before + size")

    spread = ranges.join(budget.select(F.col("source").alias("of"), "rest"), same("source", "of")).drop("of")
    cut = crossing(spread, "bucket").select(
        F.col("source").alias("of"), F.col("bucket").alias("in"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = (sized.withColumn("bucket", bucket).join(cut, same("source", "of") & (F.col("bucket") == F.col("in")))
              .groupBy("source", "key", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    last = crossing(inside, "key").select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"), 
        F.expr("(rest - before) div rows").alias("cut_words"))
    return materialize(budget.join(last, same("source", "of"), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mixing")


def _taken(cuts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the cut of their source and ``_side``: 1 below it, 0 at it, -1 beyond."""
    named = cuts.select(F.struct(*cuts.columns).alias("_cut"))
    key, at = F.col("_key"), F.col("_cut.cut_key")
    return (rows.join(named, F.col("source").eqNullSafe(F.col("_cut.source")))
            .withColumn("_side", F.when(key < at, 1).when(key == at, 0).otherwise(-1)))


def _sized(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(
        "doc_id", "source", mix_key(F.col("doc_id"), F.col("text")).alias("key"),
        count_words(F.col("text")).alias("size")), "mixing")


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, ``size`` in words, ``source_size`` and ``target`` of the source,
    and ``taken``, the words taken, those of repeated passes counted. A source's taken words
    equal its rounded target; only where the cut falls on repeated equal rows can they miss
    it, by fewer words than there are such rows. Null is a source of its own.
    """
    sized = _sized(docs)
    part = F.when(F.col("_side") == 1, F.col("size")).when(
        F.col("_side") == 0, F.col("_cut.cut_words")).otherwise(0)
    return _taken(source_cuts(sized, **how), sized.withColumnRenamed("key", "_key")).select(
        "doc_id", "source", "size", F.col("_cut.source_size").alias("source_size"),
        F.col("_cut.target").alias("target"),
        (F.col("_cut.epochs") * F.col("size") + part).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` once for every pass that takes any of its words.

    The text at a source's cut stays whole. Texts without words are not in the mix.
    """
    cuts = source_cuts(_sized(docs), **how)
    wordy = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(wordy).withColumn("_key", mix_key(F.col("doc_id"), F.col("text")))
    more = ((F.col("_side") == 1) | ((F.col("_side") == 0) & (F.col("_cut.cut_words") > 0))).cast("int")
    passes = F.sequence(F.lit(1), (F.col("_cut.epochs") + more).cast("int"))
    return (_taken(cuts, keyed).where(F.col("_cut.epochs") + more > 0)
            .withColumn("_pass", F.explode(passes)).select(*docs.columns))
