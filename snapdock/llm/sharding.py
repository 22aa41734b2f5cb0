"""Weighted rendezvous hashing of stable record keys over shards.

Every shard gets a score for every key, a hash turned into an exponential waiting time
and divided by the shard's weight; the key goes to the shard with the lowest. A new shard
only takes keys for which it scores lowest, so nothing moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 17
#: Ranges of the key hash that number their rows apart from each other.
RANGES = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key; null is a key like any other.

    Shards keep their score when others are added at the end or change weight. A shard of
    weight 0 takes nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    waits = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(SEED), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(
                float(1 << 53))
            waits.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"),
                                  F.lit(shard).alias("shard")))
    return (F.least(*waits) if len(waits) > 1 else waits[0])["shard"]


def assign_shards(rows: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with their shard and a gapless slot from 0 within it.

    Slots follow a hash of the key. Rows are numbered within ranges of that hash, and each
    range starts where those before it end, so no shard passes through one task. Rows with
    equal keys share a range; their order is that of all columns' hash.
    """
    mixed = F.xxhash64(F.col(key), F.lit(SEED))
    dealt = rows.withColumns({shard: shard_of(F.col(key), weights),
                              "_order": mixed, "_range": F.pmod(mixed, F.lit(RANGES))})
    sizes = dealt.groupBy(shard, "_range").count()
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_range").alias("_of"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_range").orderBy("_order", F.xxhash64(*rows.columns))
    numbered = dealt.withColumn("_rank", F.row_number().over(within) - 1)
    return (numbered.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_range") == F.col("_of")))
            .withColumn(slot, (F.col("_start") + F.col("_rank")).cast("long"))
            .select(*rows.columns, shard, slot))
