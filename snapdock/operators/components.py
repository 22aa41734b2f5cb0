"""Connected components of a graph given as a table of edges.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond"), so the number of rounds grows with the logarithm of the longest
chain. Every step aggregates before it shuffles and joins the aggregate back, so a node
with very many edges is spread over tasks like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdock.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches.

    ``edges`` has two columns of one orderable type, in any direction; rows with a null
    or with equal ends link nothing. Only nodes with an edge to another node come back.
    """
    a, b = edges.columns
    linked = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    linked = materialize(linked, "components")
    state = _fingerprint(linked)
    while state[0]:
        linked = materialize(_small_star(_large_star(linked)), "components")
        before, state = state, _fingerprint(linked)
        if state == before:
            break
    return linked.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        linked.select("low", "low").distinct())
