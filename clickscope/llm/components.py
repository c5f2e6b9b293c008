"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it reaches.

    Returns (node, component). Each round reconnects a node's larger
    neighbours, then its smaller ones, to the smallest node known nearby
    (alternating large and small stars), so the number of rounds grows with
    the logarithm of the longest chain. A node with very many neighbours is
    safe: minima combine before the shuffle and its edges are an equi-join
    side that adaptive execution can split. Each round is checkpointed in the
    shared folder. Edges with a NULL end and loops count as no edge; an empty
    edge list gives an empty result.
    """
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct().checkpoint()
    seen = None
    while (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
        seen = state
        if not state[0]:
            break
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lows = _smallest(large)
        now = large.join(lows, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lows.select("u", F.col("low").alias("v"))).where("u != v").distinct().checkpoint()
    roots = now.select(F.col("v").alias("node")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
