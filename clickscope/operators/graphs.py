"""Page importance on the weighted page-transition graph."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DAMPING = 0.85


def page_rank(pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame],
              damping: float = DAMPING, tolerance: float = 1e-10, max_rounds: int = 500,
              check_every: int = 5) -> DataFrame:
    """Stationary rank of every page of the transition graph.

    ``pairs`` holds ``(from_page, to_page, pair_count)``; self-transitions are
    left out and counts are edge weights. The rank is the fixed point of
    ``rank(v) = (1 - d) / n + d * (sum over u->v of rank(u) * w(u, v) / out(u)
    + sum over pages without out-edges of rank(u) / n)``, found by power
    iteration. Each round is a join of the edge table with the current rank
    vector and an aggregation by target page; the mass of pages without
    out-edges enters as a scalar subquery. Every round's vector is
    checkpointed, so the plan of a round only refers to materialized data,
    and the L1 change is checked every ``check_every`` rounds.
    """
    edges = pairs.where(F.col("from_page") != F.col("to_page")).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
        F.col("pair_count").cast("double").alias("w"),
    )
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = checkpoint(edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = checkpoint(
        links.select(F.col("src").alias("page_id")).union(links.select(F.col("dst").alias("page_id"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    sinks = checkpoint(nodes.join(out_weight.select(F.col("src").alias("page_id")), "page_id", "left_anti"))
    ranks = checkpoint(nodes.withColumn("rank", F.lit(1.0 / n)))
    for round_no in range(1, max_rounds + 1):
        previous = ranks
        sink_mass = previous.join(sinks, "page_id", "left_semi").agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = links.join(previous.withColumnRenamed("page_id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        ranks = checkpoint(nodes.join(inflow.withColumnRenamed("dst", "page_id"), "page_id", "left").select(
            "page_id",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + sink_mass / F.lit(float(n))))
            .alias("rank"),
        ))
        if round_no % check_every == 0:
            change = ranks.alias("a").join(previous.alias("b"), "page_id").agg(
                F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
            log.debug("page rank round %d: L1 change %s", round_no, change)
            if change is not None and change < tolerance:
                return ranks
    raise RuntimeError(f"page ranks still change after {max_rounds} rounds")
